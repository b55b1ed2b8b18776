"""Readers for mail as it is kept in files: ``.mbox`` archives and folders of ``.eml`` messages.

``read_mbox_files`` and ``read_eml_folder`` give the columns of the stored
tables (``mbox_messages`` and ``corpus_files``), so every job takes their
rows. ``split_archives`` gives named messages as they are kept in a corpus.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.session import checkpoint_root
from mailsift.sources.corpus import scan_messages
from mailsift.sources.mbox import eml_name

ENVELOPE = "From "

# Bytes of message files that one task reads, and that it holds at a time.
TASK_BYTES = 128 * 1024 * 1024
HELD_BYTES = 16 * 1024 * 1024


def _stored_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own under the shared one and read back: what is read from files stays as it was read."""
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _archive_records(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the ``.mbox`` files at ``path`` with their number in the file and whether each is the file's last.

    A large file is read in many splits. A row's place within its split and
    the number of messages in the splits before it give its number, so no task
    sorts a whole archive.
    """
    lines = spark.read.option("lineSep", f"\n{ENVELOPE}").option("pathGlobFilter", "*.mbox").text(path)
    read = lines.select(
        F.col("_metadata.file_path").alias("archive"),
        # Spark gives the name as it stands in a URI, where a plus sign is itself.
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_modification_time").alias("ingested_at"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("content"),
    )
    # Stored before the numbering reads it again: places hold for one reading only.
    rows = _stored_once(read, "mbox-files")
    splits = rows.groupBy("archive", "split_start").agg(F.min("place").alias("first"), F.count("place").alias("n"))
    per_archive = Window.partitionBy("archive")
    earlier = per_archive.orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    splits = splits.select("archive", "split_start", "first", before, F.sum("n").over(per_archive).alias("messages"))
    ordinal = F.col("before") + F.col("place") - F.col("first") + 1
    # The separator took the envelope's first word from all messages but a file's first.
    content = F.when(ordinal == 1, F.col("content")).otherwise(F.concat(F.lit(ENVELOPE).cast("binary"), "content"))
    return rows.join(splits, ["archive", "split_start"]).select(
        "archive", "name", ordinal.alias("ordinal"), (ordinal == F.col("messages")).alias("last"), "ingested_at", content.alias("content")
    )


def read_mbox_files(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the ``.mbox`` files at ``path``, numbered from 1 in each file.

    A message starts at each line that begins with ``From `` and keeps that
    line; the line break before the next one is not part of it. ``archive`` is
    the file's full path as a URI, ``ingested_at`` the time it was last
    changed. Text before the first envelope, which a valid archive does not
    have, is a message of its own. Bytes that are no valid text stay as they
    are.
    """
    return _archive_records(spark, path).select("archive", "ordinal", "ingested_at", "content")


def split_archives(spark: SparkSession, path: str) -> DataFrame:
    """archive (file name), position, filename and content of every message in the ``.mbox`` files at ``path``.

    ``content`` is what follows the envelope line, up to the empty line that
    ends a message and without it. Lines written as ``>From `` stay so.
    """
    records = _archive_records(spark, path)
    body = records.select("name", "ordinal", "last", C.after_first_line(F.col("content")).alias("content"))
    # The empty line's break is part of the separator, except at the end of a file.
    size, line_break = F.octet_length("content"), F.lit("\n").cast("binary")
    ends_empty = (F.col("content") == line_break) | (F.substring("content", size - 1, F.lit(2)) == F.lit("\n\n").cast("binary"))
    content = F.when(F.col("last") & ends_empty, F.substring("content", F.lit(1), size - 1)).otherwise(F.col("content"))
    return body.select(
        F.col("name").alias("archive"), F.col("ordinal").alias("position"), eml_name(F.col("ordinal")).alias("filename"), content.alias("content")
    )


def open_store(path: str):
    """The file system of a path or URI, and the path within it."""
    from pyarrow import fs

    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name, size and time of the files directly in each folder."""
    from pyarrow import fs

    names = ["path", "filename", "size_bytes", "modified_at"]
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, folder = open_store(path)
            found = [f for f in store.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.File]
            for i in range(0, len(found), 10_000):
                rows = [(path, f.base_name, f.size, f.mtime) for f in found[i : i + 10_000]]
                kinds = (pa.string(), pa.string(), pa.int64(), pa.timestamp("us", "UTC"))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a listing with each file's bytes as ``content``, a few megabytes at a time."""
    for batch in batches:
        begin, held, size = 0, [], 0
        for i, (path, name) in enumerate(zip(batch.column("path").to_pylist(), batch.column("filename").to_pylist())):
            store, folder = open_store(path)
            with store.open_input_stream(f"{folder.rstrip('/')}/{name}", compression=None) as f:
                held.append(f.read())
            size += len(held[-1])
            if size > HELD_BYTES or i == batch.num_rows - 1:
                part = batch.slice(begin, len(held))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(held, pa.binary())], [*part.schema.names, "content"])
                begin, held, size = i + 1, [], 0


def read_eml_folder(spark: SparkSession, path: str, label: int) -> DataFrame:
    """The files directly in a folder as corpus rows of one class; ids are ``folder/filename``.

    Every file is a message, whatever its name and size. Spark's own file
    sources leave out empty files and names that begin with ``.`` or ``_``, so
    the folder is listed by a task of its own and the files are then read by
    many, each about ``TASK_BYTES``. Names are kept as they are written.
    """
    listing = "path string, filename string, size_bytes bigint, modified_at timestamp"
    folder = spark.createDataFrame([(path.rstrip("/"),)], "path string")
    files = _stored_once(folder.mapInArrow(_list_files, listing), "eml-files")
    total = files.agg(F.sum("size_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total / TASK_BYTES))
    name = F.substring_index("path", "/", -1)
    return files.repartition(tasks, "filename").mapInArrow(_read_files, f"{listing}, content binary").select(
        F.concat_ws("/", name, "filename").alias("msg_id"),
        name.alias("folder"),
        F.lit(label).cast("int").alias("label"),
        "size_bytes",
        "modified_at",
        "content",
    )


def read_corpus_folders(spark: SparkSession, root: str) -> DataFrame:
    """msg_id, filename, label and content of the messages in the folders ``legit`` (0) and ``phishing`` (1) below ``root``."""
    legit, phishing = (read_eml_folder(spark, f"{root}/{name}", label) for label, name in enumerate(("legit", "phishing")))
    return scan_messages(legit.union(phishing))
