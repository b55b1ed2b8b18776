"""Archived mail as a stream: ingest, score and count messages as they arrive.

A message is stored once, however often and however late it is delivered: the keys of all messages are kept as
streaming state, so age decides nothing. The checkpoint folder holds that state and the source's offsets; every
output is written per micro-batch into its own ``batch_id=N`` folder with overwrite, so a batch replayed after a
failure replaces its own files and a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

from mailsift.sources.tables import SCHEMAS

KEY = ("archive", "ordinal")

# Files of a micro-batch: bounds what a first run over a large backlog holds at once.
FILES_PER_BATCH = 256


def read_arrivals(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Archive rows as a stream from a Parquet file, or from a folder that receives such files."""
    reader = spark.readStream.schema(SCHEMAS["mbox_messages"]).option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern for just this path, since a stream takes a plain path for a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def once(rows: DataFrame) -> DataFrame:
    """One row per message of a stream, however often and however late it is delivered.

    The keys of all messages so far are streaming state without a time limit:
    each task looks up the keys of its own rows, so a batch costs the same
    whether it is an early or a late one. Rows go through a shuffle; callers
    reduce them to what they store first.
    """
    return rows.dropDuplicates(list(KEY))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own folder, replacing a replayed attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch folders under ``root`` as one table (empty when nothing was written)."""
    names = [f.split(" ")[0] for f in schema.split(", ")]
    try:
        return spark.read.schema(schema).parquet(root).select(*names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def store_batches(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Store every row available now under ``root``, batch by batch, and wait until done."""
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.stop()
