"""Tables and files that every executor can read, under the folder ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import checkpoint_root


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name for one run of ``job``; no other run writes there."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


#: Texts of an Arrow batch: a Python worker holds a batch and what it makes of it at once.
BATCH_ROWS = 1000


def short_batches(spark: SparkSession) -> None:
    """Keep the session's Arrow batches to ``BATCH_ROWS`` rows, for stages that take whole texts; smaller ones stay."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps neither recompute it nor depend on one executor."""
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique(df: DataFrame, key: str) -> bool:
    """Whether each row has a ``key`` of its own, and none is null."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where((F.col("__n") > 1) | F.col(key).isNull()).isEmpty()


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it; works on executors."""
    if path.startswith("/") or path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)
