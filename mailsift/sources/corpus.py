"""The labelled corpus: scanning it, storing messages into it, exporting features.

The corpus is a table of ``(msg_id, label, content)``. Writes replace the
stored table as a whole: the new version is materialised in the shared
checkpoint folder first, so the job never reads a path while overwriting it.
"""

from __future__ import annotations

import fnmatch
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_SCHEMA = (
    "msg_id string, spf_pass int, dkim_pass int, dmarc_pass int, num_links int, "
    "num_hard_urgency_keywords int, num_soft_urgency_keywords int, num_link_mismatches int, "
    "brand_mismatch int, embedded_address_mismatch int, generic_authority_sender int, "
    "suspicious_local_part int, reply_to_mismatch int, homograph_domain int, filename string, label int"
)

# Reference statement of scan_messages for DuckDB over the corpus_files table.
SCAN_MESSAGES_SQL = """
SELECT msg_id, regexp_extract(msg_id, '[^/]*$') AS filename, label, content FROM corpus_files
"""


def _glob_regex(pattern: str) -> str:
    """Java regex equivalent of a shell-style file-name pattern."""
    return "^" + fnmatch.translate(pattern)


def scan_messages(corpus_files: DataFrame, glob: str | None = None) -> DataFrame:
    """Every stored corpus file with its file name and class; no de-duplication."""
    rows = corpus_files.select(
        "msg_id",
        F.substring_index("msg_id", "/", -1).alias("filename"),
        F.col("label").cast("int").alias("label"),
        "content",
    )
    if glob is not None:
        rows = rows.where(F.col("filename").rlike(_glob_regex(glob)))
    return rows


# Most replacement keys an upsert broadcasts to the stored table's tasks
# (about 100 MB of file names); beyond it both sides are shuffled on msg_id.
MAX_BROADCAST_KEYS = 2_000_000


def keys_fit_broadcast(new: DataFrame) -> bool:
    """True when ``new`` has at most ``MAX_BROADCAST_KEYS`` rows (a bounded count)."""
    return new.select("msg_id").limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS


def upsert_by_id(stored: DataFrame, new: DataFrame, broadcast_keys: bool = False,
                 source: tuple | None = None) -> DataFrame:
    """The stored table with ``new`` rows replacing or adding rows by ``msg_id``.

    An anti join on the new keys keeps untouched stored rows. With
    ``broadcast_keys`` (the caller has checked the key count, see
    :func:`keys_fit_broadcast`) the key set is broadcast and the stored table
    is filtered where it is read, so its bytes are never shuffled; otherwise
    both sides are shuffled on ``msg_id``. With ``source = (kept, added)`` a
    ``source`` column marks each row's origin.
    """
    keys = new.select("msg_id")
    if broadcast_keys:
        keys = F.broadcast(keys)
    kept = stored.select("msg_id", "label", "content").join(keys, "msg_id", "left_anti")
    added = new.select("msg_id", "label", "content")
    if source is not None:
        kept = kept.withColumn("source", F.lit(source[0]))
        added = added.withColumn("source", F.lit(source[1]))
    return kept.unionByName(added)


_written: set[str] = set()


@contextmanager
def save_mode(path: str) -> Iterator[str]:
    """The mode to write ``path`` with: a process replaces only what it has written there itself."""
    begun = True
    try:
        yield "overwrite" if path in _written else "errorifexists"
    except AnalysisException:  # the folder was there before; nothing has been written
        begun = False
        raise
    finally:
        if begun:
            _written.add(path)


def store_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing a version that this process stored, and read it back.

    Reading the written table back cuts the lineage, so later steps never
    recompute the plan. When ``path`` is itself an input of ``df``, the rows
    are first checkpointed to the shared folder so the overwrite cannot
    destroy what it reads.
    """
    target = urlparse(path).path.rstrip("/")
    reads_target = any(
        (urlparse(f).path + "/").startswith(target + "/") for f in df.inputFiles()
    )
    source = df.checkpoint(eager=True) if reads_target else df
    with save_mode(path) as mode:
        writer = source.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_feature_csv(features: DataFrame, path: str) -> DataFrame:
    """Write features as UTF-8 CSV with a header and read them back.

    Fields holding commas, quotes or line breaks are quoted; quotes inside are doubled.
    """
    options = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    with save_mode(path) as mode:
        features.write.mode(mode).options(**options).csv(path)
    return read_feature_csv(features.sparkSession, path)


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV export with the feature table schema."""
    options = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true"}
    return spark.read.schema(FEATURE_SCHEMA).options(**options).csv(path)
