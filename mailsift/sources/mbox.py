"""Mail archives: one row per archived message, named and de-duplicated.

Archive rows arrive already split per message, in arrival order, with
re-deliveries repeated verbatim: rows equal in ``(archive, ordinal)`` are
copies. Every job splits envelopes and checks headers next to the scan,
before any shuffle. De-duplication is a hash shuffle on ``(archive,
ordinal)``, which spreads even the busiest archive across tasks because
ordinals differ; jobs that do not return the raw bytes de-duplicate only
their small decoded rows, so the mailbox content is never shuffled.
Per-archive limits use ranking windows that Spark plans as partial group
limits before each shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import split_envelopes

KEY = ("archive", "ordinal")

# Most rows of keys that are broadcast to the tasks that read messages (about 100 MB); beyond it Spark plans the join.
MAX_BROADCAST_KEYS = 2_000_000

# Archives for which tasks are told where their first messages end; in further ones, all headers are checked.
MAX_BOUNDED_ARCHIVES = 1_000_000


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, to be broadcast if a bounded count shows that they are few enough."""
    few = keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS
    return F.broadcast(keys) if few else keys


def distinct_messages(rows: DataFrame) -> DataFrame:
    """One row per ``(archive, ordinal)``; repeated deliveries collapse to one."""
    return rows.dropDuplicates(list(KEY))


def eml_name(ordinal) -> F.Column:
    """``eml_`` + ordinal zero-padded to at least four digits + ``.eml``."""
    return F.format_string("eml_%04d.eml", ordinal)


def scan_mbox(mbox: DataFrame) -> DataFrame:
    """Distinct archive messages with 1-based names, envelope line removed, and a failed flag.

    A failed message (one whose headers cannot be decoded) keeps its number.
    The envelope split runs next to the scan and the split rows are then
    de-duplicated; copies are identical, so which one is kept does not matter.
    """
    split = distinct_messages(split_envelopes(mbox.select(*KEY, "content"), keep=KEY))
    return split.select(
        "archive",
        "ordinal",
        eml_name(F.col("ordinal")).alias("filename"),
        "content",
        F.col("error").isNotNull().alias("failed"),
    )


def named_rows(mbox: DataFrame) -> DataFrame:
    """The rows whose messages keep their 1-based names when all archives are stored in one folder.

    Messages of one ordinal have one name, and the archive that sorts last wins
    it. That follows from the keys alone, so only the winners' bytes are
    fetched; their envelopes are removed without decoding them. Copies are
    kept, see :func:`named_for_corpus`.
    """
    last = mbox.groupBy("ordinal").agg(F.max("archive").alias("archive"))
    rows = mbox.select(*KEY, "content").join(_small(last), list(KEY), "left_semi")
    return rows.select(*KEY, eml_name(F.col("ordinal")).alias("filename"), C.without_envelope(F.col("content")).alias("content"))


def failed_per_archive(scanned: DataFrame) -> DataFrame:
    """Number of failed messages in each archive (archives without failures give 0)."""
    return scanned.groupBy("archive").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("failed")).alias("failed_count"),
    )


def _first_ordinals(rows: DataFrame, limit: int, salts: int) -> DataFrame:
    """Rows with one of the ``limit`` smallest ordinals of their archive, and its rank from 1 as ``_rn``.

    The top-k runs in two levels so that no task receives more than about
    ``limit * sqrt(tasks)`` rows of one archive, however hot the archive is.
    The first level ranks within (archive, salt), where the salt is the task
    that read the row folded to about ``sqrt(tasks)`` values; Spark plans it
    as a partial group limit in each reading task followed by a final limit
    per salt. The second level ranks the survivors per archive. Any of an
    archive's first ``limit`` messages is within the first ``limit`` of its
    own salt group, so the result is exact. Copies share an ordinal and
    therefore a ``dense_rank``.
    """
    by_salt = Window.partitionBy("archive", "_salt").orderBy("ordinal")
    survivors = (
        rows.withColumn("_salt", F.spark_partition_id() % F.lit(salts))
        .withColumn("_rs", F.dense_rank().over(by_salt))
        .where(F.col("_rs") <= limit)
        .drop("_salt", "_rs")
    )
    by_archive = Window.partitionBy("archive").orderBy("ordinal")
    return survivors.withColumn("_rn", F.dense_rank().over(by_archive)).where(F.col("_rn") <= limit)


def archive_head(mbox: DataFrame, limit: int = 200) -> DataFrame:
    """First ``limit`` good messages of each archive with gapless 0-based names.

    Only an encoded word can make a message fail, so one without ``=?`` is good
    for sure. Once an archive has ``limit`` of these, later messages can't be
    among its first: they are left out where they are read, and only the
    others have their headers checked.
    """
    scanned = mbox.select(*KEY, "content")
    # Tasks of the decode stage: the scan's splits, or the cores when the
    # decode spreads a small scan over them. Counting a scan's splits runs no job.
    tasks = max(scanned.rdd.getNumPartitions(), mbox.sparkSession.sparkContext.defaultParallelism)
    salts = max(1, math.isqrt(tasks))
    sure = scanned.where(~F.col("content").cast("string").contains("=?")).select(*KEY)
    last = _first_ordinals(sure, limit, salts).where(F.col("_rn") == limit)
    last = last.groupBy("archive").agg(F.max("ordinal").alias("_last")).limit(MAX_BOUNDED_ARCHIVES)
    candidates = scanned.join(F.broadcast(last), "archive", "left").where(F.coalesce(F.col("ordinal") <= F.col("_last"), F.lit(True)))
    checked = split_envelopes(candidates.drop("_last"), keep=KEY, balance=False)
    good = checked.where(F.col("error").isNull()).drop("error")
    ranked = _first_ordinals(good, limit, salts).dropDuplicates(list(KEY))
    rank = (F.col("_rn") - 1).cast("int")
    return ranked.select(
        "archive",
        "ordinal",
        rank.alias("rank"),
        F.format_string("phish_%04d.eml", rank).alias("filename"),
        "content",
    )


def named_for_corpus(named: DataFrame, folder: str, label: int) -> DataFrame:
    """Corpus rows for named messages: ``folder/filename``, fixed label.

    When several archives give the same name, the archive that sorts last
    wins; the choice is a per-name aggregate, so it needs no global order,
    and it combines on the map side. Copies of a message are identical, so
    ``named`` may hold them.
    """
    latest = named.groupBy("filename").agg(
        F.max_by(F.struct("archive", "content"), F.col("archive")).alias("_m")
    )
    return latest.select(
        F.concat(F.lit(folder + "/"), F.col("filename")).alias("msg_id"),
        F.lit(label).cast("int").alias("label"),
        F.col("_m.content").alias("content"),
    )
