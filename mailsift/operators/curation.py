"""Corpus curation: mailbox triage, review sampling, review merges and look-ups.

Every per-name "latest row" choice is a grouped ``max`` over a struct whose
leading fields are the ordering keys. That aggregate combines partially on
the map side, so a name reviewed many times never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import decode_mailbox_view, split_envelopes
from mailsift.sources.corpus import save_mode, upsert_by_id
from mailsift.sources.mbox import KEY, eml_name

SKIP_LABELS = ("Spam", "Trash")

# Largest review sample whose keys are broadcast to fetch the drawn messages.
MAX_BROADCAST_SAMPLE = 1_000_000

# Duplicate groups with more files than this are joined back by broadcast.
HOT_GROUP_FILES = 1_000_000

# Reference statements for DuckDB over the raw tables, one per job they state.
LATEST_REVIEW_DECISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM review_uploads),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY filename
                               ORDER BY reviewed_at DESC, content DESC, decision DESC, reviewer DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY filename) AS reviews,
         count(DISTINCT lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g'))) OVER (PARTITION BY filename) AS kinds
  FROM d)
SELECT filename, lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g')) AS decision, reviewer, reviewed_at,
       reviews, kinds > 1 AS changed
FROM ranked WHERE rn = 1
"""

MERGE_CORPUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY filename
                               ORDER BY reviewed_at DESC, content DESC, decision DESC, reviewer DESC NULLS LAST) AS rn
  FROM review_uploads),
src AS (
  SELECT 'legit/' || filename AS msg_id, 0 AS label, content FROM ranked
  WHERE rn = 1 AND lower(regexp_replace(decision, '^\\s+|\\s+$', '', 'g')) = 'legit')
SELECT msg_id, label, content, 'review' AS source FROM src
UNION ALL
SELECT msg_id, label, content, 'corpus' AS source FROM corpus_files
WHERE msg_id NOT IN (SELECT msg_id FROM src)
"""

DUPLICATE_CORPUS_CONTENTS_SQL = """
WITH g AS (
  SELECT content, min(msg_id) AS group_id, count(*) AS group_size, min(label) <> max(label) AS mixed_labels
  FROM corpus_files GROUP BY content HAVING count(*) > 1)
SELECT c.msg_id, g.group_id, g.group_size, g.mixed_labels
FROM corpus_files c JOIN g ON c.content = g.content
"""


def strip_ws(col: Column) -> Column:
    """Remove white space (as Python's ``str.strip`` sees it) at both ends."""
    ws = C.whitespace_class()
    return F.regexp_replace(col, f"^[{ws}]+|[{ws}]+$", "")


# --------------------------------------------------------------------------
# Mailbox triage


def mailbox_labels(mbox: DataFrame) -> DataFrame:
    """Each distinct archived message's label list (``[]`` when unlabelled).

    Every delivered row is decoded and the decoded rows are de-duplicated, so
    only keys, labels and headers are shuffled, never the message bytes.
    """
    view = decode_mailbox_view(mbox.select(*KEY, "content"), keep=KEY, envelope=True).dropDuplicates(list(KEY))
    return view.select(
        "archive",
        "ordinal",
        "labels",
        F.coalesce(F.size("labels") > 0, F.lit(False)).alias("labelled"),
    )


def skipped() -> Column:
    """Whether the mail provider put a message, by its ``labels``, among spam or trash."""
    return F.arrays_overlap(F.col("labels"), F.array(*[F.lit(x) for x in SKIP_LABELS]))


def triage_messages(labels: DataFrame) -> DataFrame:
    """Route each message to ``skip`` (labelled Spam or Trash) or ``review``."""
    return labels.select(
        "archive",
        "ordinal",
        eml_name(F.col("ordinal")).alias("filename"),
        F.when(skipped(), F.lit("skip")).otherwise(F.lit("review")).alias("route"),
        F.when(F.col("labelled"), F.array_join("labels", ", ")).otherwise(F.lit("(no labels)")).alias("detail"),
    )


def triage_totals() -> list[Column]:
    """Aggregates over ``labels``: total, spam or trash, likely legitimate and unlabelled messages."""
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(skipped()).alias("spam_trash"),
        F.count_if(~skipped() & (F.size("labels") > 0)).alias("likely_legit"),
        F.count_if(F.size("labels") == 0).alias("unlabelled"),
    ]


def triage_counts(labels: DataFrame) -> DataFrame:
    """Message counts by route and by whether a message is labelled."""
    return labels.agg(*triage_totals())


def write_triage_lists(triaged: DataFrame, path: str) -> None:
    """Skip and review lists as tab-separated text, sorted by archive and file name.

    Rows are range-partitioned on ``(route, archive, filename)``, so each list
    is written by many tasks and its part files, read in name order, are in
    sort order. Partitioning on the route alone would send a whole list
    through one task.
    """
    rows = (
        triaged.where(F.col("route").isNotNull())
        .select("route", "archive", "filename", "detail")
        .repartitionByRange("route", "archive", "filename")
        .sortWithinPartitions("route", "archive", "filename")
    )
    with save_mode(path) as mode:
        rows.write.mode(mode).partitionBy("route").options(sep="\t", header="false", quote='"', escape='"').csv(path)


def mailbox_label_frequency(labels: DataFrame) -> DataFrame:
    """Distinct messages carrying each label value."""
    return (
        labels.select(*KEY, F.explode(F.array_distinct("labels")).alias("label"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


# --------------------------------------------------------------------------
# Review sampling


def sample_messages(mbox: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` distinct archived messages, a seeded uniform draw.

    Messages are ordered by a seeded 64-bit hash of their key, a random
    permutation that does not depend on partitioning; the first ``n`` keys
    form a bounded top-k over the distinct keys. Only the drawn messages'
    bytes are fetched (a semi join, broadcast when ``n`` is small enough),
    de-duplicated and passed through the envelope split.
    """
    keys = mbox.select(*KEY).dropDuplicates()
    keyed = keys.withColumn("_h", F.xxhash64(F.lit(seed), "archive", "ordinal"))
    drawn_keys = keyed.orderBy("_h", "archive", "ordinal").limit(n).select(*KEY)
    if n <= MAX_BROADCAST_SAMPLE:
        drawn_keys = F.broadcast(drawn_keys)
    drawn = (
        mbox.select(*KEY, "content")
        .join(drawn_keys, list(KEY), "left_semi")
        .dropDuplicates(list(KEY))
    )
    split = split_envelopes(drawn, keep=KEY, balance=False)
    return split.select("archive", "ordinal", eml_name(F.col("ordinal")).alias("filename"), "content")


def with_headers(df: DataFrame, keep, balance: bool = True) -> DataFrame:
    """Unfolded sender and subject with placeholders for absent headers.

    ``balance=False`` for an input that comes out of a shuffle (see ``spread``).
    """
    view = decode_mailbox_view(df, keep=keep, balance=balance)
    readable = F.col("error").isNull()
    return view.select(
        *keep,
        F.when(readable, F.coalesce("sender", F.lit("(no sender)"))).alias("sender"),
        F.when(readable, F.coalesce("subject", F.lit("(no subject)"))).alias("subject"),
        "error",
    )


# --------------------------------------------------------------------------
# Review uploads


def normalised_decision(col: Column) -> Column:
    return F.lower(strip_ws(col))


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """The current row of each reviewed file name: latest time, ties to the greatest content."""
    current = uploads.groupBy("filename").agg(
        F.max(F.struct("reviewed_at", "content", "decision", "reviewer")).alias("_c")
    )
    return current.select("filename", "_c.reviewed_at", "_c.content", "_c.decision", "_c.reviewer")


def review_listing(uploads: DataFrame) -> DataFrame:
    """File name, sender and subject of each reviewed message's current upload, by file name."""
    return with_headers(latest_uploads(uploads).select("filename", "content"), keep=("filename",),
                        balance=False).orderBy(
        "filename"
    )


def latest_review_decisions(uploads: DataFrame) -> DataFrame:
    """Current decision per file name, its reviewer and time, review count and whether it changed.

    The current row is a grouped ``max`` that combines on the map side, so a
    name reviewed very often sends one row per task, not all its uploads.
    Exact repeats are recognised by a fingerprint of the fields with the
    content's SHA-256 digest and length, so counting distinct reviews
    shuffles digests rather than message bytes.
    """
    fingerprint = F.struct(
        "reviewed_at", "reviewer", "decision", F.sha2("content", 256), F.length("content")
    )
    per_name = uploads.groupBy("filename").agg(
        F.max(F.struct("reviewed_at", "content", "decision", "reviewer")).alias("_c"),
        F.countDistinct(fingerprint).alias("reviews"),
        (F.countDistinct(normalised_decision(F.col("decision"))) > 1).alias("changed"),
    )
    return per_name.select(
        "filename",
        normalised_decision(F.col("_c.decision")).alias("decision"),
        F.col("_c.reviewer").alias("reviewer"),
        F.col("_c.reviewed_at").alias("reviewed_at"),
        "reviews",
        "changed",
    )


def approved_uploads(uploads: DataFrame) -> DataFrame:
    """Current uploads whose decision is ``legit``, as corpus rows of class 0."""
    current = latest_uploads(uploads)
    return current.where(normalised_decision(F.col("decision")) == "legit").select(
        F.concat(F.lit("legit/"), F.col("filename")).alias("msg_id"),
        F.lit(0).alias("label"),
        "content",
    )


def merge_approved(corpus: DataFrame, approved: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """The corpus after upserting approved corpus rows by ``msg_id``; ``source`` marks merged rows."""
    stored = corpus.select("msg_id", F.col("label").cast("int").alias("label"), "content")
    return upsert_by_id(stored, approved, broadcast_keys=broadcast_keys, source=("corpus", "review"))


def merge_corpus(corpus: DataFrame, uploads: DataFrame) -> DataFrame:
    """The corpus after upserting approved reviews by file name; reviewed copies win."""
    return merge_approved(corpus, approved_uploads(uploads))


def decided_uploads(uploads: DataFrame) -> DataFrame:
    """filename, msg_id, label and content of the current uploads that were judged legitimate (0) or phishing (1)."""
    decision = normalised_decision(F.col("decision"))
    current = latest_uploads(uploads).withColumn("folder", decision).where(F.col("folder").isin("legit", "phishing"))
    return current.select(
        "filename",
        F.concat_ws("/", "folder", "filename").alias("msg_id"),
        (F.col("folder") == "phishing").cast("int").alias("label"),
        "content",
    )


def apply_decisions(corpus: DataFrame, decided: DataFrame, broadcast_keys: bool = False) -> DataFrame:
    """The corpus with every decided message stored under its class, and under no other.

    A decided message replaces the stored files of its name in both folders, so
    one that changes its class leaves nothing behind. ``broadcast_keys`` as for
    ``upsert_by_id``.
    """
    names = decided.select(F.explode(F.array(*[F.concat(F.lit(f), F.col("filename")) for f in ("legit/", "phishing/")])).alias("msg_id"))
    kept = corpus.join(F.broadcast(names) if broadcast_keys else names, "msg_id", "left_anti")
    return kept.select("msg_id", F.col("label").cast("int").alias("label"), "content").unionByName(decided.drop("filename"))


# --------------------------------------------------------------------------
# Corpus look-ups


def duplicate_corpus_contents(corpus: DataFrame, hot_group_files: int = HOT_GROUP_FILES) -> DataFrame:
    """Files whose bytes equal another file's, with the group's first id, size and label mix.

    Contents are grouped by SHA-256 digest and length rather than by the bytes
    themselves, so the shuffle carries 40 bytes per file instead of the file.
    The group figures combine on the map side, so a hot group (say, all empty
    files) adds one partial row per task.

    Joining the figures back to the files would send every file of a hot
    group to one task. Groups with more than ``hot_group_files`` files are
    therefore broadcast instead: there are at most ``files / hot_group_files``
    of them. Their files get a join key of their own that matches no group,
    so they spread evenly through the shuffle of the remaining join, in which
    no key has more than ``hot_group_files`` files.
    """
    keys = ["_digest", "_len"]
    keyed = corpus.select(
        "msg_id", "label", F.sha2("content", 256).alias("_digest"), F.length("content").alias("_len")
    )
    groups = (
        keyed.groupBy(*keys)
        .agg(
            F.min("msg_id").alias("group_id"),
            F.count(F.lit(1)).alias("group_size"),
            (F.min("label") != F.max("label")).alias("mixed_labels"),
        )
        .where(F.col("group_size") > 1)
        .select(*keys, F.struct("group_id", "group_size", "mixed_labels").alias("_group"))
    )
    hot = groups.where(F.col("_group.group_size") > hot_group_files).withColumnRenamed("_group", "_hot")
    cold = groups.where(F.col("_group.group_size") <= hot_group_files).withColumnRenamed("_digest", "_key")
    tagged = keyed.join(F.broadcast(hot), keys, "left")
    own_key = F.when(F.col("_hot").isNotNull(), F.concat(F.lit("hot:"), F.col("msg_id"))).otherwise(F.col("_digest"))
    joined = tagged.withColumn("_key", own_key).join(cold, ["_key", "_len"], "left")
    group = F.coalesce(F.col("_hot"), F.col("_group"))
    return joined.where(group.isNotNull()).select(
        "msg_id",
        group["group_id"].alias("group_id"),
        group["group_size"].alias("group_size"),
        group["mixed_labels"].alias("mixed_labels"),
    )


def inspect_messages(ids: DataFrame, decoded: DataFrame, matched_brand: Column) -> DataFrame:
    """Sender details, subject and the first 400 body characters of chosen messages.

    ``ids`` holds the requested ``msg_id`` values; unknown ids come back with
    ``found`` false and nulls. ``decoded`` carries identities (``actual_domain``).
    """
    wanted = ids.select("msg_id").where(F.col("msg_id").isNotNull()).distinct()
    ok = F.col("error").isNull()
    details = decoded.select(
        "msg_id",
        F.when(ok, F.col("sender")).alias("sender"),
        F.when(ok, F.col("display_name")).alias("display_name"),
        F.when(ok, F.col("actual_domain")).alias("actual_domain"),
        F.when(ok, matched_brand).alias("matched_brand"),
        F.when(ok, F.col("subject")).alias("subject"),
        F.when(ok, F.substring(F.coalesce("body", F.lit("")), 1, 400)).alias("body_head"),
        "error",
        F.lit(True).alias("found"),
    )
    return wanted.join(details, "msg_id", "left").select(
        "msg_id",
        F.coalesce("found", F.lit(False)).alias("found"),
        "sender",
        "display_name",
        "actual_domain",
        "matched_brand",
        "subject",
        "body_head",
        "error",
    )
