"""Profiles of the feature table and of the mail around it.

All profiles are grouped aggregates with partial (map-side) aggregation, so
a hot key such as one sending domain or one link host is combined within
each task before the shuffle. "Per class plus overall" uses ``rollup``,
which yields the group rows and the grand total in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.signals import FEATURES

AUTH_FLAGS = ("spf_pass", "dkim_pass", "dmarc_pass")

# Reference statement of narration_outcomes for DuckDB over the narration_replies table.
NARRATION_OUTCOMES_SQL = """
SELECT CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code = 200 THEN 'answered' ELSE 'error' END AS outcome,
       count(*) AS requests,
       count(DISTINCT msg_id) AS messages,
       count(*) FILTER (WHERE status_code = 200 AND (reply IS NULL OR regexp_matches(reply, '^\\s*$'))) AS blank,
       avg(latency_ms) AS mean_latency_ms
FROM narration_replies
GROUP BY 1
"""


def class_counts(features: DataFrame) -> DataFrame:
    """Feature rows per label, plus the overall count under label null."""
    return features.rollup("label").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("label").cast("int").alias("label"), "n"
    )


def flag_totals(features: DataFrame, feature: str = "homograph_domain") -> DataFrame:
    """Sum of one feature per label and overall, with the row count it is out of."""
    return features.rollup("label").agg(
        F.sum(F.col(feature)).cast("bigint").alias("flagged"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.col("label").cast("int").alias("label"), "flagged", "n")


def _long_form(features: DataFrame) -> DataFrame:
    """One row per (message, feature) with the feature value."""
    return features.unpivot("label", list(FEATURES), "feature", "value")


def feature_histogram(features: DataFrame) -> DataFrame:
    """Occurrences of each value of each feature, per label and overall (label null).

    One aggregation with two grouping sets, (feature, label, value) and
    (feature, value), so the table is read and unpivoted once.
    """
    long = _long_form(features)
    return (
        long.groupingSets([["feature", "label", "value"], ["feature", "value"]], "feature", "label", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("feature", F.col("label").cast("int").alias("label"), "value", "n")
    )


def signal_rates_by_label(features: DataFrame) -> DataFrame:
    """Per feature and label (null for all rows): rows, rows above 0, and mean value.

    One aggregation with the grouping sets (feature, label) and (feature).
    """
    long = _long_form(features)
    return (
        long.groupingSets([["feature", "label"], ["feature"]], "feature", "label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value") > 0).alias("fired"),
            F.avg("value").alias("mean"),
        )
        .select("feature", F.col("label").cast("int").alias("label"), "n", "fired", "mean")
    )


def feature_correlation(features: DataFrame) -> DataFrame:
    """Pearson matrix of the three authentication flags; null where a column is constant.

    One aggregate computes every moment; the nine cells are a projection of it.
    """
    cols = AUTH_FLAGS
    moments = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        moments.append(F.sum(F.col(c).cast("double")).alias(f"s_{c}"))
    for i, a in enumerate(cols):
        for b in cols[i:]:
            moments.append(F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"p_{a}_{b}"))
    m = features.agg(*moments)

    def cov(a, b):
        key = f"p_{a}_{b}" if cols.index(a) <= cols.index(b) else f"p_{b}_{a}"
        return F.col(key) / F.col("_n") - (F.col(f"s_{a}") / F.col("_n")) * (F.col(f"s_{b}") / F.col("_n"))

    cells = []
    for a in cols:
        for b in cols:
            va, vb = cov(a, a), cov(b, b)
            r = F.when((va > 1e-12) & (vb > 1e-12), cov(a, b) / F.sqrt(va * vb))
            cells.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r")))
    return m.select(F.inline(F.array(*cells)))


def auth_absence(verdicts: DataFrame) -> DataFrame:
    """Per label: messages with SPF and DKIM verdicts both 'none', out of all decodable ones."""
    return verdicts.groupBy("label").agg(
        F.count_if((F.col("spf") == "none") & (F.col("dkim") == "none")).alias("missing"),
        F.count(F.lit(1)).alias("total"),
    ).select("label", "missing", "total", (F.col("missing") / F.col("total")).alias("share"))


def brand_impersonation_summary(signals: DataFrame) -> DataFrame:
    """Per claimed brand and label: messages, foreign-domain claims, distinct sender domains."""
    return (
        signals.where(F.col("matched_brand").isNotNull())
        .groupBy("matched_brand", "label")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum("brand_mismatch").cast("bigint").alias("mismatched"),
            F.countDistinct("actual_domain").alias("domains"),
        )
    )


def sender_domain_profile(signals: DataFrame) -> DataFrame:
    """Per sending domain: volume, phishing count, distinct addresses, lookalike flags."""
    return (
        signals.withColumn("_domain", F.lower("actual_domain"))
        .groupBy("_domain")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("label") == 1).alias("phishing"),
            F.countDistinct(F.lower("actual_address")).alias("addresses"),
            F.sum("homograph_domain").cast("bigint").alias("lookalike"),
        )
        .withColumnRenamed("_domain", "actual_domain")
    )


def link_host_profile(links: DataFrame) -> DataFrame:
    """Per link host and label: messages linking to it and link occurrences."""
    host = F.lower(F.regexp_extract(F.col("link"), r"://([^/?#]*)", 1))
    return (
        links.select("msg_id", "label", F.explode("links").alias("link"))
        .select("msg_id", "label", host.alias("host"))
        .groupBy("host", "label")
        .agg(F.countDistinct("msg_id").alias("messages"), F.count(F.lit(1)).alias("links"))
    )


def reply_to_domain_pairs(identities: DataFrame) -> DataFrame:
    """Sender and Reply-To root domain pairs that trigger the Reply-To mismatch, per label."""
    sender_root = C.root_domain(F.col("actual_domain"))
    reply_root = C.root_domain(F.col("reply_domain"))
    mismatch = (F.col("actual_domain") != "") & (F.col("reply_domain") != "") & (sender_root != reply_root)
    return (
        identities.where(mismatch)
        .groupBy(sender_root.alias("sender_root"), reply_root.alias("reply_root"), "label")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def narration_outcomes(replies: DataFrame) -> DataFrame:
    """Narration requests by outcome with distinct messages, blank answers and mean latency."""
    outcome = (
        F.when(F.col("status_code").isNull(), F.lit("no_answer"))
        .when(F.col("status_code") == 200, F.lit("answered"))
        .otherwise(F.lit("error"))
    )
    blank = (F.col("status_code") == 200) & (
        F.col("reply").isNull() | (F.length(F.regexp_replace("reply", f"[{C.whitespace_class()}]", "")) == 0)
    )
    return (
        replies.withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("msg_id").alias("messages"),
            F.count_if(blank).alias("blank"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )
