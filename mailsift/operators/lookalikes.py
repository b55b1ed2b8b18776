"""Lookalike sender domains: nearest brand domain by edit distance.

The brand dictionary is small, so each
sender domain is compared with every brand domain inside one projection:
no shuffle, no join, and a hot sender domain costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.parsing import good_rows, with_identities
from mailsift.rules import Rules


def nearest(domain: Column, rules: Rules) -> Column:
    """``struct(distance, ord, domain)`` of the closest brand domain, ties to the smaller ord."""
    candidates = [
        F.struct(
            F.levenshtein(domain, F.lit(d)).alias("distance"),
            F.lit(o).alias("ord"),
            F.lit(d).alias("domain"),
        )
        for o, _, d in rules.brand_domains
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def nearest_brand_domain(decoded: DataFrame, rules: Rules) -> DataFrame:
    """For each decodable phishing message with a sender domain, its nearest brand domain."""
    if not rules.brand_domains:
        raise ValueError("the brand dictionary is empty")
    senders = with_identities(good_rows(decoded)).where((F.col("label") == 1) & (F.col("actual_domain") != ""))
    return senders.select("msg_id", "actual_domain", nearest(F.col("actual_domain"), rules).alias("_n")).select(
        "msg_id",
        "actual_domain",
        F.col("_n.domain").alias("nearest"),
        F.col("_n.distance").cast("int").alias("distance"),
    )


def top_lookalikes(matches: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` closest matches, by distance then msg_id, ranked from 1.

    A bounded top-k: each partition keeps its best ``k`` before one small merge.
    """
    best = matches.orderBy("distance", "msg_id").limit(k)
    return best.select(
        F.row_number().over(Window.orderBy("distance", "msg_id")).cast("int").alias("rank"),
        "msg_id",
        "actual_domain",
        "nearest",
        "distance",
    )
