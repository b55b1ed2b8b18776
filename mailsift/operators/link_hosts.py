"""Hosts that messages link to, and those among them that imitate a brand's domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import good_rows
from mailsift.operators.signals import links, near_domain
from mailsift.rules import Rules


def link_host(url: Column) -> Column:
    """The lower-cased host of a web link without user, port and punctuation at its end; '' for other links."""
    space = C.whitespace_class()
    rest = F.regexp_extract(url, rf"(?i)^[{space}]*https?://([^/?#]*)", 1)
    host = F.regexp_replace(F.substring_index(rest, "@", -1), r"[^\p{L}\p{N}]+$", "")
    return F.lower(F.regexp_replace(host, r":[0-9]+$", ""))


def linked_hosts() -> Column:
    """The hosts that a decoded message links to, in its plain text or in HTML anchors, each once."""
    hrefs = F.transform(F.coalesce("anchors", F.array().cast("array<struct<href:string,text:string>>")), lambda a: a["href"])
    return F.array_remove(F.array_distinct(F.transform(F.concat(links(), hrefs), link_host)), "")


def message_hosts(decoded: DataFrame) -> DataFrame:
    """One row (label, host) for each host that a decodable message links to."""
    return good_rows(decoded).select("label", F.explode(linked_hosts()).alias("host"))


def lookalike_link_hosts(decoded: DataFrame, rules: Rules) -> DataFrame:
    """host, near_domain, and the phishing and legitimate messages that link to each host near a brand's domain.

    Hosts are counted first, with partial counts in every task, and then judged
    once each by the rule for sender domains.
    """
    counts = message_hosts(decoded).groupBy("host").agg(
        F.count_if(F.col("label") == 1).alias("phishing"), F.count_if(F.col("label") == 0).alias("legit")
    )
    judged = counts.withColumnRenamed("host", "actual_domain").withColumn("near_domain", near_domain(rules))
    return judged.where("near_domain is not null").select(F.col("actual_domain").alias("host"), "near_domain", "phishing", "legit")
