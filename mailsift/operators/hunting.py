"""Archived mail that has a sending address or a link host in common with confirmed phishing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.operators.link_hosts import linked_hosts
from mailsift.operators.parsing import good_rows
from mailsift.sources.mbox import KEY


def indicators() -> Column:
    """What a decoded message can be recognised by, each (kind, value) once: its sending address and its links' hosts."""
    address = F.lower("actual_address")
    sender = F.when(address.contains("@"), F.struct(F.lit("sender").alias("kind"), address.alias("value")))
    hosts = F.transform(linked_hosts(), lambda h: F.struct(F.lit("link_host").alias("kind"), h.alias("value")))
    return F.array_compact(F.concat(F.array(sender), hosts))


def known_bad(decoded: DataFrame, percent: int = 95) -> DataFrame:
    """kind, value, phishing and legit of the indicators whose corpus messages are phishing to ``percent`` or more."""
    found = good_rows(decoded).select("label", F.explode(indicators()).alias("i")).groupBy("i.kind", "i.value")
    counts = found.agg(F.count_if(F.col("label") == 1).alias("phishing"), F.count_if(F.col("label") == 0).alias("legit"))
    return counts.where((F.col("phishing") > 0) & (100 * F.col("phishing") >= percent * (F.col("phishing") + F.col("legit"))))


def archived_indicators(decoded: DataFrame) -> DataFrame:
    """archive, ordinal, error and indicators of every distinct archived message; a failed one has none."""
    found = F.when(F.col("error").isNull(), indicators())
    return decoded.select(*KEY, "error", found.alias("indicators")).dropDuplicates(list(KEY))


def hunt(archived: DataFrame, bad: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The known-bad indicators of each archived message, with their corpus counts.

    ``store(df, name)`` writes a table and reads it back. Both sides come from
    storage, so that Spark can divide the messages that share a very common
    indicator.
    """
    archived, bad = store(archived, "archived"), store(bad, "known_bad")
    store(archived.where("error is not null").select(*KEY, "error"), "failed")
    seen = archived.select(*KEY, F.explode("indicators").alias("i")).select(*KEY, "i.kind", "i.value")
    return store(seen.join(bad, ["kind", "value"]).select(*KEY, "kind", "value", "phishing", "legit"), "matches")
