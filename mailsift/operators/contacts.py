"""Archived mail under the name of an earlier correspondent, from a domain that this name never used before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import decode_messages, good_rows, with_identities
from mailsift.sources.mbox import KEY

HOUR = 3_600_000_000


def named_mail(mbox: DataFrame) -> DataFrame:
    """archive, ordinal, arrival in microseconds, sender_name and sender_root of distinct messages that have both.

    Names are compared in lower case, with single blanks.
    """
    rows = mbox.select(*KEY, F.unix_micros("ingested_at").alias("arrived"), "content")
    decoded = with_identities(good_rows(decode_messages(rows, keep=(*KEY, "arrived"), bodies=False, envelope=True)))
    name = F.lower(F.trim(F.regexp_replace("display_name", r"\p{IsWhite_Space}+", " ")))
    mail = decoded.select(*KEY, "arrived", name.alias("sender_name"), C.root_domain(F.col("actual_domain")).alias("sender_root"))
    return mail.where("sender_name != '' and sender_root != ''").dropDuplicates(list(KEY))


def contact_impersonation(mail: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The first messages of a name from each further domain.

    ``earlier`` counts the name's messages that arrived before, ``first_root``
    is the domain that it was first seen with. ``mail`` is :func:`named_mail`;
    ``store(df, name)`` writes a table and reads it back.

    A name that very many messages share is counted by the hour: only messages
    of one hour are ordered together, and only hourly counts are summed up.
    """
    mail = store(mail.withColumn("hour", F.floor(F.col("arrived") / HOUR)), "named")
    roots = store(mail.groupBy("sender_name", "sender_root").agg(F.min("arrived").alias("arrived")), "roots")
    names = roots.groupBy("sender_name").agg(F.min(F.struct("arrived", "sender_root")).alias("first"))
    fresh = roots.join(names, "sender_name").where("arrived > first.arrived")
    fresh = fresh.select("sender_name", "sender_root", "arrived", F.col("first.sender_root").alias("first_root"))

    hours = mail.groupBy("sender_name", "hour").agg(F.count(F.lit(1)).alias("n"))
    until = Window.partitionBy("sender_name").orderBy("hour")
    hours = hours.select("sender_name", "hour", (F.sum("n").over(until) - F.col("n")).alias("before"))
    within = Window.partitionBy("sender_name", "hour").orderBy("arrived")
    placed = mail.withColumn("place", F.rank().over(within) - 1)
    found = placed.join(fresh, ["sender_name", "sender_root", "arrived"]).join(hours, ["sender_name", "hour"])
    return found.select(*KEY, "sender_name", "sender_root", "first_root", (F.col("before") + F.col("place")).alias("earlier"))
