"""Phishing campaigns: messages that reuse a sending address or a subject, directly or over other messages.

Addresses and subjects are the nodes of a graph, and each message that has
both links its two. Connected components of these nodes are the campaigns, so
a subject that a third of all mail has is one node with as many links as it
has distinct addresses, not a group of messages that meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import good_rows


def normal_subject(subject: Column) -> Column:
    """The subject in lower case, each run of white space one blank, without any at its ends."""
    return F.lower(F.trim(F.regexp_replace(subject, f"[{C.whitespace_class()}]+", " ")))


def _node(kind: str, value: Column) -> Column:
    """A digest that stands for an address or a subject."""
    return F.unhex(F.md5(F.concat(F.lit(kind), value)))


def connected(links: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that links lead to.

    Each turn first points the larger neighbours of every node, then its
    smaller ones, at the smallest node around it, until all nodes of a
    component point at its root. The number of turns grows with the logarithm
    of the longest chain. ``store(df, name)`` writes a table and reads it back;
    the smallest neighbours are stored before they are joined, so that Spark
    can divide the links of a busy node among tasks.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = store(edges, "links-0")
    turn = 0
    while True:
        turn += 1
        around = edges.union(edges.select("b", "a"))
        least = around.groupBy("a").agg(F.min("b").alias("b"))
        least = store(least.select(F.col("a").alias("node"), F.least("a", "b").alias("root")), f"around-{turn}")
        up = around.join(least, F.col("a") == F.col("node")).where("b > a")
        up = store(up.select(F.col("b").alias("a"), F.col("root").alias("b")).distinct(), f"up-{turn}")
        least = up.groupBy("a").agg(F.min("b").alias("b"))
        least = store(least.select(F.col("a").alias("node"), F.col("b").alias("root")), f"below-{turn}")
        down = up.join(least, F.col("a") == F.col("node")).where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = store(down.union(least).distinct(), f"links-{turn}")
        # Done when every node points at one root, and no root points anywhere.
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("points")).union(edges.select("b", F.lit(0)))
        ends = ends.groupBy("node").agg(F.sum("points").alias("points"), F.min("points").alias("least"))
        if ends.where("points > 1 or points = 1 and least = 0").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def phishing_campaigns(decoded: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """msg_id, campaign (its smallest msg_id) and messages (their number) of every decodable phishing message.

    Messages with the same sending address or the same subject belong
    together; addresses without ``@`` and empty subjects tie nothing. A message
    without ties is a campaign of its own. ``decoded`` is ``decode_messages``
    output; ``store`` as for :func:`connected`.
    """
    address, subject = F.lower("actual_address"), normal_subject(F.col("subject"))
    mail = good_rows(decoded).where("label = 1").select(
        "msg_id",
        F.when(address.contains("@"), _node("address ", address)).alias("a"),
        F.when(subject != "", _node("subject ", subject)).alias("b"),
    )
    mail = store(mail, "ties")
    roots = connected(mail.select("a", "b").dropna(), store)
    alone = _node("message ", F.col("msg_id"))
    tied = mail.select("msg_id", F.coalesce("a", "b", alone).alias("tie")).join(roots, F.col("tie") == F.col("node"), "left")
    tied = store(tied.select("msg_id", F.coalesce("root", "tie").alias("root")), "members")
    sizes = tied.groupBy("root").agg(F.min("msg_id").alias("campaign"), F.count(F.lit(1)).alias("messages"))
    return tied.join(store(sizes, "campaigns"), "root").select("msg_id", "campaign", "messages")
