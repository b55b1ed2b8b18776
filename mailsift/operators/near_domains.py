"""Joining domains by edit distance, for lists of brands or trusted senders that are too long to go through one by one.

Two names within ``k`` edits have a string in common that each gives by
deleting at most ``k`` characters. Names are joined on the hashes of these
strings and the pairs then measured, so the work follows the number of names
that are alike, not the product of both lists. For long names, which have too
many such strings, one of ``k + 1`` pieces must stand in the other name too,
at most ``k`` places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import decode_messages, good_rows, with_identities
from mailsift.sources.mbox import KEY

# Names up to this length are joined by deletions: about two thousand strings at most for two edits.
LONGEST = 64


def _shorter(text: Column) -> Column:
    """``text`` without each of its characters in turn."""
    without = F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    )
    return F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))


def _by_deletion(text: Column, edits: int) -> Column:
    found = step = F.array(text)
    for _ in range(edits):
        step = F.array_distinct(F.flatten(F.transform(step, _shorter)))
        found = F.concat(found, step)
    return F.transform(F.array_distinct(found), lambda x: F.xxhash64(x))


def _by_piece(text: Column, edits: int, shift: int, longer: int) -> Column:
    """Hashes of the pieces that a name of ``longer`` more characters is cut into, read ``shift`` places further on."""
    size = F.length(text) + longer
    pieces = []
    for i in range(edits + 1):
        begin, end = (F.floor(size * k / (edits + 1)).cast("int") for k in (i, i + 1))
        at = begin + shift
        piece = F.when(at >= 0, F.substring(text, at + 1, end - begin))
        pieces.append(F.when(piece.isNotNull(), F.xxhash64(size, F.lit(i), piece)))
    return F.array(*pieces)


def near_pairs(names: DataFrame, listed: DataFrame, edits: int = 2) -> DataFrame:
    """name, near and distance of every two names that are at most ``edits`` apart, equal ones included.

    ``names`` has distinct ``name`` values and ``listed`` distinct ``near`` values.
    """
    name, near = F.col("name"), F.col("near")
    none = F.array().cast("array<bigint>")
    steps = range(-edits, edits + 1)
    pieces = F.flatten(F.array(*[_by_piece(name, edits, shift, longer) for longer in steps for shift in steps]))
    of_name = F.concat(
        F.when(F.length(name) <= LONGEST + edits, _by_deletion(name, edits)).otherwise(none),
        F.when(F.length(name) > LONGEST - edits, F.array_compact(pieces)).otherwise(none),
    )
    of_listed = F.when(F.length(near) <= LONGEST, _by_deletion(near, edits)).otherwise(_by_piece(near, edits, 0, 0))
    left = names.select("name", F.explode(F.array_distinct(of_name)).alias("key"))
    right = listed.select("near", F.explode(F.array_distinct(of_listed)).alias("key"))
    distance = F.levenshtein("name", "near", edits)
    return left.join(right, "key").select("name", "near").distinct().select("name", "near", distance.alias("distance")).where("distance >= 0")


def deciding_brands(domains: DataFrame, brand_domains: DataFrame, edits: int = 2, min_length: int = 6) -> DataFrame:
    """name and near_domain of the ``name`` values of ``domains`` that are lookalikes of a brand's domain.

    The same rule as ``signals.near_domain``: the first brand domain, by
    ``ord``, that a name belongs to or is near decides, and belonging to it
    comes first. The list of brands may be of any length.
    """
    names = domains.select("name").where("name != ''").distinct()
    brands = brand_domains.groupBy(F.col("domain").alias("near")).agg(F.min("ord").alias("ord"))
    labels = F.split("name", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    owned = names.select("name", F.explode(parents).alias("near")).join(brands, "near").select("name", "near", "ord", F.lit(0).alias("like"))
    near = near_pairs(names, brands.select("near").where(F.length("near") >= min_length), edits)
    near = near.join(brands, "near").select("name", "near", "ord", F.lit(1).alias("like"))
    first = owned.union(near).groupBy("name").agg(F.min(F.struct("ord", "like", "near")).alias("first"))
    return first.where("first.like = 1").select("name", F.col("first.near").alias("near_domain"))


def homograph_domains(decoded: DataFrame, brand_domains: DataFrame) -> DataFrame:
    """``signals.homograph_domains`` for a list of brands of any length; the brands are joined, not written into the plan."""
    senders = with_identities(good_rows(decoded)).select("msg_id", F.col("actual_domain").alias("name"))
    return senders.join(deciding_brands(senders, brand_domains), "name", "left").select(
        "msg_id", F.col("near_domain").isNotNull().cast("int").alias("homograph_domain"), "near_domain"
    )


def sender_roots(mail: DataFrame, keep: tuple, envelope: bool = False) -> DataFrame:
    """``keep`` and the sending domain's ``root`` of the messages that decode and have one; IP addresses have none."""
    senders = with_identities(good_rows(decode_messages(mail, keep=keep, bodies=False, envelope=envelope)))
    named = senders.where((F.col("actual_domain") != "") & ~F.col("actual_domain").contains("["))
    return named.select(*keep, C.root_domain(F.col("actual_domain")).alias("root"))


def trusted_sender_lookalikes(corpus: DataFrame, mbox: DataFrame, edits: int = 2, min_length: int = 6) -> DataFrame:
    """sender_root, trusted_root, distance and messages of archived senders that imitate a domain of legitimate mail.

    A root is trusted when more than half of its corpus messages are legitimate.
    """
    known = sender_roots(corpus, ("msg_id", "label")).groupBy("root").agg(F.avg((F.col("label") == 0).cast("double")).alias("legit"))
    trusted = known.where("legit > 0.5").select(F.col("root").alias("near"))
    arrived = sender_roots(mbox.select(*KEY, "content"), KEY, envelope=True).dropDuplicates(list(KEY))
    counts = arrived.groupBy(F.col("root").alias("name")).agg(F.count(F.lit(1)).alias("messages"))
    counts = counts.join(trusted, F.col("name") == F.col("near"), "left_anti")
    pairs = near_pairs(counts.select("name"), trusted.where(F.length("near") >= min_length), edits)
    return pairs.join(counts, "name").select(
        F.col("name").alias("sender_root"), F.col("near").alias("trusted_root"), F.col("distance").cast("int").alias("distance"), "messages"
    )
