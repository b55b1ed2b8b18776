"""Mixing sources to target weights on a low-discrepancy schedule of equal-token blocks.

Each source's documents are shuffled by a seeded hash, laid end to end and cut into blocks of ``BLOCK`` words; a
source with a target above its size is read again from its start. Every source owns as many neighbouring cells of a
grid as it needs blocks; the van der Corput order of the grid (the cell's bits reversed) is the time at which a cell
is served, so at any time each source has had its share of the blocks so far, to within a few. A source's cells are
ranked by time, and its ``r``-th slot takes its ``r``-th block. The last block is cut where the target is reached.

Null or empty texts have no words and are never taken. A null source is a source of its own, and comes last. Repeated
rows count as often as they occur. Sources are components of the mixture: one row for each is read by the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.running import running_total
from mailsift.llm.storage import new_folder, stored, unique

BLOCK = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, least: float, most: float) -> list[float]:
    """Share ``total`` by weight, each target held between ``least`` and ``most`` times its source's size.

    What a bound holds back or adds is shared again by weight among the others, until all bounds hold.
    """
    low, high = [least * s for s in sizes], [most * s for s in sizes]
    total = min(max(total, sum(low)), sum(high))

    def at(rate: float) -> list[float]:
        return [min(max(rate * w, a), b) for w, a, b in zip(weights, low, high)]

    # The sum rises with the rate in straight pieces between the rates at which a bound is met.
    turns = sorted({x / w for w, a, b in zip(weights, low, high) for x in (a, b)})
    below = 0.0
    for turn in turns:
        if sum(at(turn)) >= total:
            free = [i for i, w in enumerate(weights) if low[i] < turn * w and below * w < high[i]]
            fixed = sum(x for i, x in enumerate(at((below + turn) / 2)) if i not in set(free))
            rate = (total - fixed) / sum(weights[i] for i in free) if free else turn
            return at(rate)
        below = turn
    return high


def plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, least: float = 0, most: float = 2,
         seed: int = 0, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The mixture of ``docs`` (doc_id, text, source).

    Returns the documents (doc_id, size, source_size, target, ``row``) and the schedule: pieces (time, row, doc_id,
    pass, from_word, words) that in order of time are the mixture. ``weights`` go to the sources in order of their
    names, repeating. ``row`` gives each row a key of its own.
    """
    folder = new_folder(docs.sparkSession, "source-mix")
    row = F.expr("uuid()") if row is None else row
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("__text"), row.alias("row"))
    rows = stored(rows.withColumn("__shuffled", F.xxhash64(F.lit(seed), "doc_id", "__text")), folder, "sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, r["source"] or ""))
    names, sizes = [r["source"] for r in found], [r["size"] for r in found]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), least, most)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(i, n, s, float(t), math.floor(t + 0.5)) for i, (n, s, t) in enumerate(zip(names, sizes, wanted))],
        "k int, source string, source_size long, target double, words long",
    )
    starts = running_total(rows, ["source"], "__shuffled", ["doc_id"], "size", "start")
    s = sources.withColumnRenamed("source", "__source")
    starts = stored(starts.join(F.broadcast(s), F.col("source").eqNullSafe(F.col("__source"))), folder, "laid")

    passes = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("pass")
    spans = starts.where("size > 0").select("*", passes).withColumn("lo", F.col("pass") * F.col("source_size") + F.col("start"))
    spans = spans.where("lo < words").withColumn("hi", F.least(F.col("lo") + F.col("size"), F.col("words")))
    blocks = F.explode(F.sequence(F.expr(f"lo div {BLOCK}"), F.expr(f"(hi - 1) div {BLOCK}"))).alias("block")
    pieces = spans.select("k", "row", "doc_id", "pass", "lo", "hi", blocks)
    begin = F.greatest("lo", F.col("block") * BLOCK)
    pieces = pieces.select(
        "k", "block", "row", "doc_id", "pass", (begin - F.col("lo")).alias("from_word"),
        (F.least("hi", (F.col("block") + 1) * BLOCK) - begin).alias("words"),
    )
    slots = schedule(docs, [-(-math.floor(t + 0.5) // BLOCK) for t in wanted], folder)
    mixed = pieces.join(slots, ["k", "block"]).select("time", "row", "doc_id", "pass", "from_word", "words")
    return starts.select("row", "doc_id", "size", "source_size", "target"), mixed


def schedule(docs: DataFrame, blocks: Sequence[int], folder: str) -> DataFrame:
    """A row (k, block, time) for each of the ``blocks[k]`` blocks of source ``k``."""
    ends = np.cumsum(np.array(blocks, dtype=np.int64)) if len(blocks) else np.zeros(1, np.int64)
    bits = max(1, int(ends[-1] - 1).bit_length())

    @F.pandas_udf("int")
    def owner(cell: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(ends, cell.to_numpy(), side="right").astype(np.int32))

    reverse = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    cells = docs.sparkSession.range(int(ends[-1])).select(owner("id").alias("k"), reverse.alias("time"))
    # Spread over all longs, so that equal pieces of the order hold equal numbers of cells.
    cells = cells.withColumn("__order", F.shiftleft("time", 64 - bits).bitwiseXOR(F.lit(-(2**63)))).withColumn("__one", F.lit(1))
    ranked = running_total(stored(cells, folder, "cells"), ["k"], "__order", [], "__one", "block")
    return ranked.select("k", "block", "time")


def taken(docs: DataFrame) -> DataFrame:
    """How many words the mixture takes of each document, repeats counted, and the time that first serves it (or null)."""
    rows, mixed = plan(docs)
    words = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.min("time").alias("first_time"))
    rows = rows.join(words, "row", "left")
    count = F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    return rows.select("doc_id", "size", "source_size", "target", count, "first_time")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """``docs`` in the order of the mixture, each document as often as that begins it: once at least, so that none is lost.

    Texts without words come first. Written to files, each file is a stretch of the mixture. Read ``docs`` from storage:
    with unique ids it is scanned three times. Otherwise rows are stored with a key of their own, texts and all.
    """
    if unique(docs, "doc_id"):
        rows = docs.withColumn("__row", F.col("doc_id"))
    else:
        rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), new_folder(docs.sparkSession, "mixed"), "rows")
    _, mixed = plan(rows, weights, share, least=1, row=F.col("__row"))
    begun = mixed.where("from_word = 0").select(F.col("row").alias("__begun"), F.col("time").alias("__time"))
    ordered = rows.join(begun, F.col("__row") == F.col("__begun"), "left").orderBy("__time", "__row")
    return ordered.select(docs.columns)
