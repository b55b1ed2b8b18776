"""Sharding on a consistent-hash ring with bounded loads.

Every shard owns ``points`` places on the ring; a row belongs to the first place clockwise of its own. No shard takes
more than its capacity: what overflows continues clockwise to the next shard with room. Capacities differ by one row
at most, so shards are as equal in rows as they can be, while a new shard moves few rows besides those it takes.

Only the number of rows between two neighbouring places is needed to plan who takes what: at most ``shards * points``
counts, whatever the number of rows. Rows then find their shard by their rank on the ring. Rows with equal ids lie at
one place and are told apart by their content; fully equal rows are interchangeable. A null id has a place too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.running import running_total
from mailsift.llm.storage import new_folder, stored


def places(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Ring places in order, and the shard that owns each."""
    digests = [hashlib.blake2b(f"{s}:{p}".encode(), digest_size=8).digest() for s in range(shards) for p in range(points)]
    at = np.frombuffer(b"".join(digests), dtype="<i8")
    order = np.argsort(at, kind="stable")
    return at[order], np.repeat(np.arange(shards), points)[order]


def allocate(counts: Sequence[int], owners: Sequence[int], shards: int) -> list[tuple[int, int, int]]:
    """Runs of ring ranks as (first rank, shard, first slot in the shard), in rank order.

    ``counts[i]`` rows lie in the arc that ends at place ``i``. In turn ``t`` every arc offers what it has left to the
    place ``t`` steps clockwise.
    """
    total = sum(counts)
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(int).tolist() if len(counts) else []
    waiting = [(arc, first[arc], int(n)) for arc, n in enumerate(counts) if n]
    runs = []
    for turn in range(len(owners)):
        later = []
        for arc, rank, left in waiting:
            shard = int(owners[(arc + turn) % len(owners)])
            taken = min(left, capacity[shard] - used[shard])
            if taken:
                runs.append((rank, shard, used[shard]))
                used[shard] += taken
            if left > taken:
                later.append((arc, rank + taken, left - taken))
        waiting = later
        if not waiting:
            break
    return sorted(runs)


def assign(rows: DataFrame, key: str, ties: list[str], shards: int, points: int = 128) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard) to every row.

    They replace columns of these names. ``rows`` should be narrow, without the documents' texts: it is stored once.
    """
    rows = rows.drop("shard", "slot")
    at, owners = places(shards, points)

    @F.pandas_udf("int")
    def arc(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(at, place.to_numpy()) % len(at))

    placed = rows.withColumn("__place", F.xxhash64(F.lit("ring"), F.col(key))).withColumn("__one", F.lit(1))
    placed = stored(placed, new_folder(rows.sparkSession, "ring"), "placed")
    counts = np.zeros(len(at), dtype=int)
    for r in placed.groupBy(arc("__place").alias("arc")).count().collect():  # one row per place of the ring at most
        counts[r["arc"]] = r["count"]
    # Ranks start at the lowest place, so rows beyond the last place, which belong to the first, are an arc of their own.
    beyond = placed.where(F.col("__place") > int(at[-1])).count()
    counts[0] -= beyond
    runs = allocate([*counts.tolist(), beyond], [*owners.tolist(), int(owners[0])], shards)
    firsts, shard_of, slots = (np.array(x, dtype=np.int64) for x in zip(*runs)) if runs else (np.zeros(1, np.int64),) * 3

    @F.pandas_udf("shard int, slot long")
    def seat(rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(firsts, rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"shard": shard_of[run].astype(np.int32), "slot": slots[run] + rank.to_numpy() - firsts[run]})

    ranked = running_total(placed, [], "__place", [key, *ties], "__one", "__rank")
    return ranked.withColumn("__seat", seat("__rank")).select(*rows.columns, "__seat.shard", "__seat.slot")
