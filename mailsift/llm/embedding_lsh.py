"""Near-duplicate embeddings by p-stable hashing, with exact cosine checks.

A normalised vector falls into a bucket of each table: ``PROJECTIONS`` random projections, quantised to steps of
``STEP``. Two vectors just at the threshold miss each other in all tables once in ``1 / MISS`` pairs; closer ones more
rarely. Vectors that share a bucket are compared exactly, in double precision, and a pair counts in the first table
that it shares. A bucket larger than ``PART`` is cut into parts, and every two parts meet in a task of their own.

Equal vectors are one until the end. Vectors link only if their labels are equal and not null and they have as many
dimensions. A vector that is null, zero, or holds a null or a value that isn't finite links with nothing. Rows with one
id are one document: their links add up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import components
from mailsift.llm.groups import map_groups
from mailsift.llm.storage import new_folder, stored

PROJECTIONS, STEP = 16, 2.0
MISS = 1e-6
PART = 2048


def table_count(cosine: float) -> int:
    """Tables needed for ``MISS``, from the chance that two vectors at the threshold share a step."""
    r = STEP / math.sqrt(2 - 2 * cosine)
    one = math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))
    return math.ceil(math.log(MISS) / math.log(1 - one**PROJECTIONS))


def _unit(vectors: list) -> np.ndarray:
    v = np.array(vectors, dtype=np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _hash(tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            keys: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                rng = np.random.default_rng(size)
                lines = rng.normal(size=(size, tables * PROJECTIONS))
                shifts = rng.uniform(0, STEP, tables * PROJECTIONS)
                factors = rng.integers(1, 2**63, PROJECTIONS, dtype=np.int64)
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                for a in range(0, len(at), 1024):
                    some = at[a : a + 1024]
                    steps = np.floor((_unit([vectors[i] for i in some]) @ lines + shifts) / STEP).astype(np.int64)
                    found = (steps.reshape(len(some), tables, PROJECTIONS) * factors).sum(axis=2)
                    for i, k in zip(some, found):
                        keys[i] = k
            columns = [*batch.columns, pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "keys"])

    return run


def _compare(cosine: float):
    def run(group: pa.Table) -> pa.RecordBatch | None:
        ids, copies, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
        table = group["place"][0].as_py()
        unit, keys = _unit(group["vector"].to_pylist()), np.array(group["keys"].to_pylist())
        same = group["p"][0].as_py() == group["q"][0].as_py()
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if not same:
            near &= part[:, None] != part[None]
        if not near.any():
            return None
        roots = np.arange(len(ids))
        while True:
            low = np.array([min(r, roots[row].min(initial=len(ids))) for r, row in zip(roots, near)])
            low = low[low]
            if (low == roots).all():
                break
            roots = low
        links = np.zeros(len(ids), dtype=np.int64)
        for i in np.flatnonzero(near.any(axis=1)):
            others = np.flatnonzero(near[i])
            fresh = ~(keys[others, :table] == keys[i, :table]).any(axis=1)
            links[i] = copies[others[fresh]].sum()
        out = np.flatnonzero(near.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(ids[out]), pa.array(links[out]), pa.array(ids[roots[out]])], ["node", "links", "lead"])

    return run


def linked(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``embeddings`` (vec_id, embedding, label)."""
    folder = new_folder(embeddings.sparkSession, "embedding-lsh")
    rows = embeddings.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    good = rows.where(F.col("label").isNotNull() & sound)
    nodes = good.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    nodes = nodes.withColumn("node", F.xxhash64("label", "vector"))
    hashed = nodes.mapInArrow(_hash(table_count(cosine)), "label int, vector array<double>, id long, copies long, node long, keys array<long>")
    hashed = stored(hashed, folder, "hashed")

    places = hashed.select("node", "label", F.size("vector").alias("size"), F.posexplode("keys").alias("place", "key"))
    places = places.select("node", "place", F.xxhash64("label", "size", "place", "key").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = shared.select("bucket", F.expr(f"cast(ceil(n / {PART}) as int)").alias("parts"))
    placed = places.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("node", "bucket"), "parts").cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    placed = placed.select("node", "place", "bucket", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    groups = placed.join(hashed.select("node", "copies", "vector", "keys"), "node")
    found = stored(map_groups(groups, ["bucket", "p", "q"], _compare(cosine), "node long, links long, lead long"), folder, "found")

    roots = components(found.select(F.col("node").alias("a"), F.col("lead").alias("b")), folder)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = hashed.select("node", "label", "vector", "id", "copies").join(links, "node", "left").join(roots, "node", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "node"))
    nodes = stored(nodes, folder, "nodes")
    # Stored, so that the join can divide a very large component among tasks.
    least = stored(nodes.groupBy("root").agg(F.min("id").alias("least")), folder, "least")
    nodes = nodes.join(least, "root").select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "least")
    key = F.when(F.col("label").isNotNull() & sound, F.xxhash64("label", "vector"))
    out = rows.withColumn("node", key).join(nodes, "node", "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
