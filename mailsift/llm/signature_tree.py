"""Jaccard join of documents on word shingles with signature trees.

A tree's leaves are documents in order of size; every node holds the OR of the token bitmaps below it and the range of
their set sizes. Two trees are descended together: a pair of nodes is left as soon as the tokens that their bitmaps
can have in common are too few for any pair of documents below them. Surviving pairs of documents are compared exactly.

One tree over a whole corpus would fit no worker, and unrelated documents fill its upper bitmaps. So documents are
first dealt into families by minimum-hash bands: documents at the threshold share no band once in ``1 / MISS`` pairs,
and families join what any shared band connects. Each family has its own tree. A family larger than ``TREE_SHINGLES``
is cut into parts with a tree each, and one document of the family is in all of them. In a large group of near copies
that connects nearly everything. What isn't connected to the family's largest component then visits all parts, so no pair
of documents in different components is left out.

Documents with equal sets are one node throughout: a text with very many copies costs as much as one. Null texts and
texts without words have empty sets and link with nothing. A null id is never a component's id unless all ids in it are
null. Repeated rows are copies of each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.components import components
from mailsift.llm.groups import map_groups
from mailsift.llm.shingles import shingle_sets
from mailsift.llm.storage import new_folder, short_batches, stored

FANOUT = 8
#: Chance that two documents just at the threshold are in no common family by their own bands.
MISS = 1e-7
#: Shingles of all documents in a tree.
TREE_SHINGLES = 2_000_000
BAND_ROWS = 4


class SignatureTree:
    def __init__(self, sets: list[np.ndarray], bits: int) -> None:
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([s[0] for s in sets], sizes))
        self.sets = [sets[i] for i in self.order]
        maps = np.zeros((len(sets), bits // 8), dtype=np.uint8)
        for i, s in enumerate(self.sets):
            row = np.zeros(bits, dtype=bool)
            row[s >> np.uint64(65 - bits.bit_length())] = True
            maps[i] = np.packbits(row)
        maps, sizes = maps.view(np.uint64), sizes[self.order]
        # Tokens beyond the first on one bit: as many more than its bits can two sets share.
        extra = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
        self.levels = [(maps, sizes, sizes, extra)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            _, low, high, extra = self.levels[-1]
            maps = np.bitwise_or.reduceat(maps, at)
            self.levels.append((maps, np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def below(self, level: int, node: int) -> slice:
        """The documents below a node."""
        span = FANOUT**level
        return slice(node * span, min((node + 1) * span, len(self.sets)))


class Roots(list):
    """A forest over 0, 1, ...: items with the same root are connected."""

    def find(self, i: int) -> int:
        while self[i] != i:
            self[i] = i = self[self[i]]
        return i


def join_trees(a: SignatureTree, b: SignatureTree, ids_a: np.ndarray, ids_b: np.ndarray, percent: int, roots: Roots) -> None:
    """Connect in ``roots`` the items (``ids_a``, ``ids_b``: those of the trees' documents) with linked sets.

    Documents that are connected already aren't compared again.
    """
    stack = [(len(a.levels) - 1, 0, len(b.levels) - 1, 0)]
    while stack:
        la, i, lb, j = stack.pop()
        if la == lb == 0:
            x, y = a.sets[i], b.sets[j]
            rx, ry = roots.find(ids_a[i]), roots.find(ids_b[j])
            if rx != ry:
                common = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * common >= percent * (len(x) + len(y) - common):
                    roots[max(rx, ry)] = min(rx, ry)
            continue
        if la <= 1 and lb <= 1:
            below = {roots.find(k) for k in ids_a[a.below(la, i)].tolist()} | {roots.find(k) for k in ids_b[b.below(lb, j)].tolist()}
            if len(below) == 1:
                continue
        # The higher node is opened, or both at equal height.
        da, db = int(la >= lb), int(lb >= la)
        na = np.arange(i * FANOUT, min((i + 1) * FANOUT, len(a.levels[la - 1][1]))) if da else np.array([i])
        nb = np.arange(j * FANOUT, min((j + 1) * FANOUT, len(b.levels[lb - 1][1]))) if db else np.array([j])
        (ma, lowa, higha, xa), (mb, lowb, highb, xb) = a.levels[la - da], b.levels[lb - db]
        common = np.bitwise_count(ma[na][:, None] & mb[nb][None]).sum(axis=2, dtype=np.int64)
        common += np.minimum(xa[na][:, None], xb[nb][None])
        least = np.maximum(lowa[na][:, None], lowb[nb][None])
        possible = np.minimum(common, np.minimum(higha[na][:, None], highb[nb][None]))
        good = 100 * possible >= percent * least
        if a is b and i == j and la == lb:
            good &= na[:, None] <= nb[None]
            if la == 1:
                good &= na[:, None] < nb[None]
        for p, q in np.argwhere(good)[::-1].tolist():
            stack.append((la - da, int(na[p]), lb - db, int(nb[q])))


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS))


def sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): content, n_shingles, node (a digest of the set, null if empty), bands."""
    bands = band_count(percent)
    factors = np.random.default_rng(5).integers(0, 2**63, (bands, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, keys = [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                nodes.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    low = np.array([[(s * f).min() for f in row] for row in factors])
                    keys.append(((low ^ (low >> np.uint64(31))) * factors[0]).sum(axis=1, dtype=np.uint64).view(np.int64))
                else:
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("content"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "content", "n_shingles", "node", "bands"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, content long, n_shingles long, node binary, bands array<long>")


def compare(docs: DataFrame, places: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all nodes with linked sets within each (family, part, slice) of ``places``.

    Where ``visits`` is 1 for some of the nodes, these are compared with the others only. ``text_of`` names a document
    of ``docs`` with the node's set.
    """

    def run(table: pa.Table) -> pa.RecordBatch | None:
        ids = table["node"].to_pylist()
        sets = list(shingle_sets(table["text"], words))
        bits = max(64, 1 << (8 * max(map(len, sets)) - 1).bit_length())
        roots = Roots(range(len(ids)))
        side = table["visits"].to_numpy()
        sides = [np.flatnonzero(side == v) for v in np.unique(side)]
        trees = [SignatureTree([sets[i] for i in side], bits) for side in sides]
        join_trees(trees[0], trees[-1], sides[0][trees[0].order], sides[-1][trees[-1].order], percent, roots)
        found = [(ids[i], ids[roots.find(i)]) for i in range(len(ids)) if roots.find(i) != i]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], ["a", "b"]) if found else None

    texts = docs.select("doc_id", "text").withColumn("content", F.xxhash64("text"))
    reps = places.withColumns({"__id": F.col("text_of.doc_id"), "__content": F.col("text_of.content")})
    texts = texts.join(reps, (F.col("content") == F.col("__content")) & F.col("doc_id").eqNullSafe(F.col("__id")))
    group = ["family", "part", "slice"]
    return map_groups(texts.select(*group, "visits", "node", "text"), group, run, "a binary, b binary")


def visits(members: DataFrame, roots: DataFrame, folder: str) -> DataFrame:
    """Places for :func:`compare` where nodes outside of their family's largest component meet all parts of the family.

    ``members`` (family, parts, part, node, n, text_of) are those of families with several parts, ``roots`` (node, root)
    what is connected so far. The visitors are cut into slices of a tree's size. A family that is one component already
    has no places.
    """
    members = stored(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), folder, "large")
    sizes = members.groupBy("family", "root").agg(F.sum("n").alias("n")).groupBy("family")
    sizes = sizes.agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("all"))
    slices = F.ceil((F.col("all") - F.col("main.n")) / TREE_SHINGLES).cast("int")
    open_families = stored(sizes.select("family", F.col("main.root").alias("main"), slices.alias("slices")).where("slices > 0"), folder, "open")
    members = members.join(open_families, "family")
    hosts = members.select("family", "part", F.explode(F.expr("sequence(0, slices - 1)")).alias("slice"), F.lit(0).alias("visits"), "node", "text_of")
    others = members.where("root != main").withColumn("slice", F.pmod(F.xxhash64("node"), "slices").cast("int"))
    guests = others.select("family", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "slice", F.lit(1).alias("visits"), "node", "text_of")
    return hosts.union(guests)


def linked(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every row of ``docs``.

    Documents link when their sets of shingles share ``percent`` of their union or more.
    """
    short_batches(docs.sparkSession)
    folder = new_folder(docs.sparkSession, "signature-trees")
    sketches = stored(sketch(docs, words, percent), folder, "sketches")
    nodes = sketches.where("node is not null").groupBy("node")
    nodes = nodes.agg(F.min(F.struct("doc_id", "content")).alias("text_of"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n"))
    nodes = stored(nodes, folder, "nodes")

    bands = nodes.select("node", F.posexplode("bands").alias("place", "band")).select("node", F.xxhash64("place", "band").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead != last")
    near = bands.join(shared.select("band", "lead"), "band").where("node != lead").select(F.col("node").alias("a"), F.col("lead").alias("b"))
    families = components(near, f"{folder}/families")

    members = stored(nodes.drop("bands").join(families, "node").withColumnRenamed("root", "family"), folder, "members")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / TREE_SHINGLES).cast("int").alias("parts"), F.min("node").alias("lead"))
    members = members.join(stored(parts, folder, "parts"), "family").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    everywhere = F.when(F.col("node") == F.col("lead"), F.expr("sequence(0, parts - 1)")).otherwise(F.array("part"))
    places = members.select("family", F.explode(everywhere).alias("part"), F.lit(0).alias("slice"), F.lit(0).alias("visits"), "node", "text_of")
    roots = components(compare(docs, places, words, percent), f"{folder}/components")
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = compare(docs, visits(large, roots, folder), words, percent)
        roots = components(links.union(roots.select("node", "root")), f"{folder}/all-components")
    rows = sketches.select("doc_id", "n_shingles", "node").join(roots, "node", "left")
    rows = stored(rows.withColumn("root", F.coalesce("root", "node")), folder, "roots")
    # Stored, so that the join can divide a very large component among tasks.
    least = stored(rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")), folder, "least")
    return rows.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: one with the smallest id, or without an id if no row has one."""
    # Stored, so that a row's number stays the same; ids may repeat or be null.
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.withColumn("__key", key), new_folder(docs.sparkSession, "near-copies"), "rows")
    found = linked(rows.select(F.col("__key").alias("doc_id"), "text"), words, percent)
    kept = found.where("doc_id = component_id").select(F.col("doc_id.row").alias("__row"))
    return rows.join(kept, F.col("__key.row") == F.col("__row"), "left_semi").select(docs.columns)
