"""Removing passages that occur earlier in the corpus, by merging sorted suffixes.

Every byte goes that a string of ``LENGTH`` bytes covers which also starts earlier: in a document with a smaller id,
or before in the same one. Strings are judged on the input and never cross documents.

Not every suffix needs sorting. Among the ``GRAM``-byte grams within a string of ``LENGTH`` bytes, the one with the
smallest hash is its anchor, wherever the string stands; strings that start one after the other mostly share an anchor
and form a stretch. A stretch can only repeat if its anchor does, which a count of anchors tells. The remaining
stretches are the suffixes: each task sorts its own, keeps the earliest of equal ones, leaves out the prefix that each
shares with the one before, and sends these runs by anchor. A loser tree merges them without comparing known prefixes
again. Equal stretches come out side by side, and all but the earliest go whole; where an anchor has different
stretches, their strings are compared one by one by 64-bit hashes.

An anchor that occurs more than ``HOT`` times could fill a merging task with its different stretches. The strings of
these are compared by grouped sums over their hashes instead, which no single task has to hold.

A null text is empty and stays so. A null id comes before all others. Rows with the same id count as one document, so
repeated rows lose nothing to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mailsift.llm import front_coding
from mailsift.llm.groups import map_groups
from mailsift.llm.shingles import powers
from mailsift.llm.storage import new_folder, short_batches, stored, unique

LENGTH, GRAM = 100, 32
#: Stretches that are merged in one group, on average, and that a task sorts at a time.
GROUP, RUN = 20_000, 50_000
#: Occurrences of an anchor above which its stretches aren't merged in one group.
HOT = 200_000
#: Stretches whose hashes make up a row.
HASHED = 1_000
#: Stretches, or hashes, of a batch of rows.
BATCH = 10_000
BLOCK_BYTES = 1 << 19

_BYTE = np.random.default_rng(3).integers(1, 2**64, 256, dtype=np.uint64)
_NO_ID = -(2**63)


def _hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes in ``data``."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    h = (sums[length:] - sums[:-length]) * down[: len(data) - length + 1]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, number of starts and anchor's hash of each stretch in documents laid end to end."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = _hashes(data, GRAM)
    mask = np.uint64((1 << max(21, len(data).bit_length())) - 1)
    least = grams & ~mask | np.arange(len(grams), dtype=np.uint64)
    span, window = 1, LENGTH - GRAM + 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(data) - LENGTH + 1], least[window - span :])
    inside = np.ones(len(least), dtype=bool)
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        inside[max(a, b - LENGTH + 1) : b] = False
    starts = np.flatnonzero(inside)
    anchors = (least[starts] & mask).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts[first], np.diff(first, append=len(starts)), grams[anchors[first]].view(np.int64)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of a batch by about ``BLOCK_BYTES``: the first row, the texts end to end, and their ends."""
    held, size, begin = [], 0, 0
    for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
        data = text.as_buffer() if text.is_valid else b""
        if held and size + len(data) > BLOCK_BYTES:
            yield begin, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(x) for x in held])
            held, size, begin = [], 0, i
        held.append(data)
        size += len(data)
    if held:
        yield begin, np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(x) for x in held])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for begin, data, ends in _blocks(batch):
            starts, _, keys = stretches(data, ends)
            doc = begin + np.searchsorted(ends, starts, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[doc])], ["anchor", "id"])


_HOT_BUCKET = -1
#: A sorted run of a bucket's stretches, and the spans that the same task has earlier. In the hot bucket, ``ids``,
#: ``starts`` and ``anchors`` are those of single strings, with the strings' hashes for anchors.
RUNS = pa.schema(
    {
        "bucket": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int64()),
        "anchors": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
        "rests": pa.list_(pa.binary()),
        "later": pa.list_(pa.struct({"id": pa.int64(), "begin": pa.int64(), "end": pa.int64()})),
    }
)


def _run(bucket: int, rows: list[tuple]) -> Iterator[tuple]:
    """Rows of ``RUNS`` for one bucket's (bucket, string, id, start, anchor) in ascending order."""
    kept, later = rows[:1], []
    for row in rows[1:]:
        if row[1] != kept[-1][1]:
            kept.append(row)
        elif row[2:4] != kept[-1][2:4]:
            later.append({"id": row[2], "begin": row[3], "end": row[3] + len(row[1])})
    if bucket != _HOT_BUCKET:
        _, strings, ids, starts, anchors = zip(*kept)
        yield bucket, ids, starts, anchors, *front_coding.encode(list(strings)), later
        return
    for k in range(0, len(kept), HASHED):
        _, strings, ids, starts, _ = zip(*kept[k : k + HASHED])
        hashes = [_hashes(np.frombuffer(x, np.uint8), LENGTH) for x in strings]
        n = [len(h) for h in hashes]
        at = np.concatenate([np.arange(s, s + m) for s, m in zip(starts, n)])
        yield bucket, np.repeat(ids, n), at, np.concatenate(hashes).view(np.int64), [], [], later
        later = []


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), RUNS)], schema=RUNS)


def _sorted_runs(buckets: int):
    def runs(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        held.sort()
        # The more buckets there are, the fewer stretches has each; a batch of its own for each would cost more than they.
        rows, size, a = [], 0, 0
        for b in range(1, len(held) + 1):
            if b == len(held) or held[b][0] != held[a][0]:
                for row in _run(held[a][0], held[a:b]):
                    rows.append(row)
                    size += len(row[1])
                    if size >= BATCH:
                        yield _batch(rows)
                        rows, size = [], 0
                a = b
        if rows:
            yield _batch(rows)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            ids = batch.column("id").to_pylist()
            repeated, hot = batch.column("anchors"), batch.column("hot")
            for begin, data, ends in _blocks(batch):
                starts, counts, keys = stretches(data, ends)
                doc = np.searchsorted(ends, starts, side="right")
                bounds = np.searchsorted(doc, np.arange(len(ends) + 1))
                text, opens = data.tobytes(), [0, *ends.tolist()]
                for d, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    mine = a + np.flatnonzero(np.isin(keys[a:b], repeated[begin + d].values.to_numpy()))
                    bucket = (keys[mine].view(np.uint64) % np.uint64(buckets)).astype(np.int64)
                    if len(often := hot[begin + d].values):
                        bucket[np.isin(keys[mine], often.to_numpy())] = _HOT_BUCKET
                    for k, s, n, key in zip(bucket.tolist(), starts[mine].tolist(), counts[mine].tolist(), keys[mine].tolist()):
                        held.append((k, text[s : s + n - 1 + LENGTH], ids[begin + d], s - opens[d], key))
                if len(held) > RUN:
                    yield from runs(held)
                    held = []
        yield from runs(held)

    return sort


def _merge(table: pa.Table) -> pa.RecordBatch | None:
    """Spans (id, begin, end) that occur earlier, from all runs of a group of anchors."""
    ids, starts, anchors = (table[c].to_pylist() for c in ("ids", "starts", "anchors"))
    found: list[tuple[int, int, int]] = []
    kept: list[tuple[bytes, int, int, int]] = []  # string, id, start, anchor of the earliest of equal stretches
    for run, i, string, shared in front_coding.merge(list(zip(table["shared"].to_pylist(), table["rests"].to_pylist()))):
        here = (ids[run][i], starts[run][i])
        if kept and shared == len(string) == len(kept[-1][0]):
            earlier = kept[-1][1:3]
            if here < earlier:
                kept[-1] = (string, *here, anchors[run][i])
                here, earlier = earlier, here
            if here != earlier:
                found.append((here[0], here[1], here[1] + len(string)))
        else:
            kept.append((string, *here, anchors[run][i]))
    keys = np.array([k[3] for k in kept])
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    varied = [kept[i] for i in np.flatnonzero(times[which] > 1)]
    if varied:
        lengths = np.array([len(v[0]) for v in varied])
        opens = np.cumsum(lengths) - lengths
        n = lengths - LENGTH + 1
        of = np.repeat(np.arange(len(varied)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        h = _hashes(np.frombuffer(b"".join(v[0] for v in varied), np.uint8), LENGTH)[opens[of] + within]
        doc, at = np.array([v[1] for v in varied])[of], np.array([v[2] for v in varied])[of] + within
        order = np.lexsort((at, doc, h))
        h, doc, at = h[order], doc[order], at[order]
        first = np.flatnonzero(np.diff(h.view(np.int64), prepend=~h[:1].view(np.int64)))
        lead = np.repeat(first, np.diff(first, append=len(h)))
        later = (doc != doc[lead]) | (at != at[lead])
        doc, at = doc[later], at[later]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        if len(doc):
            cut = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (at[1:] > at[:-1] + 1)]))
            last = np.append(cut[1:], len(doc)) - 1
            found += zip(doc[cut].tolist(), at[cut].tolist(), (at[last] + LENGTH).tolist())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["id", "begin", "end"]) if found else None


def repeated_spans(docs: DataFrame) -> DataFrame:
    """id and spans (begin, end in bytes; they may overlap) of every document with text that occurs earlier."""
    short_batches(docs.sparkSession)
    folder = new_folder(docs.sparkSession, "suffix-runs")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), "text")
    # Computed for the count and for the join: that takes less time than it would take disk to store them.
    anchors = rows.mapInArrow(_anchors, "anchor long, id long")
    often = stored(anchors.groupBy("anchor").agg(F.count("id").alias("n")).where("n > 1"), folder, "often")
    repeated = anchors.join(often, "anchor").groupBy("id")
    repeated = repeated.agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("n") > HOT, F.col("anchor"))).alias("hot"))
    repeated = stored(repeated, folder, "anchors")
    total = repeated.agg(F.sum(F.size("anchors"))).first()[0] or 0
    runs = stored(rows.join(repeated, "id").mapInArrow(_sorted_runs(total // GROUP + 1), from_arrow_schema(RUNS)), folder, "runs")
    merged = map_groups(runs.where(F.col("bucket") != _HOT_BUCKET).drop("later"), ["bucket"], _merge, "id long, begin long, end long")
    spans = merged.union(runs.select(F.inline("later"))).union(_hot_spans(runs, folder))
    return stored(spans.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans")), folder, "spans")


def _hot_spans(runs: DataFrame, folder: str) -> DataFrame:
    """Spans (id, begin, end) of strings in the hot bucket that occur earlier."""
    strings = runs.where(F.col("bucket") == _HOT_BUCKET).select(F.inline(F.arrays_zip("anchors", "ids", "starts")))
    strings = strings.toDF("hash", "id", "begin")
    first = strings.groupBy("hash").agg(F.min(F.struct("id", "begin")).alias("first"), F.max(F.struct("id", "begin")).alias("last"))
    # Stored, so that the join can divide a string that very many documents have among tasks.
    first = stored(first.where("first != last").drop("last"), folder, "hot-strings")
    later = strings.join(first, "hash").where(F.struct("id", "begin") != F.col("first"))
    return later.select("id", "begin", (F.col("begin") + LENGTH).alias("end"))


def _cut(docs: DataFrame, kept: str) -> DataFrame:
    """``docs`` with ``__cut``: what is left of each text, its bytes before, and what was removed.

    ``kept`` is ``binary``, or ``string`` to drop what is left of characters that a cut divides.
    """

    @F.arrow_udf(f"struct<kept: {kept}, n_bytes: long, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.large_binary()), spans.to_pylist()):
            text, left, end, runs = text.as_buffer().to_pybytes(), [], 0, 0
            for s in found or []:
                if s["begin"] > end or not runs:
                    left.append(text[end : s["begin"]])
                    runs += 1
                end = max(end, s["end"])
            rest = b"".join([*left, text[end:]])
            out.append((rest if kept == "binary" else rest.decode(errors="ignore"), len(text), len(text) - len(rest), runs))
        columns = zip(*out) if out else [()] * 4
        kinds = [pa.binary() if kept == "binary" else pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["kept", "n_bytes", "n_removed", "n_spans"])

    spans = repeated_spans(docs).select(F.col("id").alias("__id"), F.col("spans").alias("__spans"))
    rows = docs.join(spans, F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)) == F.col("__id"), "left")
    # Declared as not deterministic, it runs once for all columns and filters that use it.
    return rows.select(*docs.columns, cut.asNondeterministic()(F.coalesce("text", F.lit("")), "__spans").alias("__cut"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, kept (binary: the bytes left of the text), n_bytes, n_removed and n_spans of every row of ``docs``."""
    return _cut(docs.select("doc_id", "text"), "binary").select("doc_id", "__cut.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a long of each row's own in the order of ``doc_id``, nulls first.

    Unique ids serve as they are. Otherwise rows are numbered in sorted order, and rows of one id by their place in
    the table, so that very many rows of one id still spread over tasks.
    """
    if unique(docs, "doc_id"):
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    placed = docs.withColumn("__place", F.monotonically_increasing_id())
    placed = placed.repartitionByRange("doc_id", "__place").sortWithinPartitions("doc_id", "__place").drop("__place")
    # Stored, so that a row's number stays the same.
    return stored(placed.withColumn("__row", F.monotonically_increasing_id()), new_folder(docs.sparkSession, "numbered"), "rows")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of their texts; documents of which nothing is left go.

    A cut within a character loses the whole character. Ids may be null or repeat: each row is a document of its own,
    and of equal rows only one keeps its text.
    """
    rows = _numbered(docs)
    cut = _cut(rows.withColumnsRenamed({"doc_id": "__doc_id", "__row": "doc_id"}), "string")
    cut = cut.where("__cut.n_removed = 0 or __cut.kept != ''")
    text = F.when(F.col("__cut.n_removed") == 0, F.col("text")).otherwise(F.col("__cut.kept"))
    return cut.withColumn("text", text).drop("doc_id").withColumnRenamed("__doc_id", "doc_id").select(docs.columns)
