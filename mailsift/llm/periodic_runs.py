"""Stretches of words that repeat with a period, found by catchers over blocks of power-of-two length.

A text is read word by word. Whenever an aligned block of ``B`` words (1, 2, 4, ...) is complete it becomes a catcher
for periods of ``2 B`` to ``4 B - 1`` words: each later word completes a window of ``B`` words, which is compared with
the blocks that started two and three blocks earlier. A window that equals a catcher's block at distance ``p`` is where
a square of period ``p`` may stand. Catchers side by side that see the same distance merge, and are extended word by
word at both ends; if what they cover is at least ``p`` words long, it is a run. A run of period ``p`` holds two equal
stretches of ``p`` words or more, so it always covers a whole block: none is missed.

All positions of a text take this step together, as operations on arrays, so the work is a few dozen operations for
each doubling of the period, however many runs there are. Windows are compared by 64-bit names, which are made of the
names of their halves.

A null or blank text has no words and no runs. Each row stands for itself; ids may be null or repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mailsift.llm.storage import short_batches

#: Words of a run at least.
SHORTEST = 12
#: Words that are searched together; a longer text is searched alone.
BLOCK_WORDS = 1 << 16

_RUNS = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of windows from the names of their halves."""
    h = (left ^ (right >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _stretches(names: list[np.ndarray], block: int, far: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches (start, end, p) that equal the words ``p`` later, for windows ``far`` blocks after a catcher.

    ``names`` holds the names of windows of 1, 2, 4, ... up to ``block`` words.
    """
    seen = names[-1]
    catchers = max(0, (len(seen) - far * block) // block)
    windows = seen[far * block :][: catchers * block].reshape(catchers, block)
    which, offset = np.nonzero(windows == seen[: catchers * block : block, None])
    rest = seen[(far + catchers) * block :]  # windows of the last catcher that is still comparing
    if catchers * block < len(seen) and len(rest):
        late = np.flatnonzero(rest == seen[catchers * block])
        which, offset = np.append(which, np.full(len(late), catchers)), np.append(offset, late)
    begin, p = which * block, offset + far * block
    order = np.lexsort((begin, p))
    begin, p = begin[order], p[order]
    first = np.ones(len(p), dtype=bool)
    first[1:] = (p[1:] != p[:-1]) | (begin[1:] != begin[:-1] + block)
    last = np.append(first[1:], True)[: len(p)]
    start, end, p = begin[first], begin[last] + block, p[first]
    for k in range(len(names) - 2, -1, -1):
        size, name = 1 << k, names[k]
        at = np.maximum(start - size, 0)
        start = np.where((start >= size) & (name[at] == name[at + p]), at, start)
        at = np.minimum(end, len(name) - 1 - p)
        end = np.where((at == end) & (name[at] == name[at + p]), end + size, end)
    return start, end, p


def runs_of(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``words``, in ascending order.

    ``words`` are numbers that are equal for equal words; no run is longer than ``longest``.
    """
    found = []
    names, block = [words.astype(np.uint64)], 1
    while (block if block == 1 else 2 * block) <= longest // 2:
        for far in (1, 2, 3) if block == 1 else (2, 3):
            start, end, p = _stretches(names, block, far)
            whole = (end - start >= p) & (end - start + p >= shortest)
            found.append(np.stack([start[whole], (end + p - start)[whole], p[whole]]))
        if len(names[-1]) <= block:
            break
        names.append(_joined(names[-1][:-block], names[-1][block:]))
        block *= 2
    start, length, p = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((p, length, start))
    start, length, p = start[order], length[order], p[order]
    # A run has every multiple of its period too; the smallest one counts.
    least = np.ones(len(p), dtype=bool)
    least[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, p = start[least], length[least], p[least]
    order = np.lexsort((p, start))
    return start[order], length[order], p[order]


def _searched(texts: list[list[bytes]], shortest: int) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and collapsed text of each list of words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    # A number of its own after each text, so that nothing repeats across texts.
    ends = len(numbers) + np.arange(len(texts))
    joined = np.concatenate([part for x, end in zip(ids, ends) for part in (x, [end])])
    start, length, p = runs_of(joined, max(map(len, texts)), shortest)
    opens = np.cumsum([0] + [len(x) + 1 for x in texts])
    bounds = np.searchsorted(start, opens)
    for words, a, b, open_ in zip(texts, bounds, bounds[1:], opens):
        found = [{"start": s - open_, "length": n, "period": q} for s, n, q in zip(*(x[a:b].tolist() for x in (start, length, p)))]
        left, at = [], 0
        for begin, end in sorted((r["start"] + r["period"], r["start"] + r["length"]) for r in found):
            left += words[at : max(at, begin)]
            at = max(at, end)
        yield found, b" ".join(left + words[at:] if found else words)


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """doc_id, n_words, runs (start, length, period; by start, then period) and collapsed of every row of ``docs``.

    A run is a stretch of at least ``shortest`` words and two periods that can't be made longer. ``collapsed`` is the
    text with one blank between words, without what runs repeat after their first period.
    """
    short_batches(docs.sparkSession)
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_buffer().to_pybytes() if x.is_valid else b"").split() for x in batch.column("text").cast(pa.large_binary())]
            out: list = [([], b"")] * len(texts)
            # Texts of like lengths together: short ones need few doublings.
            held, size = [], 0
            for i in sorted((i for i, x in enumerate(texts) if x), key=lambda i: len(texts[i])):
                if held and size + len(texts[i]) > BLOCK_WORDS:
                    for j, found in zip(held, _searched([texts[j] for j in held], shortest)):
                        out[j] = found
                    held, size = [], 0
                held.append(i)
                size += len(texts[i])
            if held:
                for j, found in zip(held, _searched([texts[j] for j in held], shortest)):
                    out[j] = found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(x) for x in texts], pa.int64()),
                    pa.array([x[0] for x in out], _RUNS),
                    pa.array([x[1] for x in out], pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
