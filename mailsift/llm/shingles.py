"""Word shingles of texts as 64-bit hashes, for many texts at a time.

Words are runs of bytes other than ASCII white space, with A-Z in lower case. A shingle is ``k`` words in a row; a
text with fewer words has one shingle of them all, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 19

_rng = np.random.default_rng(11)
_BYTE = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))
_BYTE[_SPACE] = 0
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def powers(n: int) -> np.ndarray:
    """Powers 0 to n - 1, at least, of an odd base and of its inverse, modulo 2 ** 64."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, 1 << (n - 1).bit_length()), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def _block(data: np.ndarray, ends: np.ndarray, k: int) -> list[np.ndarray]:
    begins = np.concatenate([[0], ends[:-1]])
    word = ~_SPACE[data]
    first = word.copy()
    first[1:] &= _SPACE[data[:-1]]
    at = begins[begins < ends]
    first[at] = word[at]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(ends)
    up, down = powers(len(data))
    words = _mix(np.add.reduceat(_BYTE[data] * up[: len(data)], starts) * down[starts])
    doc = np.searchsorted(ends, starts, side="right")
    sums, whole = np.zeros(len(words), np.uint64), np.ones(len(words), bool)
    for j in range(min(k, len(words))):
        same = np.zeros(len(words), bool)
        same[: len(words) - j] = doc[j:] == doc[: len(words) - j]
        sums[same] += words[j:][same[: len(words) - j]] * _PLACE[j]
        whole = same
    if len(words) < k:
        whole = np.zeros(len(words), bool)
    opens = np.ones(len(doc), bool)
    opens[1:] = doc[1:] != doc[:-1]
    kept = whole | opens
    sums, doc = _mix(sums[kept]), doc[kept]
    bounds = np.searchsorted(doc, np.arange(len(ends) + 1))
    return [np.unique(sums[a:b]) for a, b in zip(bounds, bounds[1:])]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, k: int) -> Iterator[np.ndarray]:
    """For each text (null: no words) its distinct shingles in ascending order."""
    held, size = [], 0
    for text in texts.cast(pa.large_binary()):
        data = text.as_buffer() if text.is_valid else b""
        if held and size + len(data) > BLOCK_BYTES:
            yield from _joined(held, k)
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield from _joined(held, k)


def _joined(held: list, k: int) -> list[np.ndarray]:
    return _block(np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(x) for x in held]), k)
