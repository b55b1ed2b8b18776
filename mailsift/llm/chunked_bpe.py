"""BPE encoding that reuses chunks shared by documents, and decoding.

Texts are cut where a rolling hash of the last ``SEEN`` bytes has its leading bits zero, so equal passages are cut
alike wherever they stand. A Python worker encodes each distinct chunk once while it holds it. A cut can fall within a
word; there the join is repaired: the word and ``margin`` words on either side are encoded again, and the margin widens
until the flanks have the very ids that they had, or the window is the whole text.

A null text is an empty one and has no ids. Cuts never divide a character.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import short_batches
from mailsift.llm.words import WordEncoder, read_file, word_encoder

SEEN = 24
#: Zero bits at a cut: chunks have 2 ** CUT_BITS bytes on average.
CUT_BITS = 10
#: Bytes of chunks that a worker holds.
HELD = 8 << 20

_VALUES = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_SPACES = (b" ", b"\t", b"\n", b"\x0b", b"\f", b"\r")
_SPACE = np.isin(np.arange(256), list(b"".join(_SPACES)))
_NEXT_SPACE = re.compile(rb"[\x20\x09-\x0D]").search


def cuts(text: np.ndarray) -> np.ndarray:
    """Places at which a text (UTF-8 bytes) is cut, without its ends."""
    if len(text) <= SEEN:
        return np.zeros(0, dtype=np.int64)
    sums = np.cumsum(_VALUES[text])
    rolling = (sums[SEEN:] - sums[:-SEEN]) * np.uint64(0x9E3779B97F4A7C15)
    at = np.flatnonzero(rolling >> np.uint64(64 - CUT_BITS) == 0) + SEEN
    return at[(text[at] & 0xC0) != 0x80]


class ChunkEncoder:
    def __init__(self, words: WordEncoder) -> None:
        self.words = words
        self.chunks: dict[bytes, tuple[bytes, int, int]] = {}
        self.held = 0

    def _chunk(self, chunk: bytes) -> tuple[bytes, int, int]:
        """Ids of a chunk, and how many bytes of them are its first and its last word's."""
        found = self.chunks.get(chunk)
        if found is None:
            if self.held > HELD:
                self.chunks.clear()
                self.held = 0
            parts = [self.words[w] for w in chunk.split()]
            found = b"".join(parts), len(parts[0]) if parts else 0, len(parts[-1]) if parts else 0
            self.chunks[chunk] = found
            self.held += len(chunk) + len(found[0])
        return found

    def _repair(self, text: bytes, start: int, end: int) -> bytes:
        """Ids of the word ``text[start:end]`` as encoded among its neighbours."""
        margin = 1
        while True:
            near = 64 * margin
            left, right = text[max(0, start - near) : start], text[end : end + near]
            left = b" ".join(left.split()[1:][-margin:]) if start > near else left
            right = b" ".join(right.split()[:-1][:margin]) if end + near < len(text) else right
            before, after = self.words.encode(left), self.words.encode(right)
            ids = self.words.library(b" ".join([left, text[start:end], right]).decode())
            if ids.startswith(before) and ids.endswith(after) and len(ids) >= len(before) + len(after):
                return ids[len(before) : len(ids) - len(after)]
            if start <= near and end + near >= len(text):
                raise ValueError("words of this tokenizer don't encode on their own")
            margin *= 2

    def encode(self, text: bytes) -> bytes:
        data = np.frombuffer(text, dtype=np.uint8)
        at = cuts(data)
        if not len(at):
            return self.words.encode(text)
        within = ~(_SPACE[data[at - 1]] | _SPACE[data[at]])
        bounds = [0, *at.tolist(), len(text)]
        open_after = [*within.tolist(), False]
        out, word_end = [], 0
        for a, b, cuts_word in zip(bounds, bounds[1:], [*within.tolist(), False]):
            if b <= word_end:  # the whole chunk lies within a repaired word
                continue
            chunk = text[a:b]
            ids, first, last = self._chunk(chunk)
            begin = first if a < word_end else 0
            if not cuts_word:
                out.append(ids[begin:])
                continue
            start = a + max(map(chunk.rfind, _SPACES)) + 1
            gap = _NEXT_SPACE(text, b)
            word_end = gap.start() if gap else len(text)
            out += [ids[begin : len(ids) - last], self._repair(text, start, word_end)]
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def chunk_encoder(model: bytes) -> ChunkEncoder:
    return ChunkEncoder(word_encoder(model))


def encode(docs: DataFrame, tokenizer_path: str) -> Column:
    """A column of the ids (little-endian unsigned 32-bit integers) of the texts in ``docs.text``."""
    short_batches(docs.sparkSession)
    model = read_file(tokenizer_path)

    @F.arrow_udf("binary")
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = chunk_encoder(model)
        for batch in texts:
            yield pa.array([encoder.encode(t.as_buffer().to_pybytes()) if t.is_valid else b"" for t in batch.cast(pa.large_binary())], pa.binary())

    return ids(docs["text"])


def decode(encoded: DataFrame, tokenizer_path: str) -> Column:
    """A column of the texts (UTF-8) of the ids in ``encoded.ids``, special tokens included."""
    model = read_file(tokenizer_path)

    @F.arrow_udf("binary")
    def texts(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = word_encoder(model)
        for batch in ids:
            yield pa.array([words.decode(x.as_buffer().to_pybytes()) for x in batch], pa.binary())

    return texts(encoded["ids"])
