"""Token files of directly addressable codes: any token can be read without decoding those before it.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1 the next chunk of those
ids that need one, and so on; a level's bitmap says which of its ids continue, and its rank directory counts the ones
before each block of 512 bits. So the place of an id in the next level is one directory entry and a few bytes away.

A file is a row of segments, each with the ids of whole documents: a fixed head (documents, tokens, levels), document
ids with their validity, token ends, then for each level its length, chunks, bitmap and directory. All numbers are
little-endian.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailsift.llm.storage import file_system, new_folder, short_batches, stored
from mailsift.llm.words import read_file, word_encoder

RANK_BYTES = 64
#: Token ids after which a segment ends.
SEGMENT = 1 << 20


class DirectCodes:
    """Ids as levels of (chunks, bitmap, ranks)."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], ids.astype("<u4")
        while len(rest):
            more = rest > 255
            bits = np.packbits(more, bitorder="little")
            ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES), dtype=np.int64)
            levels.append((rest.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(ones)[:-1]]).astype("<u4")))
            rest = rest[more] >> 8
        return cls(levels)

    def __getitem__(self, i: int) -> int:
        value = 0
        for depth, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * depth
            byte, bit = divmod(i, 8)
            if not bits[byte] >> bit & 1:
                break
            block = byte // RANK_BYTES
            before = np.bitwise_count(bits[block * RANK_BYTES : byte]).sum(dtype=np.int64)
            i = int(ranks[block]) + int(before) + (int(bits[byte]) & (1 << bit) - 1).bit_count()
        return value

    def decode(self) -> np.ndarray:
        ids = np.zeros(0, dtype="<u4")
        for chunks, bits, _ in reversed(self.levels):
            out = chunks.astype("<u4")
            out[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)] |= ids << 8
            ids = out
        return ids


def write_segment(f: BinaryIO, doc_ids: list[int | None], ids: list[bytes]) -> None:
    codes = DirectCodes.encode(np.frombuffer(b"".join(ids), dtype="<u4"))
    f.write(np.array([len(ids), sum(map(len, ids)) // 4, len(codes.levels)], dtype="<i8").tobytes())
    f.write(np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes())
    f.write(np.array([d is not None for d in doc_ids], dtype=np.uint8).tobytes())
    f.write((np.cumsum([len(x) for x in ids], dtype="<i8") // 4).astype("<i8").tobytes())
    for chunks, bits, ranks in codes.levels:
        f.write(np.array([len(chunks)], dtype="<i8").tobytes() + chunks.tobytes() + bits.tobytes() + ranks.tobytes())


def read_segments(f: BinaryIO) -> Iterator[tuple[list[int | None], np.ndarray, DirectCodes]]:
    """Document ids, token ends and codes of each segment."""

    def take(n: int, kind: str) -> np.ndarray:
        data = f.read(n * np.dtype(kind).itemsize)
        if len(data) < n * np.dtype(kind).itemsize:
            raise EOFError("token file is cut short")
        return np.frombuffer(data, dtype=kind)

    while head := f.read(24):
        n_docs, n_tokens, n_levels = np.frombuffer(head, dtype="<i8")
        docs, valid, ends = take(n_docs, "<i8"), take(n_docs, "u1"), take(n_docs, "<i8")
        levels = []
        for _ in range(n_levels):
            n = int(take(1, "<i8")[0])
            size = -(-n // 8)
            levels.append((take(n, "u1"), take(size, "u1"), take(-(-size // RANK_BYTES), "<u4")))
        yield [int(d) if v else None for d, v in zip(docs, valid)], ends, DirectCodes(levels)


class FileArray:
    """An array within a file, of which only the items asked for are read."""

    def __init__(self, f: BinaryIO, at: int, kind: str) -> None:
        self.f, self.at, self.kind = f, at, np.dtype(kind)

    def __getitem__(self, i: int | slice) -> np.ndarray | np.generic:
        a, b = (i.start, i.stop) if isinstance(i, slice) else (i, i + 1)
        self.f.seek(self.at + a * self.kind.itemsize)
        found = np.frombuffer(self.f.read((b - a) * self.kind.itemsize), dtype=self.kind)
        return found if isinstance(i, slice) else found[0]


class TokenFile:
    """The tokens of a file by their position in it; each takes a few short reads."""

    def __init__(self, f: BinaryIO) -> None:
        self.ends: list[int] = []
        self.codes: list[DirectCodes] = []
        size, at = f.seek(0, 2), 0
        while at < size:
            n_docs, n_tokens, n_levels = FileArray(f, at, "<i8")[0:3].tolist()
            at += 24 + 17 * n_docs
            levels = []
            for _ in range(n_levels):
                n = int(FileArray(f, at, "<i8")[0])
                bits = at + 8 + n
                ranks = bits + -(-n // 8)
                levels.append((FileArray(f, at + 8, "u1"), FileArray(f, bits, "u1"), FileArray(f, ranks, "<u4")))
                at = ranks + 4 * -(-(ranks - bits) // RANK_BYTES)
            self.codes.append(DirectCodes(levels))
            self.ends.append((self.ends or [0])[-1] + n_tokens)

    def __getitem__(self, i: int) -> int:
        k = bisect_right(self.ends, i)
        return self.codes[k][i - (self.ends[k - 1] if k else 0)]


def write_tokens(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending id order; returns the list of files (part, path, n_tokens).

    A null text is an empty one; a null id comes first. Each task writes a file under a name of its own and reports
    it when whole, so that a repeated task leaves at most a file that no list names.
    """
    model = read_file(tokenizer_path)
    short_batches(docs.sparkSession)
    folder = new_folder(docs.sparkSession, "direct-codes")
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        system, path = file_system(f"{folder}/files/{uuid.uuid4().hex}.dac")
        system.create_dir(path.rpartition("/")[0], recursive=True)
        total = held = 0
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        with system.open_output_stream(path) as f:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                    doc_ids.append(doc_id)
                    ids.append(encoder.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") + end)
                    held += len(ids[-1]) // 4
                    if held >= SEGMENT:
                        write_segment(f, doc_ids, ids)
                        total, held, doc_ids, ids = total + held, 0, [], []
            if ids:
                write_segment(f, doc_ids, ids)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "path": [path if path[0] == "/" else f"{folder}/files/{path.rpartition('/')[2]}"], "n_tokens": [total + held]})

    rows = docs.select(F.col("doc_id").cast("long"), "text").orderBy("doc_id")
    return stored(rows.mapInArrow(write, "part long, path string, n_tokens long"), folder, "list")


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start (tokens of all documents before), n_tokens, ids (binary)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(*(batch.column(c).to_pylist() for c in ("path", "base"))):
                system, name = file_system(path)
                with system.open_input_stream(name) as f:
                    for doc_ids, ends, codes in read_segments(f):
                        ids, starts = codes.decode(), np.concatenate([[0], ends[:-1]])
                        texts = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(starts + base), pa.array(ends - starts), pa.array(texts, pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"],
                        )
                        base += int(ends[-1])

    spread = _with_base(files).repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _with_base(files: DataFrame) -> DataFrame:
    """The listed files with ``base``, the number of tokens in all files before."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file only
    return files.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def tokens_at(files: DataFrame, positions: DataFrame) -> DataFrame:
    """position and token of each row of ``positions`` (position), counted over all listed files from 0.

    Only the bytes of those tokens are read. Positions that are null or outside of the files give no row.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, f, tokens = None, None, None
        for batch in batches:
            found = []
            for path, base, position in zip(*(batch.column(c).to_pylist() for c in ("path", "base", "position"))):
                if path != name:
                    if f is not None:
                        f.close()
                    system, inner = file_system(path)
                    name, f = path, system.open_input_file(inner)
                    tokens = TokenFile(f)
                found.append(tokens[position - base])
            yield pa.RecordBatch.from_arrays([batch.column("position"), pa.array(found, pa.int64())], ["position", "token"])

    # Files and positions meet in cells of equal length.
    cell = lambda position: F.floor(position / SEGMENT)
    last = F.col("base") + F.col("n_tokens") - 1
    cells = _with_base(files).where("n_tokens > 0").select("path", "base", last.alias("last"), F.explode(F.sequence(cell(F.col("base")), cell(last))).alias("cell"))
    places = positions.select("position", cell(F.col("position")).alias("cell")).join(cells, "cell").where("position between base and last")
    return places.repartition("path", "cell").sortWithinPartitions("path", "position").mapInArrow(read, "position long, token long")


