"""Naming the language of each word of a text, and of the text, with a linear-chain conditional random field.

A word's features are its first and last letters, its letter n-grams, and the languages in whose lexicon it stands.
Learned weights turn them into a score for each language, and learned transitions say how likely the language changes
from one word to the next. The forward-backward algorithm gives each word its probabilities, given all words around it,
so a foreign word in a sentence doesn't count alone, while a passage in another language is told apart. A text's
language is the one with the greatest mean probability over its words.

The field is fitted on a bounded number of passages, about ``DOCUMENTS`` texts of each language with up to ``PASSAGES`` passages of
``WORDS`` words each; half of them are put together from two languages, so that changes are seen. All texts are labelled
whole. Words are what ASCII white space divides; those without letters take no part.

Null texts and texts without letters have the language ``und`` and a score of 0, and so have all texts if no document
has a language to learn from.
"""

from __future__ import annotations

import functools
import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import short_batches

UNKNOWN = "und"
DOCUMENTS, PASSAGES, WORDS = 100, 4, 32
#: Rows of the table of weights: features share them by their hashes.
ROWS = 1 << 16
#: Words that a task remembers, and words that are labelled as one chain.
MOST_WORDS, CHAIN = 400_000, 128
#: A lexicon holds words seen this often, nine times in ten in its language.
FREQUENT = 3
STEPS, RATE, PENALTY = 30, 0.3, 1e-5

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(word: bytes) -> str:
    """The letters of a word, A-Z in lower case."""
    return _NOT_LETTERS.sub("", word.lower().decode(errors="ignore"))


class _Rows(dict):
    """Part of a word to its row in the table of weights."""

    def __missing__(self, part: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        self[part] = row = zlib.crc32(part.encode()) % ROWS
        return row


_row = _Rows().__getitem__


def features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Rows of the table of weights that a word takes part in."""
    marked = f"^{word}$"
    parts = ["<" + word[:1], "<" + word[:2], "<" + word[:3], word[-2:] + ">", word[-3:] + ">", word[-4:] + ">"]
    parts += map("".join, zip(marked, marked[1:]))
    parts += map("".join, zip(marked, marked[1:], marked[2:]))
    if word in lexicon:
        parts.append(f"lexicon {lexicon[word]}")
    return [*map(_row, parts)]


@dataclass
class Field:
    """A fitted field: ``weights`` by row and language, and ``changes`` from one word's language to the next one's."""

    languages: list[str]
    lexicon: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((ROWS, 0)))
    changes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


def _scores(weights: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Score of each word for each language: the mean weight of its features, times the root of their number."""
    opens = np.cumsum(counts) - counts
    return np.add.reduceat(weights[rows], opens) / np.sqrt(counts)[:, None]


def forward_backward(scores: np.ndarray, inside: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each word's language, and expected numbers of changes, over all chains.

    ``scores`` has the shape (chains, words, languages); ``inside`` says which words belong to a chain, from its first.
    """
    chains, words, n = scores.shape
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(changes - changes.max())
    ahead, after = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, words):
        x = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = x / x.sum(axis=1, keepdims=True)
    expected = np.zeros((n, n))
    for t in range(words - 2, -1, -1):
        follows = emit[:, t + 1] * after[:, t + 1]
        x = follows @ step.T
        total = (ahead[:, t] * x).sum(axis=1)
        known = inside[:, t + 1]
        expected += step * (ahead[known, t].T @ (follows[known] / total[known, None]))
        after[:, t] = np.where(known[:, None], x / x.sum(axis=1, keepdims=True), 1.0)
    belief = ahead * after
    return belief / belief.sum(axis=2, keepdims=True), expected


def fit_field(passages: list[tuple[list[str], int]], languages: list[str], seed: int = 1) -> Field:
    """Fit a field to passages (words, number of their language) by gradient steps on the penalised likelihood."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    seen = Counter((w, k) for words, k in passages for w in words)
    all_ = Counter(w for words, _ in passages for w in words)
    lexicon = {w: k for (w, k), times in seen.items() if times >= FREQUENT and times >= 0.9 * all_[w]}
    number = {w: i for i, w in enumerate(all_)}
    listed = [features(w, lexicon) for w in number]
    rows, counts = np.array([r for x in listed for r in x]), np.array([len(x) for x in listed])

    size = max(len(words) for words, _ in passages)
    chains = np.zeros((len(passages), size), np.int64)
    labels = np.full(chains.shape, -1)
    other = rng.permutation(len(passages))
    for i, (words, k) in enumerate(passages):
        chains[i, : len(words)], labels[i, : len(words)] = [number[w] for w in words], k
        if i % 2:  # goes on in another passage's words
            more, cut = passages[other[i]], int(rng.integers(1, len(words) + 1))
            rest = more[0][cut : len(words)]
            chains[i, cut : cut + len(rest)], labels[i, cut : cut + len(rest)] = [number[w] for w in rest], more[1]
            labels[i, cut + len(rest) :] = -1
    inside = labels >= 0
    used = chains[inside]
    truth = np.zeros((*chains.shape, n))
    truth[inside, labels[inside]] = 1
    pairs = inside[:, 1:]
    changed = np.zeros((n, n))
    np.add.at(changed, (labels[:, :-1][pairs], labels[:, 1:][pairs]), 1)

    weights, changes = np.zeros((ROWS, n)), np.zeros((n, n))
    squares = [np.full_like(weights, 1e-8), np.full_like(changes, 1e-8)]
    for _ in range(STEPS):
        belief, expected = forward_backward(_scores(weights, rows, counts)[chains], inside, changes)
        gap = (truth - belief)[inside]
        of_word = np.stack([np.bincount(used, gap[:, k], len(number)) for k in range(n)], axis=1) / np.sqrt(counts)[:, None]
        spread = np.repeat(of_word, counts, axis=0)
        slope = np.stack([np.bincount(rows, spread[:, k], ROWS) for k in range(n)], axis=1) / len(used)
        for x, g, square in ((weights, slope, squares[0]), (changes, (changed - expected) / len(used), squares[1])):
            g = g - PENALTY * x
            square += g * g
            x += RATE * g / np.sqrt(square)
    return Field(languages, lexicon, weights.astype(np.float32), changes)


def fit(docs: DataFrame, documents: int = DOCUMENTS) -> Field:
    """A field learned from the ``text`` and ``lang`` of a sample of ``docs``, chosen by a hash of the text.

    About ``documents`` texts of each language are read, and never more than twice as many in all.
    """
    known = docs.select("text", "lang").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Field([])
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, documents / sizes[k])])
    place = F.xxhash64("text")
    chosen = known.where((place / 2.0**64 + 0.5) < share[F.col("lang")]).dropDuplicates(["text", "lang"])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    chosen = chosen.select("lang", place.alias("place"), words.alias("words")).where(F.size("words") > 0)
    starts = [F.pmod(F.xxhash64("place", F.lit(k)), F.greatest(F.size("words") - WORDS + 1, F.lit(1))).cast("int") + 1 for k in range(PASSAGES)]
    passages = chosen.select("lang", "place", F.explode(F.array_distinct(F.array(*starts))).alias("start"), "words")
    passages = passages.select("lang", "place", "start", F.slice("words", F.col("start"), WORDS).alias("words"))
    rows = passages.orderBy("place", "start").limit(2 * documents * PASSAGES * len(languages)).collect()
    number = {k: i for i, k in enumerate(languages)}
    read = [([x for w in r["words"] if (x := letters(w.encode()))], number[r["lang"]]) for r in rows]
    read = [r for r in read if r[0]]
    return fit_field(read, languages) if read else Field([])


class _Labeller:
    """Labels texts with a field; remembers the scores of words that it has met."""

    def __init__(self, model: Field) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.places: dict[bytes, int] = {}  # -1: no letters
        self.plain: dict[str, int] = {}  # the same by letters
        self.scores = np.zeros((0, len(self.model.languages)), np.float32)

    def _learn(self, words: list[list[bytes]]) -> None:
        new = set().union(*words).difference(self.places)
        listed, first = [], len(self.scores)
        for w in new:
            plain = letters(w)
            at = self.plain.get(plain) if plain else -1
            if at is None:
                self.plain[plain] = at = first + len(listed)
                listed.append(features(plain, self.model.lexicon))
            self.places[w] = at
        if listed:
            rows, counts = np.array([r for x in listed for r in x]), np.array([len(x) for x in listed])
            self.scores = np.concatenate([self.scores, _scores(self.model.weights, rows, counts).astype(np.float32)])

    def label(self, texts: list[list[bytes]]) -> Iterator[np.ndarray]:
        """Probabilities (words with letters, languages) of each text."""
        if len(self.places) > MOST_WORDS:
            self.forget()
        self._learn(texts)
        ids = [np.fromiter(map(self.places.__getitem__, x), np.int64, len(x)) for x in texts]
        ids = [x[x >= 0] for x in ids]
        pieces = [x[a : a + CHAIN] for x in ids for a in range(0, len(x), CHAIN)]
        if pieces:
            order = np.argsort([len(p) for p in pieces], kind="stable")
            found: list = [None] * len(pieces)
            for group in np.array_split(order, -(-len(order) // 1024)):
                chains = np.zeros((len(group), len(pieces[group[-1]])), np.int64)
                sizes = np.array([len(pieces[i]) for i in group])
                inside = np.arange(chains.shape[1]) < sizes[:, None]
                chains[inside] = np.concatenate([pieces[i] for i in group])
                belief, _ = forward_backward(self.scores[chains], inside, self.model.changes.astype(np.float32))
                for i, b, size in zip(group, belief, sizes):
                    found[i] = b[:size]
        at = 0
        for x in ids:
            n = -(-len(x) // CHAIN)
            yield np.concatenate(found[at : at + n]) if n else np.zeros((0, len(self.model.languages)))
            at += n


@functools.lru_cache(maxsize=1)
def _labeller(model: bytes) -> _Labeller:
    """The labeller of a pickled field; a Python worker keeps it over its tasks."""
    return _Labeller(pickle.loads(model))


def _parts(belief: np.ndarray, languages: list[str]) -> list[dict]:
    """Stretches of words with one language."""
    best = belief.argmax(axis=1)
    first = np.flatnonzero(np.diff(best, prepend=-1))
    return [{"lang": languages[best[a]], "words": int(b - a)} for a, b in zip(first, np.append(first[1:], len(best)))]


def predict(docs: DataFrame, model: Field, parts: bool = False) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row of ``docs``.

    With ``parts`` also the text's stretches in one language, each with its number of words; words without letters
    don't count.
    """
    short_batches(docs.sparkSession)
    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    stored_model = pickle.dumps(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _labeller(stored_model)
        model = labeller.model
        for batch in batches:
            texts = [(x.as_buffer().to_pybytes() if x.is_valid and model.languages else b"").split() for x in batch.column("text").cast(pa.large_binary())]
            names, scores, stretches = [], [], []
            for belief in labeller.label(texts):
                mean = belief.mean(axis=0) if len(belief) else np.zeros(1)
                names.append(model.languages[mean.argmax()] if len(belief) else UNKNOWN)
                scores.append(min(1.0, float(mean.max())))
                if parts:
                    stretches.append(_parts(belief, model.languages) if len(belief) else [])
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            if parts:
                columns.append(pa.array(stretches, pa.list_(pa.struct({"lang": pa.string(), "words": pa.int64()}))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "parts"][: len(columns)])

    schema = f"doc_id {kind}, lang_pred string, score double" + (", parts array<struct<lang: string, words: long>>" if parts else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)
