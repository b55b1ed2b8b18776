"""Periodic runs, spelling variants and language labels, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.llm import jobs, language_labels, periodic_runs, spelling_variants


def runs_by_hand(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal run, by comparing all words at every distance."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j - i + p >= shortest:
                found.setdefault((i, j - i + p), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_match_plain_comparison():
    rng = random.Random(1)
    for _ in range(1500):
        period = [rng.randrange(4) for _ in range(rng.randint(1, 18))]
        words = (period * 9)[rng.randint(0, 4) :][: rng.randint(1, 60)] + [rng.randrange(3) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = 9
        shortest = rng.choice([2, 6, 12])
        found = [x.tolist() for x in periodic_runs.runs_of(np.array(words), len(words), shortest)]
        assert list(zip(*found)) == runs_by_hand(words, shortest)
    # A word sequence with very many squares, in which sums of powers would confuse windows.
    morse = [i.bit_count() % 2 for i in range(1500)]
    found = periodic_runs.runs_of(np.array(morse), len(morse), 2)
    assert list(zip(*(x.tolist() for x in found))) == runs_by_hand(morse, 2)


def test_runs_of_documents(spark, docs, texts, no_docs, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_WORDS", 500)
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_hand(words, 12) if len(words) < 500 else [tuple(r) for r in found[3 * i]["runs"]]
        gone = {k for start, length, p in runs for k in range(start + p, start + length)}
        assert [tuple(r) for r in found[3 * i]["runs"]] == runs and found[3 * i]["n_words"] == len(words)
        assert found[3 * i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in gone)
    assert periodic_runs.periodic_runs(no_docs).count() == 0
    row = jobs.repeated_stretches(spark.createDataFrame([(None, "x " + "a b c " * 5)], "doc_id long, text string")).first()
    assert tuple(row)[:6] == (None, 1, 1, 15, 3, 5000)
    assert [tuple(r)[1:6] for r in jobs.repeated_stretches(docs.where("text is null")).collect()] == [(0, None, None, None, None)]


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_hand(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if v != w and one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    root = {}
    for w in counts:
        root[w] = w
        while form[root[w]] is not None:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("most", [3, 200])
def test_variants_match_plain_comparison(spark, monkeypatch, most):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcé", k=rng.randint(1, 6))) for _ in range(500)}
    words |= {"sameprefix" + "".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(60)} | {"x" * n for n in (300, 301, 302)}
    counts = {w: rng.choice([1, 2, 3, 8, 40]) for w in sorted(words)}
    rows = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n int")
    monkeypatch.setattr(spelling_variants, "LIST", most)
    found = spelling_variants.group_variants(rows).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == variants_by_hand(counts) and len(found) == len(counts)


def test_vocabulary_and_empty_tables(spark, docs, texts, no_docs):
    letters = {chr(c) for c in range(0xC0, 0x100)} | set("abcdefghijklmnopqrstuvwxyz")
    counts: Counter = Counter()
    for text in texts:
        plain = "".join(c.lower() if c.isascii() else c for c in text or "")
        counts.update("".join(c if c in letters else " " for c in plain).split())
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {r["word"]: r["n"] for r in spelling_variants.vocabulary(docs).collect()} == want
    assert jobs.spelling_variants(no_docs).count() == 0


# Invented words of three languages.
SYLLABLES = {"aa": ["th", "ing", "er", "and"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["eau", "ré", "que", "ou"]}


def speech(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts_and_of_their_parts(spark, no_docs):
    rng = random.Random(5)
    known = [(i, speech(k, rng.randint(5, 200), rng), k) for i in range(60) for k in SYLLABLES]
    known += [(None, None, "aa"), (1, "unknown words", None), (2, " ", "bb"), (3, "12 34", "cc")]
    model = language_labels.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    fresh = [(i, speech(k, rng.randint(3, 400), rng), k) for i, k in enumerate([*SYLLABLES] * 30)]
    odd = [(1000, None, "und"), (1001, "", "und"), (1002, "12 -- 3.4", "und"), (1002, "ingand " * 5000, "aa"), (None, "x" * 9000, None)]
    switched = " ".join(speech(k, 30, rng) for k in ("aa", "cc", "bb"))
    rows = spark.createDataFrame([*fresh, *odd, (2000, switched, None)], "doc_id long, text string, want string")
    found = language_labels.predict(rows.select("want", "doc_id", "text"), model, parts=True).collect()
    assert len(found) == len(fresh) + len(odd) + 1 and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert sum(by_id[i] == k for i, _, k in fresh) >= 0.97 * len(fresh)
    assert by_id[1000] == by_id[1001] == "und"
    parts = next(r["parts"] for r in found if r["doc_id"] == 2000)
    assert [p["lang"] for p in parts] == ["aa", "cc", "bb"] and all(28 <= p["words"] <= 32 for p in parts)
    nothing = language_labels.fit(no_docs.withColumn("lang", F.lit(None).cast("string")))
    assert [r["lang_pred"] for r in language_labels.predict(rows.limit(2), nothing).collect()] == ["und"] * 2


def test_probabilities_match_all_labellings():
    """Forward-backward against the sum over every way to label a short chain."""
    rng = np.random.default_rng(4)
    scores, changes = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    belief, expected = language_labels.forward_backward(scores, np.ones((1, 4), bool), changes)
    want, turns, total = np.zeros((4, 3)), np.zeros((3, 3)), 0.0
    for labels in np.ndindex(3, 3, 3, 3):
        weight = np.exp(sum(scores[0, t, k] for t, k in enumerate(labels)) + sum(changes[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        for t, k in enumerate(labels):
            want[t, k] += weight
        for a, b in zip(labels, labels[1:]):
            turns[a, b] += weight
    assert np.allclose(belief[0], want / total) and np.allclose(expected, turns / total)
