"""Grouping words that differ by one edit, by dynamic programming over sorted word lists.

One row of an edit matrix holds the distances between a prefix of one word and the prefixes of another; for a single
edit only the three cells around the diagonal matter. Going through a sorted list, the rows of the prefix that a word
shares with the one before it stay, and once a prefix is more than one edit away, all words that have it are skipped.

A whole vocabulary is never one list. One edit lies in the first or in the second half of a word, so near words share
the other half. Words are listed by length and by either half; lists of more than ``LIST`` words are halved again
within the part that is still open, until that part is one character. A list is therefore bounded however many words
begin or end alike, and no pair is lost. Only words of one length, or of two lengths that follow each other, meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import new_folder, stored

#: Letters of a word: Latin ones up to U+00FF, once A-Z are in lower case.
LETTERS = "[a-zÀ-ÿ]+"
#: Words of a list above which it is halved.
LIST = 200


def lower_letters(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vocabulary(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """word and n (its number in all texts) of the words with ``shortest`` letters and ``least`` occurrences or more."""
    words = docs.select(F.explode(F.regexp_extract_all(lower_letters(F.col("text")), F.lit(LETTERS), 0)).alias("word"))
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice: with half of what is still open of the word fixed at its front, and at its back.

    ``m`` is the length of the shorter words of a list, ``front`` and ``back`` are the letters fixed so far. Half of an
    odd length is rounded so that either half of the shorter word is fixed whole.
    """
    open_ = F.col("m") - F.col("front") - F.col("back")
    half = F.floor(open_ / 2).cast("int")
    fixed = F.array(
        F.struct((F.col("front") + half).alias("front"), F.col("back").alias("back")),
        F.struct(F.col("front").alias("front"), (F.col("back") + open_ - half).alias("back")),
    )
    rows = rows.select("word", "n", "m", F.explode(fixed).alias("f")).select("word", "n", "m", "f.*")
    ends = F.substring("word", F.lit(1), F.col("front")), F.right("word", F.col("back"))
    return rows.withColumn("list", F.xxhash64("m", "front", "back", *ends))


def lists(words: DataFrame, folder: str) -> DataFrame:
    """list, word and n: every two words one edit apart stand in a common list of ``LIST`` words at most.

    Lists whose words differ in one or two letters only may be longer.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("m"), F.lit(0).alias("front"), F.lit(0).alias("back"))
    rows, done, turn = stored(_halved(rows), folder, "lists"), [], 0
    while True:
        sizes = rows.groupBy("list", "m", "front", "back").agg(F.count(F.lit(1)).alias("words"))
        long = sizes.where(F.col("words") > LIST).where("m - front - back > 1")
        long = stored(long.select("list"), folder, f"long-{turn}")
        if long.isEmpty():
            return _all([*done, rows.select("list", "word", "n")])
        done.append(rows.join(long, "list", "left_anti").select("list", "word", "n"))
        rows = stored(_halved(rows.join(long, "list", "left_semi")), folder, f"lists-{turn}")
        turn += 1


def _all(parts: list[DataFrame]) -> DataFrame:
    first, *rest = parts
    for part in rest:
        first = first.union(part)
    return first


def near_words(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places (i, j), i < j, of distinct words in a sorted list that are exactly one edit apart."""
    shared = [0]
    for a, b in zip(words, words[1:]):
        n = 0
        for x, y in zip(a, b):
            if x != y:
                break
            n += 1
        shared.append(n)
    # From a word, the next one that shares less with its predecessor.
    less, held = [len(words)] * len(words), []
    for i in range(len(words) - 1, -1, -1):
        while held and shared[held[-1]] >= shared[i]:
            held.pop()
        less[i] = held[-1] if held else len(words)
        held.append(i)
    for i in range(len(words) - 1):
        word = words[i]
        size = len(word)
        # rows[d]: distances of the other word's first d letters to the first d - 1, d and d + 1 letters of this one.
        j = i + 1
        rows = [(1, 0, 1)] * (shared[j] + 1)
        while j < len(words):
            other = words[j]
            d = len(rows) - 1
            before, same, after = rows[d]
            while d < len(other):
                letter = other[d]
                b = min(before + (letter != word[d - 1]), same + 1) if 0 < d <= size else d + 1 if not d else 2
                s = min(same + (letter != word[d]), after + 1, b + 1) if d < size else 2
                after = min(after + (letter != word[d + 1]), s + 1) if d + 1 < size else 2
                before, same = b, s
                d += 1
                rows.append((before, same, after))
                if before > 1 and same > 1 and after > 1:
                    break
            else:
                if (size == d and same == 1) or (size == d - 1 and before == 1) or (size == d + 1 and after == 1):
                    yield i, j
            dead = rows[-1][0] > 1 and rows[-1][1] > 1 and rows[-1][2] > 1
            j += 1
            while dead and j < len(words) and shared[j] >= d:
                j = less[j]
            if j < len(words):
                del rows[shared[j] + 1 :]


def near_pairs(rows: DataFrame) -> DataFrame:
    """word, n, other and other_n for every two words of a list that are one edit apart, both ways; pairs may repeat."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, words, counts = None, [], []
        found: list[tuple[str, int, str, int]] = []

        def close() -> None:
            for i, j in near_words(words) if len(words) > 1 else ():
                a, b = (words[i], counts[i]), (words[j], counts[j])
                found.extend([(*a, *b), (*b, *a)])

        for batch in batches:
            for of, word, n in zip(*(batch.column(c).to_pylist() for c in ("list", "word", "n"))):
                if of != key:
                    close()
                    key, words, counts = of, [], []
                if not words or word != words[-1]:
                    words.append(word)
                    counts.append(n)
            if found:
                yield _batch(found)
                found.clear()
        close()
        if found:
            yield _batch(found)

    sorted_lists = rows.repartition("list").sortWithinPartitions("list", "word")
    return sorted_lists.mapInArrow(compare, "word string, n long, other string, other_n long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["word", "n", "other", "other_n"])


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words`` (distinct words and their numbers ``n``).

    ``n_near`` counts the words one inserted, deleted or replaced letter away. ``form`` is the most frequent of them
    (the first in code-point order among equals) if it is ``ratio`` times as frequent as the word or more, else null.
    ``root`` is where forms lead in the end: the word itself if it has no form. Null words are left out.
    """
    folder = new_folder(words.sparkSession, "spelling-variants")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).where("word is not null"), folder, "words")
    pairs = near_pairs(lists(words, folder)).distinct()
    best = F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word")))
    near = pairs.groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    near = near.select(
        "word", "n_near", F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n")
    )
    near = stored(near, folder, "near")
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")), folder)
    found = words.join(near, "word", "left").join(roots, "word", "left")
    return found.select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``forms`` (word, root) with each root replaced by where it leads itself, until none leads on.

    Every step doubles the distance, and a form is always more frequent than its word, so few steps are needed.
    """
    turn = 0
    while True:
        on = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), folder, f"roots-{turn}")
        if forms.where("next is not null").isEmpty():
            return forms.select("word", "root")
        forms, turn = forms.select("word", "root"), turn + 1
