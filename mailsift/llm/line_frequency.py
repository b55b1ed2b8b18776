"""Quality rules from line frequency: boilerplate that a host repeats over its documents is not content.

Lines are compared after trimming, lower-casing and collapsing white space. A line is boilerplate of a host when more
distinct documents of that host hold it than ``max(MIN_DOCUMENTS, MAX_SHARE * documents of the host)``. Copying a page
doesn't turn its content into boilerplate: exact copies of a document count once, and documents with hardly any text of
their own don't count as holders. Menus and footers stand beside other content, so they are still found. Boilerplate
lines go, and a document that keeps less than ``MIN_LEFT`` of its words is rejected. Everything is built-in DataFrame
functions.

How much text is a document's own is estimated from its windows of ``WINDOW`` words with the smallest hashes, which near
copies have in common even where each has a word changed in another line.

Null or empty texts have no words and fail the base rules. A null host is a host of its own. Every row is judged by its
own text, also where ids repeat or are null.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import new_folder, stored

#: A line in this many documents of a host, or fewer, is never boilerplate. Above 60 documents the share alone decides.
MIN_DOCUMENTS = 3
#: Share of a host's documents above which a line is boilerplate.
MAX_SHARE = 0.05
#: Share of a document's words that must be left without boilerplate.
MIN_LEFT = 0.3
#: Words of the windows that count as repeated.
WINDOW = 8
#: Windows by which documents are compared.
SKETCH = 32
#: Fewest words of a document, and the largest percentage of them in repeated windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
_SPACE_RUN = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE_RUN), lambda w: w != "")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, _SPACE_RUN, " "))))


def _content(text: Column) -> Column:
    return F.xxhash64(text, F.reverse(text))


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more; ``windows`` holds a hash for each start.

    Sorted by hash, equal windows are neighbours; the union of their spans follows from the gaps between their starts.
    """

    def starts(at: Column) -> Column:
        def twice(x: Column, k: Column) -> Column:
            return (F.get(at, k + 1)["h"] == x["h"]) | (F.get(at, k - 1)["h"] == x["h"])

        return F.transform(F.filter(at, twice), lambda x: x["i"])

    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array_sort(_bind(by_hash, starts)),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )


def _measure_words(words: Column) -> Column:
    """Number of words, and of those in repeated windows; the windows with the smallest hashes."""
    starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(-1, WINDOW - 1)]))

    def compare(w: Column, distinct: Column) -> Column:
        repeated = F.when(F.size(distinct) < F.size(w), _repeated_words(w))
        return F.struct(repeated.alias("repeated"), F.slice(F.sort_array(distinct), 1, SKETCH).alias("sketch"))

    found = _bind(windows, lambda w: _bind(F.array_distinct(w), lambda distinct: compare(w, distinct)))
    return _bind(
        found,
        lambda x: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.coalesce(x["repeated"], F.lit(0)).cast("long").alias("n_repeat_words"),
            x["sketch"].alias("sketch"),
        ),
    )


def measure(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): the measures of its text, and its lines by hash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col("source").alias("host"), text.alias("text"))
    rows = rows.withColumn("counts", _bind(F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)), _measure_words))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: F.translate(x, SPACES, "") != ""))
    return rows.select(
        "doc_id",
        "host",
        _content(F.col("text")).alias("content"),
        "counts.n_words",
        F.length(F.translate("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "counts.n_repeat_words",
        "counts.sketch",
        F.transform(
            "lines", lambda x: F.struct(_line_key(x).alias("line"), F.size(_words(x)).cast("long").alias("words"))
        ).alias("lines"),
    )


def _matching(rows: DataFrame, others: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``keys`` are (or with ``left_anti``, aren't) in ``others``; nulls are equal."""
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    return rows.join(others.select([F.col(k).alias(f"__{k}") for k in keys]), reduce(and_, same), how)


def boilerplate(measured: DataFrame, folder: str) -> DataFrame:
    """The lines (host, line) that too many distinct documents of a host hold beside text of their own."""
    # Copies have the same windows and lines: once they are gone, none of these has to be dealt out to be counted once.
    distinct = measured.select("host", "content", "sketch", F.array_distinct("lines.line").alias("lines"))
    distinct = stored(distinct.dropDuplicates(["host", "content"]), folder, "distinct")
    documents = distinct.groupBy(F.col("host").alias("__host")).agg(F.count("*").alias("documents"))

    def often(items: DataFrame, item: str, part: float = 1) -> DataFrame:
        """Items that more documents hold than ``part`` of what makes a line boilerplate."""
        held = items.groupBy("host", item).agg(F.count("*").alias("held")).where(F.col("held") > part * MIN_DOCUMENTS)
        over = F.col("held") > part * F.greatest(F.lit(MIN_DOCUMENTS), MAX_SHARE * F.col("documents"))
        return held.join(documents, F.col("host").eqNullSafe(F.col("__host")) & over).select("host", item)

    # Half the limit: in a group of copies just above it, each edit leaves fewer holders to the text around it.
    windows = distinct.select("host", "content", F.size("sketch").alias("n"), F.explode("sketch").alias("window"))
    shared = _matching(windows, stored(often(windows, "window", 0.5), folder, "windows"), ["host", "window"])
    shared = shared.groupBy("host", "content", "n").agg(F.count("*").alias("shared"))
    copies = stored(shared.where(F.col("n") - F.col("shared") < MIN_LEFT * F.col("n")), folder, "copies")

    lines = distinct.select("host", "content", F.explode("lines").alias("line"))
    frequent = stored(often(lines, "line"), folder, "frequent")
    held = _matching(lines, frequent, ["host", "line"])
    return often(_matching(held, copies, ["host", "content"], "left_anti"), "line")


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: measures, ``base_failed``, ``kept``, and ``removed`` (hashes of lines to drop)."""
    return _judge(measure(docs), new_folder(docs.sparkSession, "line-frequency")).select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed",
    )


def _judge(measures: DataFrame, folder: str) -> DataFrame:
    """``measures`` (what :func:`measure` returns, or those that verdicts rest on) with ``base_failed``, ``kept`` and ``removed``."""
    # Stored, so that a row's number stays the same.
    measured = stored(measures.withColumn("row", F.monotonically_increasing_id()), folder, "measured")
    common = stored(boilerplate(measured, folder), folder, "boilerplate").alias("b")
    lines = measured.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.*").alias("x")
    hit = F.col("x.host").eqNullSafe(F.col("b.host")) & (F.col("x.line") == F.col("b.line"))
    lost = lines.join(common, hit).groupBy("row").agg(F.sum("x.words").alias("lost"), F.collect_set("x.line").alias("removed"))
    rows = measured.drop("lines", "sketch").join(lost, "row", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    rows = rows.withColumn("base_failed", failed)
    return rows.withColumn("kept", ~failed & (left >= MIN_LEFT * F.col("n_words")))


def clean(docs: DataFrame) -> DataFrame:
    """``docs`` without rejected documents and without boilerplate lines; all columns stay."""
    folder = new_folder(docs.sparkSession, "line-frequency")
    keys = {"doc_id": "__id", "host": "__host", "content": "__content"}
    measures = measure(docs).drop("word_chars", "n_symbols", "n_dup_lines")  # no verdict rests on these
    verdicts = _judge(measures, folder).where("kept").withColumnsRenamed(keys | {"removed": "__removed"})
    # Equal texts of a host have equal verdicts. Stored, so that the join can divide a text that very many rows hold.
    verdicts = stored(verdicts.select(*keys.values(), "__removed").dropDuplicates([*keys.values()]), folder, "verdicts")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__host"))
    same = same & (_content(F.col("text")) == F.col("__content"))
    left = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__removed", _line_key(x)))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    return docs.join(verdicts, same).withColumn("text", text).select(docs.columns)
