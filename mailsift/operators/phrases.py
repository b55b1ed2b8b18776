"""Phrases that mark phishing, as candidates for the lexicon of urgency terms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import good_rows
from mailsift.operators.signals import lower_text, term_hits
from mailsift.rules import Rules

# Frequent words up to which rarer ones are left out before phrases are built; the result is the same without that.
MAX_LISTED_WORDS = 20_000


def text_words(text: Column) -> Column:
    """Runs of letters, marks and digits outside of tags and of stretches that hold ``://``."""
    space = C.whitespace_class()
    plain = F.regexp_replace(text, "<[^>]*+>", " ")
    plain = F.regexp_replace(plain, f"(?<![^{space}])[^{space}]*?://[^{space}]*+", " ")
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def word_table(decoded: DataFrame, rules: Rules) -> DataFrame:
    """label, words and ``caught`` (an urgency term occurs) of every decodable message."""
    hits = F.size(term_hits(lower_text(), [*rules.hard_terms, *rules.soft_terms]))
    return good_rows(decoded).select("label", text_words(lower_text()).alias("words"), (hits > 0).alias("caught"))


def phrases(words: Column) -> Column:
    """Each phrase of one to three neighbouring words once; a null word breaks phrases."""
    joined = lambda a, b: F.concat(a, F.lit(" "), b)
    after = lambda n: F.slice(words, n + 1, F.greatest(F.size(words), F.lit(1)))
    pairs = F.zip_with(words, after(1), joined)
    return F.array_distinct(F.array_compact(F.concat(words, pairs, F.zip_with(pairs, after(2), joined))))


def suggest_terms(words: DataFrame, store: Callable[[DataFrame, str], DataFrame], percent: int = 2, times: int = 3) -> DataFrame:
    """phrase, phishing, legit and missed of phrases that ``percent`` of phishing has, and ``times`` its share of other mail.

    ``missed`` counts the phishing messages with the phrase that no urgency
    term catches. ``words`` is :func:`word_table`; ``store(df, name)`` writes a
    table and reads it back. No phrase is more frequent than its words, so rare
    words are left out first and few phrases are left to shuffle.
    """
    words = store(words, "words")
    total = words.agg(F.count_if(F.col("label") == 1).alias("phishing"), F.count_if(F.col("label") == 0).alias("legit")).first()
    often = 100 * F.col("phishing") >= percent * total["phishing"]

    single = words.where("label = 1").select(F.explode(F.array_distinct("words")).alias("word"))
    listed = single.groupBy("word").agg(F.count(F.lit(1)).alias("phishing")).where(often).select("word")
    listed = [r["word"] for r in listed.limit(MAX_LISTED_WORDS + 1).collect()]
    known = F.col("words")
    if len(listed) <= MAX_LISTED_WORDS:
        known = F.transform(known, lambda w: F.when(w.isin(listed), w))

    found = words.select("label", "caught", known.alias("words")).select("label", "caught", F.explode(phrases(F.col("words"))).alias("phrase"))
    counts = found.groupBy("phrase").agg(
        F.count_if(F.col("label") == 1).alias("phishing"),
        F.count_if(F.col("label") == 0).alias("legit"),
        F.count_if((F.col("label") == 1) & ~F.col("caught")).alias("missed"),
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    marks = wide("phishing") * total["legit"] >= wide("legit") * (times * total["phishing"])
    return counts.where((F.col("phishing") > 0) & often & marks).select("phrase", "phishing", "legit", "missed")
