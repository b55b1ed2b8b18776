"""Reports on archived mail and phrases that mark phishing, against one-by-one rules."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from mailsift.functions import mime
from mailsift.operators import contacts, phrases
from mailsift.plans import catalog


@pytest.fixture
def store(spark, tmp_path):
    def write(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    return write


def archived(t) -> dict:
    """Distinct archived messages without their envelope line, and when they arrived."""
    rows = t.table("mbox_messages").selectExpr("archive", "ordinal", "unix_micros(ingested_at) AS at", "content").collect()
    return {(r["archive"], r["ordinal"]): (r["at"], mime.strip_envelope(bytes(r["content"]))) for r in rows}


def impersonation_by_hand(mail: list[tuple]) -> list[tuple]:
    """``mail``: (archive, ordinal, arrival, name, root)."""
    found = []
    for archive, ordinal, at, name, root in mail:
        before = [(t, r.encode()) for _, _, t, n, r in mail if n == name and t < at]
        if before and root.encode() not in {r for _, r in before}:
            found.append((archive, ordinal, name, root, min(before)[1].decode(), len(before)))
    return sorted(found)


def test_names_at_equal_times(spark, store):
    """Senders made up for this test: ties, several new domains at once, and arrivals in one hour and in others."""
    hour = contacts.HOUR
    times = [5, 5, 5, 9, 9, hour + 1, hour + 1, 3 * hour, 3 * hour + 1, 2]
    names = ["ann"] * 9 + ["bob"]
    roots = ["b.test", "a.test", "b.test", "c.test", "d.test", "a.test", "e.test", "c.test", "é.test", "a.test"]
    mail = [("m", i, t, n, r) for i, (t, n, r) in enumerate(zip(times, names, roots))]
    frame = spark.createDataFrame(mail, "archive string, ordinal bigint, arrived bigint, sender_name string, sender_root string")
    got = sorted(map(tuple, contacts.contact_impersonation(frame, store).collect()))
    assert got == impersonation_by_hand(mail)
    assert [r[1:2] + r[4:] for r in got] == [(3, "a.test", 3), (4, "a.test", 3), (6, "a.test", 5), (8, "a.test", 8)]


def words_by_hand(text: str) -> list[str]:
    text = re.sub("<[^>]*>", " ", text)
    text = " ".join(" " if "://" in part else part for part in text.split())
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return kept.split()


def phrases_by_hand(words: list[str]) -> set[str]:
    return {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


TEXTS = ["", "one", "act now", "a-b a b c", "see http://x.test/now,then <b>act</b>\nnow", "x < y ://z", "e\u0301a \u00b2 3\u00a0x://y q", "<a", "a b a b a b"]


def test_words_and_phrases(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string").select("text", phrases.text_words("text").alias("words"))
    for r in rows.select("*", phrases.phrases(rows["words"]).alias("phrases")).collect():
        assert r["words"] == words_by_hand(r["text"])
        assert sorted(r["phrases"]) == sorted(phrases_by_hand(r["words"]))


@pytest.mark.parametrize("listed", [phrases.MAX_LISTED_WORDS, 0])
def test_suggested_terms(spark, mail_dir, listed, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_LISTED_WORDS", listed)
    t = catalog.MailTables(spark, mail_dir)
    total, counts, missed = Counter(), defaultdict(lambda: [0, 0]), Counter()
    for r in t.table("corpus_files").collect():
        row = mime.parse_message(bytes(r["content"]))
        if row["error"] is None:
            text = (row["subject"] + " " + row["body"]).lower()
            total[r["label"]] += 1
            caught = any(term in text for term in (*t.rules.hard_terms, *t.rules.soft_terms))
            for p in phrases_by_hand(words_by_hand(text)):
                counts[p][r["label"]] += 1
                missed[p] += r["label"] == 1 and not caught
    want = [
        (p, n[1], n[0], missed[p]) for p, n in counts.items()
        if n[1] and 100 * n[1] >= 2 * total[1] and n[1] * total[0] >= 3 * n[0] * total[1]
    ]
    assert want
    assert sorted(map(tuple, catalog.suggest_urgency_terms(spark, mail_dir).collect())) == sorted(want)
