"""Campaigns, monthly trends, cross-validation, thresholds and refits, each against an independent computation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsift.operators import campaigns, curation, trends, validation
from mailsift.operators.model import INPUTS, load_models
from mailsift.plans import catalog, jobs
from mailsift.sources.mbox import scan_mbox
from mailsift.sources.tables import read_table
from tests.test_model import _newton

DECODED = "msg_id string, label int, actual_address string, subject string, error string"


def campaigns_by_hand(rows) -> dict[str, tuple[str, int]]:
    """Union-find over addresses and subjects, one message at a time."""
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for msg_id, label, address, subject, error in rows:
        if error is None and label == 1:
            subject = " ".join((subject or "").split()).lower()
            ties = [("a", address.lower())] if "@" in (address or "") else []
            ties += [("s", subject)] if subject else []
            for tie in ties:
                parent[find(tie)] = find(("m", msg_id))
            find(("m", msg_id))
    groups = defaultdict(list)
    for key in list(parent):
        if key[0] == "m":
            groups[find(key)].append(key[1])
    return {m: (min(g, key=str.encode), len(g)) for g in groups.values() for m in g}


def stored(spark, tmp_path):
    def store(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    return store


def test_campaigns_of_long_chains_and_common_subjects(spark, tmp_path):
    # All messages are made up: a chain in which each ties to the next, a subject that very many share, and odd ones.
    chain = [(f"c{i:04d}", 1, f"a{i // 2}@x.test", f"chain {(i + 1) // 2}", None) for i in range(1000)]
    common = [(f"h{i:04d}", 1, f"h{i}@y.test" if i % 3 else "h@y.test", " Invoice  DUE\n", None) for i in range(700)]
    odd = [("o1", 1, "", "", None), ("o2", 1, None, None, None), ("o3", 1, "nobody", " \t", None), ("o4", 1, "nobody", "", None),
           ("o5", 1, "O@Z.test", "one", None), ("é", 1, "o@z.test", "two", None), ("o6", 0, "o@z.test", "one", None),
           ("o7", 1, "o@z.test", "one", "unreadable"), ("o8", 1, "p@z.test", "invoice due", None)]
    rows = [*chain, *common, *odd]
    found = campaigns.phishing_campaigns(spark.createDataFrame(rows, DECODED).repartition(5), stored(spark, tmp_path)).collect()
    got = {r["msg_id"]: (r["campaign"], r["messages"]) for r in found}
    assert got == campaigns_by_hand(rows) and len(found) == len(got)
    assert got["c0999"] == ("c0000", 1000) and got["o8"] == ("h0000", 701)


def test_campaigns_of_the_corpus(spark, mail_dir):
    decoded = catalog.MailTables(spark, mail_dir).decoded(bodies=False).select(*[c.split()[0] for c in DECODED.split(", ")])
    found = {r["msg_id"]: (r["campaign"], r["messages"]) for r in catalog.phishing_campaigns(spark, mail_dir).collect()}
    assert found == campaigns_by_hand(map(tuple, decoded.collect()))


def test_changes_skip_months_without_mail(spark, sf001):
    scoring = load_models(read_table(spark, sf001, "model_weights"))["v1"]
    zeros = ", ".join(f"0 {c}" for c in INPUTS)
    rows = spark.sql(f"SELECT date'2024-01-01' month, 'a' actual_domain, {zeros} UNION ALL SELECT date'2024-07-01', 'a', {zeros.replace(' num', ' n')}")
    found = trends.sender_reputation_trend(rows, scoring).orderBy("month").collect()
    assert [r["change"] for r in found] == [None, 0.0]


def test_cross_validation_matches_refits(spark, sf001, tmp_path):
    inputs = catalog.model_inputs(spark, sf001).cache()
    result = jobs.cross_validate_model(inputs, str(tmp_path))
    rows = {r["msg_id"]: r for r in result["scores"].collect()}
    data = inputs.collect()
    assert len(rows) == len(data)
    sizes = Counter((r["label"], r["fold"]) for r in rows.values())
    for label in (0, 1):
        n = sum(r["label"] == label for r in data)
        assert [sizes[label, k] for k in range(1, 6)] == [n // 5 + (k <= n % 5) for k in range(1, 6)]
    x = np.array([[r[c] for c in INPUTS] for r in data], float)
    y = np.array([r["label"] for r in data])
    fold = np.array([rows[r["msg_id"]]["fold"] for r in data])
    report = {r["fold"]: r for r in result["report"].collect()}
    for k in range(1, 6):
        train = fold != k
        mean, scale = x[train].mean(axis=0), x[train].std(axis=0)
        scale[scale == 0] = 1
        z = (x - mean) / scale
        weight = np.array([train.sum() / (2 * (y[train] == c).sum()) for c in (0, 1)])[y]
        coefficients, intercept = _newton(z[train], np.where(y[train] == 1, 1, -1), weight[train])
        margin = z @ coefficients + intercept
        for r, m in zip(data, margin):
            if rows[r["msg_id"]]["fold"] == k:
                assert rows[r["msg_id"]]["probability"] == pytest.approx(1 / (1 + math.exp(-m)), abs=1e-4)
        mine = [r for r in rows.values() if r["fold"] == k]
        assert report[k]["accuracy"] == pytest.approx(sum(r["label"] == r["predicted"] for r in mine) / len(mine))
    again = validation.assign_folds(inputs.repartition(3)).select("msg_id", "fold").collect()
    assert {r["msg_id"]: r["fold"] for r in again} == {m: r["fold"] for m, r in rows.items()}


def test_thresholds(spark, sf001):
    # 0.07 * 100 and others like it are no whole numbers in floating point.
    made_up = [(k / 100, k % 2) for k in range(101)] * 2 + [(1e-9, 1), (1.0, 0), (0.5 + 1e-12, 1)]
    for scored in (spark.createDataFrame(made_up, "probability double, label int"), catalog._scored_v1(spark, sf001)):
        rows = [(r["probability"], r["label"]) for r in scored.collect()]
        found = {r["threshold"]: r for r in validation.threshold_tradeoff(scored).collect()}
        assert sorted(found) == list(range(1, 100))
        for t, r in found.items():
            caught, false = (sum(p > t / 100 and y == label for p, y in rows) for label in (1, 0))
            phishing = sum(y == 1 for _, y in rows)
            assert tuple(r)[1:4] == (caught + false, phishing - caught, false)
            assert r["precision"] == (caught / (caught + false) if caught + false else 0) and r["recall"] == caught / phishing
    cells = catalog.confusion_matrix(spark, sf001).first()
    assert (found[50]["missed"], found[50]["false_alarms"]) == (cells["fn"], cells["fp"])
    empty = validation.threshold_tradeoff(spark.createDataFrame([], "probability double, label int")).collect()
    assert len(empty) == 99 and all(tuple(r)[1:] == (0, 0, 0, 0.0, 0.0) for r in empty)


def test_decisions_leave_one_class(spark):
    # All files and reviews are made up for this test.
    corpus = [("legit/a", 0, b"1"), ("phishing/a", 1, b"2"), ("legit/b", 0, b"3"), ("phishing/c", 1, b"4"), ("legit/d", 0, b"5")]
    reviews = [("a", 1, " Phishing", b"old"), ("a", 2, "LEGIT ", b"new"), ("b", 1, "phishing", b"x"), ("b", 1, "phishing", b"y"),
               ("c", 3, "unsure", b"z"), ("e", 1, "phishing", b"w")]
    files = spark.createDataFrame([(m, k, bytearray(c)) for m, k, c in corpus], "msg_id string, label int, content binary")
    uploads = spark.createDataFrame([(n, t, None, d, bytearray(c)) for n, t, d, c in reviews],
                                    "filename string, reviewed_at long, reviewer string, decision string, content binary")
    for small in (True, False):
        found = curation.apply_decisions(files, curation.decided_uploads(uploads), small).collect()
        assert sorted((r["msg_id"], r["label"], bytes(r["content"])) for r in found) == [
            ("legit/a", 0, b"new"), ("legit/d", 0, b"5"), ("phishing/b", 1, b"y"), ("phishing/c", 1, b"4"), ("phishing/e", 1, b"w"),
        ]


def test_refit_after_reviews(spark, sf001, tmp_path):
    t = catalog.MailTables(spark, sf001)
    found = {r["model"]: r for r in jobs.retrain_with_reviews(t.table("corpus_files"), t.table("review_uploads"), t.rules, t.model(), str(tmp_path)).collect()}
    table = load_models(spark.read.parquet(f"{tmp_path}/model").withColumn("model_version", F.lit("new")))["new"]
    rows = [r for r in spark.read.parquet(f"{tmp_path}/inputs").collect() if r["split"] == "test"]
    assert set(found) == {"refitted", "stored"}
    for name, m in (("refitted", table), ("stored", t.model())):
        margins = [m.intercept + sum(c * (r[f] - a) / s for f, a, s, c in zip(m.features, m.means, m.scales, m.coefficients)) for r in rows]
        pairs = Counter((r["label"], int(v > 0)) for r, v in zip(rows, margins))
        hits = pairs[1, 1]
        assert found[name]["tested"] == len(rows)
        assert found[name]["accuracy"] == pytest.approx((hits + pairs[0, 0]) / len(rows))
        assert found[name]["precision"] == pytest.approx(hits / max(1, hits + pairs[0, 1]))
        assert found[name]["recall"] == pytest.approx(hits / max(1, hits + pairs[1, 0]))
