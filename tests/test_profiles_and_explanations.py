"""Profiles agree with pandas over the feature table; explanations follow their rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from mailsift.operators import signals
from mailsift.plans import catalog
from mailsift.sources.tables import read_table


@pytest.fixture(scope="module")
def features(spark, sf001):
    return catalog.feature_table(spark, sf001).toPandas()


def _by_label(df, key_cols):
    return {tuple(None if pd.isna(v) else v for v in k): r for k, r in df.set_index(key_cols).iterrows()}


def test_class_counts_and_flag_totals(spark, sf001, features):
    counts = {r["label"]: r["n"] for r in catalog.class_counts(spark, sf001).collect()}
    want = features.groupby("label").size().to_dict()
    want[None] = len(features)
    assert counts == want
    totals = {r["label"]: (r["flagged"], r["n"]) for r in catalog.flag_totals(spark, sf001).collect()}
    flag = features.groupby("label")["homograph_domain"].agg(["sum", "size"])
    for label, row in flag.iterrows():
        assert totals[label] == (row["sum"], row["size"])
    assert totals[None] == (features["homograph_domain"].sum(), len(features))


def test_histogram_and_rates(spark, sf001, features):
    hist = {(r["feature"], r["label"], r["value"]): r["n"] for r in catalog.feature_histogram(spark, sf001).collect()}
    rates = {(r["feature"], r["label"]): r for r in catalog.signal_rates_by_label(spark, sf001).collect()}
    for name in signals.FEATURES:
        for value, n in features[name].value_counts().items():
            assert hist[(name, None, value)] == n
        for (label, value), n in features.groupby(["label", name]).size().items():
            assert hist[(name, label, value)] == n
        for label, part in list(features.groupby("label")) + [(None, features)]:
            row = rates[(name, label)]
            assert row["n"] == len(part)
            assert row["fired"] == int((part[name] > 0).sum())
            assert row["mean"] == pytest.approx(part[name].mean())
    assert sum(n for (f, label, _), n in hist.items() if f == "num_links" and label is None) == len(features)


def test_correlation_matches_pandas(spark, sf001, features):
    got = {(r["x"], r["y"]): r["r"] for r in catalog.feature_correlation(spark, sf001).collect()}
    assert len(got) == 9
    cols = ["spf_pass", "dkim_pass", "dmarc_pass"]
    corr = features[cols].astype(float).corr()
    for x in cols:
        for y in cols:
            want = corr.loc[x, y]
            if np.isnan(want):
                assert got[(x, y)] is None
            else:
                assert got[(x, y)] == pytest.approx(want)


def test_constant_column_correlation_is_null(spark):
    from mailsift.operators import profiles

    df = spark.createDataFrame([(1, 0, 1), (1, 1, 0), (1, 1, 1)], "spf_pass int, dkim_pass int, dmarc_pass int")
    got = {(r["x"], r["y"]): r["r"] for r in profiles.feature_correlation(df).collect()}
    assert got[("spf_pass", "spf_pass")] is None and got[("spf_pass", "dkim_pass")] is None
    assert got[("dkim_pass", "dkim_pass")] == pytest.approx(1.0)


def test_auth_absence_counts(spark, sf001):
    rows = {r["label"]: r for r in catalog.auth_absence(spark, sf001).collect()}
    same = {r["label"]: r for r in catalog.authentication_coverage_report(spark, sf001).collect()}
    verdicts = catalog.auth_verdicts(spark, sf001).toPandas()
    labels = read_table(spark, sf001, "corpus_files").select("msg_id", "label").toPandas()
    joined = verdicts.merge(labels, on="msg_id")
    for label, part in joined.groupby("label"):
        missing = int(((part.spf == "none") & (part.dkim == "none")).sum())
        assert rows[label]["missing"] == missing == same[label]["missing"]
        assert rows[label]["total"] == len(part)
        assert rows[label]["share"] == pytest.approx(missing / len(part))


def test_brand_summary(spark, sf001):
    brands = catalog.brand_mismatch(spark, sf001).toPandas()
    ids = catalog.sender_identities(spark, sf001).toPandas()
    feats = catalog.feature_table(spark, sf001).toPandas()[["msg_id", "label"]]
    joined = brands.merge(ids, on="msg_id").merge(feats, on="msg_id").dropna(subset=["matched_brand"])
    got = {(r["matched_brand"], r["label"]): r for r in catalog.brand_impersonation_summary(spark, sf001).collect()}
    assert set(got) == set(joined.groupby(["matched_brand", "label"]).groups)
    for (brand, label), part in joined.groupby(["matched_brand", "label"]):
        row = got[(brand, label)]
        assert (row["messages"], row["mismatched"], row["domains"]) == (
            len(part), int(part.brand_mismatch.sum()), part.actual_domain.nunique()
        )


def test_evidence_and_templates(spark, sf001):
    prompts = {r["msg_id"]: r for r in catalog.evidence_prompts(spark, sf001).collect()}
    templates = {r["msg_id"]: r for r in catalog.template_explanations(spark, sf001).collect()}
    scores = {r["msg_id"]: r for r in catalog.score_messages(spark, sf001).where("model_version = 'v1'").collect()}
    feats = {r["msg_id"]: r for r in catalog.feature_table(spark, sf001).collect()}
    verdicts = {r["msg_id"]: r for r in catalog.auth_verdicts(spark, sf001).collect()}
    urgency = {r["msg_id"]: r for r in catalog.urgency_keywords(spark, sf001).collect()}
    parsed = {r["msg_id"]: r for r in catalog.parse_messages(spark, sf001).collect()}
    assert set(prompts) == set(feats) == set(templates)
    for msg_id, p in prompts.items():
        f, v, s = feats[msg_id], verdicts[msg_id], scores[msg_id]
        hits = urgency[msg_id]["num_hard_urgency_keywords"] + urgency[msg_id]["num_soft_urgency_keywords"]
        failed = [m.upper() for m in ("spf", "dkim", "dmarc") if v[m] != "pass"]
        evidence = [c for c in ("brand_mismatch", "embedded_address_mismatch", "generic_authority_sender",
                                "suspicious_local_part", "reply_to_mismatch", "homograph_domain") if f[c] == 1]
        evidence += ["urgency"] * (hits > 0) + ["link_mismatches"] * (f["num_link_mismatches"] > 0)
        evidence += ["authentication"] * bool(failed)
        assert list(p["evidence"]) == (evidence or ["no_strong_signal"])
        assert list(p["failed_auth"]) == failed
        prob = s["probability"] if s["predicted"] == 1 else 1 - s["probability"]
        assert p["confidence"] == round(prob * 100)
        body = parsed[msg_id]["body"] or ""
        assert len(body.strip()) < 20 or body not in p["prompt"]
        assert "2 to 4 sentences" in p["prompt"]
        t = templates[msg_id]
        assert t["verdict"] == ("phishing" if s["predicted"] == 1 else "legitimate")
        reasons = [c for c, on in (("brand_mismatch", f["brand_mismatch"] == 1), ("urgency", hits > 0),
                                   ("link_mismatches", f["num_link_mismatches"] > 0),
                                   ("generic_authority_sender", f["generic_authority_sender"] == 1)) if on]
        assert list(t["reasons"]) == reasons
        assert f"{t['confidence']}%" in t["sentence"] and t["verdict"] in t["sentence"]


def test_narration_falls_back(spark, sf001):
    narrated = {r["msg_id"]: r for r in catalog.narrate_verdicts(spark, sf001).collect()}
    templates = {r["msg_id"]: r for r in catalog.template_explanations(spark, sf001).collect()}
    replies = read_table(spark, sf001, "narration_replies").toPandas()
    latest = replies.sort_values(["requested_at", "reply"], na_position="first").groupby("msg_id").tail(1)
    latest = latest.set_index("msg_id")
    for msg_id, row in narrated.items():
        assert row["verdict"] == templates[msg_id]["verdict"]
        if msg_id in latest.index and latest.loc[msg_id, "status_code"] == 200 and \
                isinstance(latest.loc[msg_id, "reply"], str):
            assert row["source"] == "generated"
            assert row["explanation"] == latest.loc[msg_id, "reply"].strip()
        else:
            assert row["source"] == "template" and row["explanation"] == templates[msg_id]["sentence"]


def test_generator_failures_are_reported(spark, sf001):
    from mailsift.operators import explain

    prompts = catalog.evidence_prompts(spark, sf001)

    def flaky():
        # A made-up generator for the test: fails on every prompt that names a failed check.
        def generate(prompt):
            if "did not pass" in prompt:
                raise TimeoutError("no answer")
            return "ok"
        return generate

    rows = explain.generate_narrations(prompts, flaky).collect()
    assert len(rows) == prompts.count()
    assert {r["status"] for r in rows} <= {"ok", "failed"}
    assert all((r["reply"] is None) == (r["status"] == "failed") for r in rows)
