"""Model jobs: exact split, scaling, the fitted optimum, scoring identities and reports."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mailsift.operators import model
from mailsift.plans import catalog


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return catalog.model_inputs(spark, sf001).cache()


def test_model_inputs_sum_auth(spark, sf001, inputs):
    feats = {r["msg_id"]: r for r in catalog.feature_table(spark, sf001).collect()}
    for r in inputs.collect():
        f = feats[r["msg_id"]]
        assert r["auth_score"] == f["spf_pass"] + f["dkim_pass"] + f["dmarc_pass"]


@pytest.mark.parametrize("sizes, expected", [
    ({0: 150, 1: 98}, {0: 30, 1: 20}),
    ({0: 3, 1: 3}, {0: 1, 1: 1}),
    ({0: 7, 1: 1}, {0: 2, 1: 0}),
    ({0: 1, 1: 1}, {0: 1, 1: 0}),
    ({1: 5}, {1: 1}),
])
def test_split_quotas(sizes, expected):
    assert model.split_quotas(sizes, 0.2) == expected
    assert sum(expected.values()) == math.ceil(0.2 * sum(sizes.values()))


def test_split_exact_disjoint_and_stable(spark, inputs):
    split = model.stratified_split(inputs, 0.2, 42)
    rows = split.collect()
    assert len(rows) == inputs.count()
    assert len({r["msg_id"] for r in rows}) == len(rows)
    sizes = {}
    tests = {}
    for r in rows:
        sizes[r["label"]] = sizes.get(r["label"], 0) + 1
        tests[r["label"]] = tests.get(r["label"], 0) + (r["split"] == "test")
    assert tests == model.split_quotas(sizes, 0.2)
    again = model.stratified_split(inputs.repartition(3), 0.2, 42).collect()
    assert {(r["msg_id"], r["split"]) for r in again} == {(r["msg_id"], r["split"]) for r in rows}


def _newton(x, y, s, c=1.0, iters=100):
    """Minimise 0.5|w|^2 + C * sum s_i log(1 + exp(-y_i (w.x_i + b))) with b unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        z = y * (xa @ theta)
        p = 1.0 / (1.0 + np.exp(z))
        grad = reg @ theta - c * xa.T @ (s * y * p)
        hess = reg + c * (xa.T * (s * p * (1 - p))) @ xa
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta[:d], theta[d]


def test_fit_matches_independent_solver(spark, inputs):
    split = model.stratified_split(inputs, 0.2, 42).cache()
    scaler = model.training_scaler(inputs, split)
    scaled = model.standardize_features(inputs, split, scaler)
    weights = model.class_weights(inputs, split)
    table = model.fit_classifier(scaled, split, weights, scaler).orderBy("ord").collect()

    train = scaled.where("split = 'train'").join(split.select("msg_id", "label"), "msg_id").toPandas()
    w = {r["label"]: r["weight"] for r in weights.collect()}
    x = train[list(model.INPUTS)].to_numpy(dtype=float)
    y = np.where(train["label"].to_numpy() == 1, 1.0, -1.0)
    s = train["label"].map(w).to_numpy(dtype=float)
    coef, intercept = _newton(x, y, s)
    got = np.array([r["coefficient"] for r in table])
    assert np.allclose(got, coef, atol=1e-5), (got, coef)
    assert abs(table[0]["intercept"] - intercept) < 1e-5
    for r, m, sc in zip(table, *scaler):
        assert r["mean"] == pytest.approx(m) and r["scale"] == pytest.approx(sc)
    constant = [i for i, sc in enumerate(scaler[1]) if sc == 1.0 and np.all(x[:, i] == 0)]
    for i in constant:
        assert abs(got[i]) < 1e-9


def test_inputs_carrying_their_split_give_the_same_model(spark, sf001, inputs):
    split = model.stratified_split(inputs, 0.2, 42)
    assigned = model.assign_split(inputs, 0.2, 42).cache()
    assert sorted(map(tuple, assigned.select("msg_id", "label", "split").collect())) == sorted(
        map(tuple, split.collect())
    )
    assert sorted(assigned.drop("split").columns) == sorted(inputs.columns)

    scaler = model.training_scaler(inputs, split)
    own_means, own_scales = model.training_scaler(assigned)
    assert list(own_means) + list(own_scales) == pytest.approx(list(scaler[0]) + list(scaler[1]))
    joined = {r["msg_id"]: r for r in model.standardize_features(inputs, split, scaler).collect()}
    own = {r["msg_id"]: r for r in model.standardize_features(assigned, scaler=scaler).collect()}
    assert joined == own
    weights = sorted(map(tuple, model.class_weights(inputs, split).collect()))
    assert sorted(map(tuple, model.class_weights(assigned).collect())) == weights

    stored = {r["ord"]: r for r in catalog.fit_classifier(spark, sf001).collect()}
    fitted = model.fit_classifier(model.standardize_features(inputs, split, scaler), split,
                                  model.class_weights(inputs, split), scaler).collect()
    for r in fitted:
        assert stored[r["ord"]]["coefficient"] == pytest.approx(r["coefficient"], abs=1e-7)
        assert stored[r["ord"]]["intercept"] == pytest.approx(r["intercept"], abs=1e-7)


def test_standardize_uses_training_population_deviation(spark, inputs):
    split = model.stratified_split(inputs, 0.2, 42)
    scaled = model.standardize_features(inputs, split).toPandas().set_index("msg_id")
    raw = inputs.toPandas().set_index("msg_id")
    train_ids = scaled.index[scaled["split"] == "train"]
    for c in model.INPUTS:
        col = raw.loc[train_ids, c].astype(float)
        sd = col.std(ddof=0) or 1.0
        expect = (raw[c].astype(float) - col.mean()) / sd
        assert np.allclose(scaled[c].to_numpy(), expect.loc[scaled.index].to_numpy())


def test_scores_contributions_and_reports(spark, sf001, inputs):
    scores = catalog.score_messages(spark, sf001).toPandas()
    contrib = catalog.feature_contributions(spark, sf001).toPandas()
    margins = contrib.groupby(["msg_id", "model_version"])["margin"].first()
    total = contrib.groupby(["msg_id", "model_version"])["contribution"].sum()
    joined = scores.set_index(["msg_id", "model_version"])
    assert np.allclose(margins.loc[joined.index], joined["margin"])
    models = catalog.MailTables(spark, sf001).models
    for (msg, version), m in margins.items():
        assert m == pytest.approx(total[(msg, version)] + models[version].intercept)
    assert set(contrib.groupby(["msg_id", "model_version"])["rank"].apply(lambda r: tuple(sorted(r)))) == {
        tuple(range(1, 12))
    }
    assert ((joined["margin"] > 0).astype(int) == joined["predicted"]).all()
    assert np.allclose(joined["probability"], 1 / (1 + np.exp(-joined["margin"])))

    v1 = scores[scores["model_version"] == "v1"]
    cm = catalog.confusion_matrix(spark, sf001).collect()[0]
    assert cm["tp"] == int(((v1.label == 1) & (v1.predicted == 1)).sum())
    assert cm["tn"] + cm["fp"] + cm["fn"] + cm["tp"] == len(v1)
    report = {r["row"]: r for r in catalog.classification_report(spark, sf001).collect()}
    p1 = cm["tp"] / (cm["tp"] + cm["fp"]) if cm["tp"] + cm["fp"] else 0.0
    r1 = cm["tp"] / (cm["tp"] + cm["fn"]) if cm["tp"] + cm["fn"] else 0.0
    assert report["1"]["precision"] == pytest.approx(p1)
    assert report["1"]["recall"] == pytest.approx(r1)
    assert report["accuracy"]["f1"] == pytest.approx((cm["tp"] + cm["tn"]) / len(v1))
    assert report["accuracy"]["precision"] is None
    mis = catalog.misclassified_rows(spark, sf001).collect()
    assert len(mis) == cm["fp"] + cm["fn"]

    compare = {r["model_version"]: r for r in catalog.compare_model_versions(spark, sf001).collect()}
    wide = scores.pivot(index="msg_id", columns="model_version", values="predicted")
    disagree = (wide.nunique(axis=1) > 1).mean()
    for version, row in compare.items():
        sub = scores[scores.model_version == version]
        assert row["accuracy"] == pytest.approx((sub.predicted == sub.label).mean())
        assert row["disagree"] == pytest.approx(disagree)


def test_train_evaluate_supports(spark, sf001):
    report = {r["row"]: r for r in catalog.train_evaluate_model(spark, sf001).collect()}
    feats = catalog.feature_table(spark, sf001).groupBy("label").count().collect()
    quotas = model.split_quotas({r["label"]: r["count"] for r in feats}, 0.2)
    assert report["0"]["support"] == quotas[0] and report["1"]["support"] == quotas[1]
    assert report["accuracy"]["support"] == sum(quotas.values())
