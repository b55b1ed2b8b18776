"""Model inputs, split, scaling, class-weighted logistic regression, scoring and audit.

A stored model is a small table: one row per input with the scaler's mean and
scale and the coefficient, plus the intercept. Scoring embeds that table in
the plan as literals, so every score, contribution and
comparison is a projection of the input rows with no join or shuffle.
"""

from __future__ import annotations

import math
from fractions import Fraction
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.signals import FEATURES

INPUTS = tuple(f for f in FEATURES if f not in ("spf_pass", "dkim_pass", "dmarc_pass")) + ("auth_score",)

# Hash buckets (the top bits of a seeded 64-bit hash) used to place the test
# quota of each class without sorting the class: only one bucket per class is
# ranked row by row, and the driver reads one count per (class, bucket).
SPLIT_BITS = 16
SPLIT_BUCKETS = 1 << SPLIT_BITS

# Reference statement of coefficient_audit for DuckDB over the model_weights table.
COEFFICIENT_AUDIT_SQL = """
SELECT model_version, feature, coefficient, abs(coefficient) AS magnitude,
       CASE WHEN coefficient > 0 THEN 'phishing' ELSE 'legitimate' END AS direction,
       CAST(row_number() OVER (PARTITION BY model_version ORDER BY abs(coefficient) DESC, ord) AS INTEGER) AS rank
FROM (SELECT DISTINCT * FROM model_weights)
"""


@dataclass(frozen=True)
class LinearModel:
    """Scaler and logistic coefficients of one stored model version."""

    version: str
    features: tuple
    means: tuple
    scales: tuple
    coefficients: tuple
    intercept: float

    def margin(self) -> Column:
        """``intercept + sum(coefficient * (x - mean) / scale)`` over the model inputs."""
        terms = [
            F.lit(c) * ((F.col(f).cast("double") - F.lit(m)) / F.lit(s))
            for f, m, s, c in zip(self.features, self.means, self.scales, self.coefficients)
        ]
        total = F.lit(self.intercept)
        for t in terms:
            total = total + t
        return total

    def rows(self):
        return [
            (i + 1, f, m, s, c, self.intercept)
            for i, (f, m, s, c) in enumerate(zip(self.features, self.means, self.scales, self.coefficients))
        ]


MODEL_SCHEMA = "ord int, feature string, mean double, scale double, coefficient double, intercept double"


def load_models(model_weights: DataFrame) -> dict:
    """Stored model versions as :class:`LinearModel`, keyed by version."""
    rows = model_weights.dropDuplicates(["model_version", "ord"]).collect()
    by_version: dict = {}
    for r in rows:
        by_version.setdefault(r["model_version"], []).append(r)
    models = {}
    for version, vrows in sorted(by_version.items()):
        vrows.sort(key=lambda r: r["ord"])
        models[version] = LinearModel(
            version=version,
            features=tuple(r["feature"] for r in vrows),
            means=tuple(float(r["mean"]) for r in vrows),
            scales=tuple(float(r["scale"]) for r in vrows),
            coefficients=tuple(float(r["coefficient"]) for r in vrows),
            intercept=float(vrows[0]["intercept"]),
        )
    return models


def model_from_table(model_table: DataFrame, version: str = "fitted") -> LinearModel:
    """A :class:`LinearModel` from a stored ``ord, feature, mean, scale, coefficient, intercept`` table."""
    return load_models(model_table.withColumn("model_version", F.lit(version)))[version]


# --------------------------------------------------------------------------
# Inputs and split


def model_inputs(features: DataFrame) -> DataFrame:
    """The ten message features and ``auth_score`` (sum of the three pass flags), with label."""
    auth = (F.col("spf_pass") + F.col("dkim_pass") + F.col("dmarc_pass")).cast("int")
    return features.select("msg_id", "label", *INPUTS[:-1], auth.alias("auth_score"))


def split_quotas(class_sizes: dict, test_fraction: float) -> dict:
    """Test rows per class: ``ceil(f * n)`` shared by largest remainder, ties to the lower label."""
    fraction = Fraction(str(test_fraction))  # exact, so that rounding decides no tie
    total = math.ceil(fraction * sum(class_sizes.values()))
    shares = {c: fraction * k for c, k in class_sizes.items()}
    quotas = {c: int(math.floor(s)) for c, s in shares.items()}
    left = total - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-(shares[c] - quotas[c]), c))
    for c in order[: max(left, 0)]:
        quotas[c] += 1
    return quotas


def assign_split(inputs: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Every row of ``inputs`` with a ``split`` column, ``train`` or ``test``, exact per class.

    Rows of a class are ordered by a seeded hash of ``msg_id``; the first
    ``quota`` rows go to test. Rather than sorting a whole class in one task,
    rows are counted per (class, hash bucket); only the one bucket per class
    that straddles the quota is ranked row by row. The input columns ride
    along, so later steps filter this table instead of joining it back.
    """
    h = F.xxhash64(F.lit(seed), F.col("msg_id"))
    bucket = (F.shiftright(h, 64 - SPLIT_BITS) + F.lit(SPLIT_BUCKETS // 2)).cast("int")
    keyed = inputs.select("*", h.alias("_h"), bucket.alias("_b"))
    counts = keyed.groupBy("label", "_b").count().collect()
    sizes: dict = {}
    per_bucket: dict = {}
    for r in counts:
        sizes[r["label"]] = sizes.get(r["label"], 0) + r["count"]
        per_bucket.setdefault(r["label"], []).append((r["_b"], r["count"]))
    quotas = split_quotas(sizes, test_fraction)
    edges = []
    for label, buckets in per_bucket.items():
        need = quotas[label]
        edge, within = -1, 0
        for b, k in sorted(buckets):
            if need <= 0:
                break
            if k >= need:
                edge, within = b, need
                need = 0
                break
            need -= k
            edge, within = b, k
        edges.append((label, edge, within))
    spark = inputs.sparkSession
    bounds = spark.createDataFrame(edges, "label int, _edge int, _within bigint")
    placed = keyed.join(F.broadcast(bounds), "label", "left")
    columns = [c for c in inputs.columns if c != "split"]
    clear = placed.where(F.col("_b") != F.col("_edge")).select(
        *columns, F.when(F.col("_b") < F.col("_edge"), "test").otherwise("train").alias("split")
    )
    edge_rows = placed.where(F.col("_b") == F.col("_edge"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_h", "msg_id"))
    ranked = edge_rows.select(
        *columns, F.when(rank <= F.col("_within"), "test").otherwise("train").alias("split")
    )
    return clear.unionByName(ranked)


def stratified_split(inputs: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``msg_id, label, split`` for every row, with exact per-class test counts (see :func:`assign_split`)."""
    return assign_split(inputs.select("msg_id", "label"), test_fraction, seed).select("msg_id", "label", "split")


def _with_split(inputs: DataFrame, split: DataFrame | None) -> DataFrame:
    """``inputs`` with its ``split`` column: its own when ``split`` is None, else joined from ``split``."""
    if split is None:
        return inputs
    return inputs.join(split.select("msg_id", "split"), "msg_id")


# --------------------------------------------------------------------------
# Scaling, weights and fitting


def training_scaler(inputs: DataFrame, split: DataFrame | None = None):
    """Training means and population deviations (0 replaced by 1) of the model inputs.

    With ``split`` None, ``inputs`` carries its own ``split`` column.
    """
    if split is None:
        train = inputs.where(F.col("split") == "train")
    else:
        train = inputs.join(split.where(F.col("split") == "train").select("msg_id"), "msg_id", "left_semi")
    stats = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in INPUTS],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in INPUTS],
    ).collect()[0]
    means = tuple(float(stats[f"m_{c}"] or 0.0) for c in INPUTS)
    scales = tuple(1.0 if not stats[f"s_{c}"] else float(stats[f"s_{c}"]) for c in INPUTS)
    return means, scales


def standardize_features(inputs: DataFrame, split: DataFrame | None = None, scaler=None,
                         keep_label: bool = False) -> DataFrame:
    """Every row's inputs z-scored with the training mean and population deviation.

    With ``split`` None, ``inputs`` carries its own ``split`` column and the
    result is a projection of it; ``keep_label`` keeps ``label`` for fitting.
    """
    means, scales = scaler or training_scaler(inputs, split)
    rows = _with_split(inputs, split)
    return rows.select(
        "msg_id",
        "split",
        *(["label"] if keep_label else []),
        *[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)).alias(c) for c, m, s in zip(INPUTS, means, scales)],
    )


def class_weights(inputs: DataFrame, split: DataFrame | None = None) -> DataFrame:
    """Balanced weight ``n_train / (2 * n_class)`` for each label among training rows.

    Labels and assignments come from ``split``, or from ``inputs`` when it
    carries its own ``split`` column.
    """
    train = (inputs if split is None else split).where(F.col("split") == "train")
    per = train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    totals = train.agg(F.count(F.lit(1)).alias("_n_train"))
    from mailsift.operators.common import with_scalars

    return with_scalars(per, totals).select(
        "label", "n", (F.col("_n_train") / (F.lit(2.0) * F.col("n"))).alias("weight")
    )


def fit_classifier(scaled: DataFrame, split: DataFrame | None, weights: DataFrame, scaler, c: float = 1.0,
                   max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """Fit the weighted, L2-regularised logistic regression on the training rows.

    The objective ``0.5 |w|^2 + C * sum_i s_i log(1 + exp(-y_i (w.x_i + b)))``
    equals MLlib's weighted-mean loss with ``regParam = 1 / (C * sum_i s_i)``;
    inputs are already standardized, so MLlib's own standardization is off.
    ``scaled`` may carry ``label`` (see ``standardize_features(keep_label=True)``);
    otherwise labels are joined from ``split``. The weights table has one row
    per class and is broadcast. Returns the model table (one row per input).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    train = scaled.where(F.col("split") == "train")
    if "label" not in train.columns:
        train = train.join(split.select("msg_id", "label"), "msg_id")
    train = train.join(F.broadcast(weights.select("label", "weight")), "label")
    assembled = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(train).select(
        "features", F.col("label").cast("double").alias("label"), "weight"
    ).persist()
    try:
        weight_sum = assembled.agg(F.sum("weight")).collect()[0][0] or 1.0
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            regParam=1.0 / (c * weight_sum),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
            family="binomial",
        )
        fitted = lr.fit(assembled)
    finally:
        assembled.unpersist()
    means, scales = scaler
    coefficients = [float(x) for x in fitted.coefficients.toArray()]
    model = LinearModel("fitted", INPUTS, means, scales, tuple(coefficients), float(fitted.intercept))
    return scaled.sparkSession.createDataFrame(model.rows(), MODEL_SCHEMA)


# --------------------------------------------------------------------------
# Scoring


def _score_struct(model: LinearModel) -> Column:
    margin = model.margin()
    return F.struct(
        F.lit(model.version).alias("model_version"),
        margin.alias("margin"),
        F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
    )


def score_columns(model: LinearModel) -> list[Column]:
    """margin, predicted and probability of one model version as columns."""
    margin = model.margin()
    return [
        margin.alias("margin"),
        F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).alias("predicted"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("probability"),
    ]


def score_messages(inputs: DataFrame, models: dict, keep=("msg_id",)) -> DataFrame:
    """One row per (message, model version): margin, predicted class and phishing probability."""
    scores = F.array(*[_score_struct(m) for _, m in sorted(models.items())])
    return inputs.select(*keep, "label", F.inline(scores)).select(
        *keep, "model_version", "label", "margin", "predicted", "probability"
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """TN, FP, FN and TP with phishing as the positive class; empty cells are 0."""
    y, p = F.col("label"), F.col("predicted")
    return scored.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted averages; accuracy."""
    cm = confusion_matrix(scored)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f0, f1 = ratio(2 * p0 * r0, p0 + r0), ratio(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    w0, w1 = ratio(s0, n), ratio(s1, n)

    def row(name, precision, recall, f1score, support):
        return F.struct(
            F.lit(name).alias("row"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1score.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, n),
        row("accuracy", F.lit(None), F.lit(None), ratio(tn + tp, n), n),
    )
    return cm.select(F.inline(rows))


def misclassified_rows(inputs: DataFrame, model: LinearModel) -> DataFrame:
    """False negatives and false positives of ``model`` with their unscaled inputs."""
    scored = inputs.select("*", *score_columns(model))
    kind = F.when(F.col("label") == 1, F.lit("false_negative")).otherwise(F.lit("false_positive"))
    return scored.where(F.col("label") != F.col("predicted")).select(
        "msg_id", kind.alias("kind"), "label", "predicted", "probability", *INPUTS
    )


def coefficient_audit(model_weights: DataFrame) -> DataFrame:
    """Coefficients ranked by magnitude per version, with the class each pushes toward."""
    ranked = Window.partitionBy("model_version").orderBy(F.desc("magnitude"), "ord")
    return (
        model_weights.dropDuplicates(["model_version", "ord"])
        .select("model_version", "ord", "feature", "coefficient", F.abs("coefficient").alias("magnitude"))
        .select(
            "model_version",
            "feature",
            "coefficient",
            "magnitude",
            F.when(F.col("coefficient") > 0, "phishing").otherwise("legitimate").alias("direction"),
            F.row_number().over(ranked).cast("int").alias("rank"),
        )
    )


def feature_contributions(inputs: DataFrame, models: dict) -> DataFrame:
    """Per message, version and input: scaled value, contribution, rank by magnitude, margin.

    The ranking is a sort of each row's own eleven terms, so no window or
    shuffle is needed.
    """
    per_version = []
    for _, m in sorted(models.items()):
        terms = []
        for o, (f, mean, scale, coef) in enumerate(zip(m.features, m.means, m.scales, m.coefficients), 1):
            scaled = (F.col(f).cast("double") - F.lit(mean)) / F.lit(scale)
            contribution = scaled * F.lit(coef)
            terms.append(
                F.struct(
                    (-F.abs(contribution)).alias("key"),
                    F.lit(o).alias("ord"),
                    F.lit(f).alias("feature"),
                    scaled.alias("scaled"),
                    contribution.alias("contribution"),
                )
            )
        ordered = F.sort_array(F.array(*terms))
        total = F.aggregate(ordered, F.lit(0.0), lambda acc, t: acc + t["contribution"])
        per_version.append(
            F.struct(
                F.lit(m.version).alias("model_version"),
                ordered.alias("terms"),
                (F.lit(m.intercept) + total).alias("margin"),
            )
        )
    versions = inputs.select("msg_id", F.inline(F.array(*per_version)))
    return versions.select(
        "msg_id", "model_version", "margin", F.posexplode("terms").alias("pos", "t")
    ).select(
        "msg_id",
        "model_version",
        F.col("t.feature").alias("feature"),
        F.col("t.scaled").alias("scaled"),
        F.col("t.contribution").alias("contribution"),
        (F.col("pos") + 1).cast("int").alias("rank"),
        "margin",
    )


def compare_model_versions(inputs: DataFrame, models: dict) -> DataFrame:
    """Per version: accuracy, phishing recall, share flagged and share disagreeing with another version."""
    ordered = sorted(models.items())
    preds = F.array(*[F.struct(F.lit(v).alias("v"), (m.margin() > 0).cast("int").alias("p")) for v, m in ordered])
    rows = inputs.select("label", preds.alias("_p")).select(
        "label", (F.size(F.array_distinct(F.transform("_p", lambda x: x["p"]))) > 1).alias("_dis"), "_p"
    )
    long = rows.select("label", "_dis", F.inline("_p"))
    return long.groupBy(F.col("v").alias("model_version")).agg(
        F.avg((F.col("p") == F.col("label")).cast("double")).alias("accuracy"),
        F.coalesce(
            F.try_divide(F.count_if((F.col("label") == 1) & (F.col("p") == 1)).cast("double"),
                         F.count_if(F.col("label") == 1).cast("double")),
            F.lit(0.0),
        ).alias("recall"),
        F.avg(F.col("p").cast("double")).alias("flagged"),
        F.avg(F.col("_dis").cast("double")).alias("disagree"),
    )
