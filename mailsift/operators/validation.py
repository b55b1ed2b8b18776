"""Judging a classifier: cross-validation over exact folds, and what each probability threshold would cost."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.model import INPUTS, LinearModel, score_columns

# The top bits of a seeded hash cut each class into this many pieces, so that ranking its rows sorts no whole class.
FOLD_BITS = 16


def assign_folds(inputs: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """``inputs`` with a ``fold`` from 1, each class dealt out evenly: the first folds get the rows left over.

    Rows of a class are dealt in the order of a seeded hash of ``msg_id``. Only
    rows of one piece of the hash range are sorted together; where a piece
    begins follows from the sizes of those before it, of which there are at
    most 65,536 for each class.
    """
    h = F.xxhash64(F.lit(seed), F.col("msg_id"))
    keyed = inputs.withColumns({"_h": h, "_piece": F.shiftright(h, 64 - FOLD_BITS).cast("int")})
    sizes = keyed.groupBy("label", "_piece").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("label").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("label", "_piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("label", "_piece").orderBy("_h", "msg_id")) - 1
    dealt = keyed.withColumn("_within", within).join(F.broadcast(starts), ["label", "_piece"])
    fold = ((F.col("_start") + F.col("_within")) % folds + 1).cast("int")
    return dealt.select(*[c for c in inputs.columns if c != "fold"], fold.alias("fold"))


@dataclass(frozen=True)
class TrainingPart:
    """What the folds that a model is fitted on say about its inputs and classes."""

    means: tuple
    scales: tuple
    weights: dict

    @property
    def scaler(self) -> tuple:
        return self.means, self.scales


def training_parts(inputs: DataFrame) -> dict[int, TrainingPart]:
    """For each fold, the scaler and the class weights of all other folds.

    One pass sums each fold's inputs and their squares. A fold's training rows
    are all rows without its own, so their sums are totals minus the fold's;
    inputs are whole numbers, which keeps these differences exact.
    """
    sums = [F.sum(F.col(c).cast("long")).alias(f"s_{c}") for c in INPUTS]
    squares = [F.sum(F.col(c).cast("long") * F.col(c).cast("long")).alias(f"q_{c}") for c in INPUTS]
    found = inputs.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n"), *sums, *squares).collect()
    parts = {}
    for fold in sorted({r["fold"] for r in found}):
        train = [r for r in found if r["fold"] != fold]
        n = sum(r["n"] for r in train)
        means, scales = [], []
        for c in INPUTS:
            total, square = sum(r[f"s_{c}"] for r in train), sum(r[f"q_{c}"] for r in train)
            means.append(total / n if n else 0.0)
            scales.append(math.sqrt(n * square - total * total) / n if n * square > total * total else 1.0)
        sizes: dict = {}
        for r in train:
            sizes[r["label"]] = sizes.get(r["label"], 0) + r["n"]
        parts[fold] = TrainingPart(tuple(means), tuple(scales), {k: (size, n / (2.0 * size)) for k, size in sizes.items()})
    return parts


def score_folds(inputs: DataFrame, models: dict[int, LinearModel]) -> DataFrame:
    """msg_id, label, fold, predicted and probability, each row scored by the model of its own fold."""
    scores = None
    for fold, fitted in sorted(models.items()):
        score = F.struct(*score_columns(fitted))
        chosen = F.col("fold") == fold
        scores = F.when(chosen, score) if scores is None else scores.when(chosen, score)
    if scores is None:
        scores = F.lit(None).cast("struct<margin: double, predicted: int, probability: double>")
    return inputs.select("msg_id", "label", "fold", scores.alias("_s")).select("msg_id", "label", "fold", "_s.predicted", "_s.probability")


def share(part: Column, whole: Column) -> Column:
    """``part / whole``, 0 when ``whole`` is."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def accuracy_measures() -> list[Column]:
    """Aggregates over ``label`` and ``predicted``: accuracy, and the precision and recall of phishing."""
    right = F.count_if(F.col("label") == F.col("predicted"))
    hits = F.count_if((F.col("label") == 1) & (F.col("predicted") == 1))
    return [
        share(right, F.count(F.lit(1))).alias("accuracy"),
        share(hits, F.count_if(F.col("predicted") == 1)).alias("precision"),
        share(hits, F.count_if(F.col("label") == 1)).alias("recall"),
    ]


def threshold_tradeoff(scored: DataFrame) -> DataFrame:
    """For each whole percent from 1 to 99, what flagging messages above that probability finds and misses.

    ``scored`` has the ``label`` and ``probability`` of one model version. One
    pass counts messages by the highest threshold that they exceed; running
    totals over these hundred counts give every row.
    """
    p = F.col("probability")
    below = F.floor(p * 100)
    # Dividing decides, as for a single threshold; the product may be rounded across a whole percent.
    exceeds = F.when(p > (below + 1) / 100, below + 1).when(p > below / 100, below).otherwise(below - 1)
    counts = scored.select(F.least(F.greatest(exceeds, F.lit(0)), F.lit(99)).cast("int").alias("threshold"), "label")
    counts = counts.groupBy("threshold").agg(F.count_if(F.col("label") == 1).alias("caught"), F.count_if(F.col("label") == 0).alias("false"))
    empty = scored.sparkSession.range(100).select(F.col("id").cast("int"), F.lit(0), F.lit(0))
    counts = counts.union(empty).groupBy("threshold").agg(F.sum("caught").alias("caught"), F.sum("false").alias("false"))
    above = Window.orderBy(F.desc("threshold"))
    rows = counts.select(
        "threshold",
        F.sum("caught").over(above).alias("caught"),
        F.sum("false").over(above).alias("false_alarms"),
        F.sum("caught").over(Window.partitionBy(F.lit(0))).alias("phishing"),
    ).where("threshold > 0")
    flagged = F.col("caught") + F.col("false_alarms")
    return rows.select(
        "threshold",
        flagged.alias("flagged"),
        (F.col("phishing") - F.col("caught")).alias("missed"),
        "false_alarms",
        share(F.col("caught"), flagged).alias("precision"),
        share(F.col("caught"), F.col("phishing")).alias("recall"),
    )
