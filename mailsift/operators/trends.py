"""Archived mail by month: sending domains that turn bad, and inputs that move away from what a model was scaled on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailsift.operators.model import INPUTS, LinearModel, score_columns
from mailsift.operators.parsing import decode_messages, with_identities
from mailsift.operators.signals import feature_columns
from mailsift.rules import Rules
from mailsift.sources.mbox import KEY


def month_of(time: Column) -> Column:
    """First day of the calendar month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def monthly_inputs(mbox: DataFrame, rules: Rules) -> DataFrame:
    """month, actual_domain and the eleven model inputs of every distinct archived message that decodes.

    Messages are decoded where they are read; only their few numbers are
    compared to drop repeated deliveries. A message counts for the month in
    which it first arrived.
    """
    rows = mbox.select(*KEY, month_of(F.col("ingested_at")).alias("month"), "content")
    decoded = with_identities(decode_messages(rows, keep=(*KEY, "month"), envelope=True).where("error is null"))
    inputs = decoded.select(*KEY, "month", "actual_domain", *feature_columns(rules))
    inputs = inputs.withColumn("auth_score", (F.col("spf_pass") + F.col("dkim_pass") + F.col("dmarc_pass")).cast("int"))
    first = inputs.groupBy(*KEY).agg(F.min(F.struct("month", "actual_domain", *INPUTS)).alias("m"))
    return first.select("m.*")


def sender_reputation_trend(inputs: DataFrame, scoring: LinearModel) -> DataFrame:
    """Per sending domain and month: messages, those the model calls phishing, their share and its change.

    ``inputs`` is :func:`monthly_inputs`. The change is against the domain's
    latest earlier month with any mail, null for its first.
    """
    predicted = score_columns(scoring)[1]
    counts = inputs.select("actual_domain", "month", predicted).groupBy("actual_domain", "month").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("predicted") == 1).alias("phishing")
    )
    rows = counts.withColumn("phishing_share", F.col("phishing") / F.col("messages"))
    earlier = F.lag("phishing_share").over(Window.partitionBy("actual_domain").orderBy("month"))
    return rows.withColumn("change", F.col("phishing_share") - earlier)


def model_input_drift(inputs: DataFrame, scoring: LinearModel) -> DataFrame:
    """Per month and model input: messages, mean, and how many training deviations the mean lies off the training mean.

    One pass over :func:`monthly_inputs` takes the means of all inputs.
    """
    means = inputs.groupBy("month").agg(F.count(F.lit(1)).alias("messages"), *[F.avg(c).alias(c) for c in scoring.features])
    moved = [
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("mean_value"), ((F.col(c) - mean) / scale).alias("shift"))
        for c, mean, scale in zip(scoring.features, scoring.means, scoring.scales)
    ]
    return means.select("month", "messages", F.inline(F.array(*moved))).select("month", "feature", "messages", "mean_value", "shift")
