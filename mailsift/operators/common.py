"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The aggregate side is a single row, so it is broadcast and joined on a
    constant key; ``df`` is neither shuffled nor gathered.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(scalars.withColumn(key, F.lit(0))), key, "inner")
        .drop(key)
    )
