"""Running totals over tables too large for one sorted partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sorted piece holds on average.
ROWS_PER_PIECE = 50_000


def running_total(df: DataFrame, group: list[str], order: str, ties: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same group.

    ``order`` is a long that spreads evenly over its whole signed range (a hash). Its leading bits cut every group
    into pieces of about ``ROWS_PER_PIECE`` rows; a piece's total comes from a grouped sum and only rows of one piece
    are sorted together, so a group that holds most rows is still shared by many tasks. Read ``df`` from storage: it
    is scanned three times. Null groups are groups of their own.
    """
    pieces = max(1, -(-df.count() // ROWS_PER_PIECE))
    shift = 64 - (pieces - 1).bit_length()
    piece = F.shiftright(F.col(order), shift) if shift < 64 else F.lit(0).cast("long")
    keys = {f"__g{i}": F.col(c) for i, c in enumerate(group)}
    rows = df.withColumns({"__piece": piece, **keys})
    names = [*keys, "__piece"]
    totals = rows.groupBy(names).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy([*keys] or [F.lit(0)]).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*names, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__start"))
    s = starts.select(*[F.col(c).alias(f"{c}_s") for c in names], "__start")
    same = [F.col(c).eqNullSafe(F.col(f"{c}_s")) for c in names]
    condition = same[0]
    for c in same[1:]:
        condition = condition & c
    within = Window.partitionBy(names).orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__start") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return rows.join(s, condition).withColumn(out, total).select(*df.columns, out)
