"""Stored tables replace only what the same process has written."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from mailsift.sources.corpus import store_table


def test_only_own_tables_are_replaced(spark, tmp_path):
    own, found = str(tmp_path / "own"), str(tmp_path / "found")
    assert store_table(spark.range(3), own).count() == 3
    assert store_table(spark.range(5), own).count() == 5
    spark.range(7).write.parquet(found)
    for _ in range(2):
        with pytest.raises(AnalysisException):
            store_table(spark.range(3), found)
    assert spark.read.parquet(found).count() == 7
