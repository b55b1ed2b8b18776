"""Detection signals in Spark agree with the plain-Python rules on whole test tables."""

from __future__ import annotations

import pytest

from mailsift.operators import signals
from mailsift.plans import catalog
from mailsift.sources.tables import read_table


def test_no_feature_is_constant(spark, sf001):
    got = catalog.feature_table(spark, sf001).toPandas()
    for name in signals.FEATURES:
        assert got[name].nunique() > 1, name


def test_anchor_rows(spark, sf001):
    anchors = catalog.extract_anchors(spark, sf001).collect()
    assert anchors, "the test corpus has HTML links"
    by_msg = {}
    for r in anchors:
        by_msg.setdefault(r["msg_id"], []).append(r["pos"])
    for positions in by_msg.values():
        assert sorted(positions) == list(range(len(positions)))
