"""Jobs that SQL can state without decoding mail agree with DuckDB on the raw tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from mailsift.operators import curation, model, profiles
from mailsift.plans import catalog
from mailsift.sources import corpus
from mailsift.sources.tables import SCHEMAS, table_path

CASES = {
    "coefficient_audit": (model.COEFFICIENT_AUDIT_SQL, catalog.coefficient_audit),
    "narration_outcomes": (profiles.NARRATION_OUTCOMES_SQL, catalog.narration_outcomes),
    "latest_review_decisions": (curation.LATEST_REVIEW_DECISIONS_SQL, catalog.latest_review_decisions),
    "merge_corpus": (curation.MERGE_CORPUS_SQL, catalog.merge_corpus),
    "duplicate_corpus_contents": (curation.DUPLICATE_CORPUS_CONTENTS_SQL, catalog.duplicate_corpus_contents),
    "scan_messages": (corpus.SCAN_MESSAGES_SQL, catalog.scan_messages),
}


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, mail_dir, name):
    sql, job = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(mail_dir, table)}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    want = [dict(zip(columns, row)) for row in result.fetchall()]
    got = job(spark, mail_dir).collect()
    assert list(got[0].asDict()) == columns if got else True
    assert _rows([r.asDict() for r in got], columns) == _rows(want, columns)


def test_review_decisions_with_a_hot_file_name(spark, tmp_path):
    # Made-up uploads: a third of all rows re-review one file name, with exact
    # repeats, null reviewers, stray case and blanks in decisions, and ties on time.
    from datetime import datetime, timedelta

    base = datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        name = "hot.eml" if i % 3 == 0 else f"name_{i % 40:02d}.eml"
        decision = [" Legit", "phishing", "UNSURE ", "legit"][i % 4]
        reviewer = None if i % 10 == 0 else f"r{i % 4}"
        when = base + timedelta(minutes=(i // 2) % 50)
        rows.append((name, when, reviewer, decision, b"content %d" % (i % 7)))
        if i % 9 == 0:
            rows.append(rows[-1])
    path = str(tmp_path / "review_uploads.parquet")
    spark.createDataFrame(rows, SCHEMAS["review_uploads"]).coalesce(1).write.parquet(path)
    uploads = spark.read.parquet(path).repartition(9)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW review_uploads AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cursor = con.execute(curation.LATEST_REVIEW_DECISIONS_SQL)
    columns = [d[0] for d in cursor.description]
    want = _rows([dict(zip(columns, r)) for r in cursor.fetchall()], columns)
    got = _rows([r.asDict() for r in curation.latest_review_decisions(uploads).collect()], columns)
    assert got == want
