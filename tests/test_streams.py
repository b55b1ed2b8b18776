"""Streaming jobs survive restarts: arrival files fed in two runs give the batch result once, in any order."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mailsift.operators import curation
from mailsift.plans import catalog, jobs
from mailsift.sources import mbox as mbox_io
from mailsift.sources.tables import read_table, table_path


def _write_arrivals(source, folder, parts):
    """Split archive rows into ``parts`` files in arrival order; every file after the first repeats a row."""
    table = pq.read_table(source).sort_by(
        [("ingested_at", "ascending"), ("archive", "ascending"), ("ordinal", "ascending")]
    )
    size = -(-table.num_rows // parts)
    os.makedirs(folder)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        if i > 0:
            chunk = pa.concat_tables([chunk, table.slice(i * size - 1, 1)])
        path = os.path.join(folder, f"arrivals-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def arrival_dirs(sf001):
    root = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    staged = _write_arrivals(table_path(sf001, "mbox_messages"), os.path.join(root, "staged"), 4)
    return root, staged


def _run_in_two_steps(root, staged, name, run):
    """Run on the first half of the files, then on the same checkpoint after the rest arrive, then once more."""
    inbox = os.path.join(root, name, "inbox")
    out = os.path.join(root, name, "out")
    os.makedirs(inbox)
    for path in staged[2:]:  # the older half arrives last
        shutil.copy(path, inbox)
    run(inbox, out)
    for path in staged[:2]:
        shutil.copy(path, inbox)
    run(inbox, out)
    shutil.copy(staged[0], os.path.join(inbox, "delivered-again.parquet"))
    return run(inbox, out)


def test_import_resumes_without_loss_or_duplicates(spark, sf001, arrival_dirs):
    root, staged = arrival_dirs

    def run(inbox, out):
        return jobs.import_mailbox_archive(spark, inbox, out, max_files_per_trigger=1)

    result = _run_in_two_steps(root, staged, "import", run)
    got = [(r["archive"], r["ordinal"], r["filename"], bytes(r["content"])) for r in result["messages"].collect()]
    scanned = mbox_io.scan_mbox(read_table(spark, sf001, "mbox_messages"))
    want = [
        (r["archive"], r["ordinal"], r["filename"], bytes(r["content"]))
        for r in scanned.where(~F.col("failed")).collect()
    ]
    assert sorted(got) == sorted(want)
    failed = {r["archive"]: r["failed_count"] for r in result["failed"].collect()}
    want_failed = {}
    for r in scanned.where("failed").collect():
        want_failed[r["archive"]] = want_failed.get(r["archive"], 0) + 1
    assert failed == want_failed


def test_scores_once_per_message(spark, sf001, arrival_dirs):
    root, staged = arrival_dirs
    t = catalog.MailTables(spark, sf001)

    def run(inbox, out):
        return jobs.stream_score_arrivals(spark, inbox, t.rules, t.model(), out, max_files_per_trigger=1)

    result = _run_in_two_steps(root, staged, "score", run)
    rows = result["scored"].collect()
    keys = [(r["archive"], r["ordinal"]) for r in rows]
    assert len(keys) == len(set(keys))
    distinct = read_table(spark, sf001, "mbox_messages").dropDuplicates(["archive", "ordinal"]).count()
    assert len(keys) + result["failed"].count() == distinct
    profile = {r["archive"]: r for r in catalog.archive_threat_profile(spark, sf001).collect()}
    flagged = {}
    for r in rows:
        flagged[r["archive"]] = flagged.get(r["archive"], 0) + r["predicted"]
    assert {a: p["flagged"] for a, p in profile.items()} == {a: flagged.get(a, 0) for a in profile}


def test_running_triage_counts(spark, sf001, arrival_dirs):
    root, staged = arrival_dirs

    def run(inbox, out):
        return jobs.stream_triage_counts(spark, inbox, out, max_files_per_trigger=1)

    result = {r["archive"]: r.asDict() for r in _run_in_two_steps(root, staged, "triage", run).collect()}
    triaged = curation.triage_messages(curation.mailbox_labels(read_table(spark, sf001, "mbox_messages")))
    want = {
        r["archive"]: r.asDict()
        for r in triaged.groupBy("archive").agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("route") == "skip").alias("spam_trash"),
            F.count_if((F.col("route") == "review") & (F.col("detail") != "(no labels)")).alias("likely_legit"),
            F.count_if((F.col("route") == "review") & (F.col("detail") == "(no labels)")).alias("unlabelled"),
        ).collect()
    }
    assert result == want


def test_a_folder_table_and_a_file_table_give_the_same(spark, sf001, arrival_dirs):
    root, staged = arrival_dirs
    paths = {"file": table_path(sf001, "mbox_messages"), "folder": os.path.dirname(staged[0])}
    found = {
        kind: sorted(map(tuple, jobs.stream_triage_counts(spark, path, os.path.join(root, "as", kind)).collect()))
        for kind, path in paths.items()
    }
    assert found["file"] == found["folder"] and found["file"]


def test_a_late_batch_reads_no_stored_rows(spark, arrival_dirs):
    """Stored batches can be moved away: only the checkpoint tells which messages are known."""
    root, staged = arrival_dirs
    inbox, out = os.path.join(root, "late", "inbox"), os.path.join(root, "late", "out")
    os.makedirs(inbox)
    shutil.copy(staged[0], inbox)
    jobs.stream_triage_counts(spark, inbox, out)
    os.rename(os.path.join(out, "labels"), os.path.join(out, "archived"))
    shutil.copy(staged[0], os.path.join(inbox, "again.parquet"))
    shutil.copy(staged[1], inbox)
    fresh = jobs.stream_triage_counts(spark, inbox, out).agg(F.sum("total")).first()[0]
    first, both = (len({tuple(k.values()) for p in paths for k in pq.read_table(p, columns=["archive", "ordinal"]).to_pylist()})
                   for paths in (staged[:1], staged[:2]))
    assert fresh == both - first > 0
