"""Archive jobs: de-duplication, names, heads, labels, triage, sampling and corpus writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsift.functions import mime
from mailsift.operators import curation
from mailsift.plans import catalog
from mailsift.sources import mbox as mbox_io
from mailsift.sources.corpus import upsert_by_id
from mailsift.sources.tables import read_table


@pytest.fixture(scope="module")
def archive_rows(spark, mail_dir):
    rows = read_table(spark, mail_dir, "mbox_messages").collect()
    distinct = {}
    for r in rows:
        distinct[(r["archive"], r["ordinal"])] = bytes(r["content"])
    return distinct


def test_scan_mbox_matches_by_hand(spark, mail_dir, archive_rows):
    got = {(r["archive"], r["ordinal"]): r for r in catalog.scan_mbox(spark, mail_dir).collect()}
    assert set(got) == set(archive_rows)
    for key, content in archive_rows.items():
        row = got[key]
        stripped = mime.strip_envelope(content)
        assert bytes(row["content"]) == stripped
        assert row["filename"] == f"eml_{key[1]:04d}.eml"
        assert row["failed"] == (mime.parse_message(stripped)["error"] is not None)


def test_scan_mbox_stores_failed_counts(spark, mail_dir, archive_rows):
    import os

    from mailsift.session import output_dir

    catalog.scan_mbox(spark, mail_dir).count()
    stored = spark.read.parquet(os.path.join(output_dir(spark, "scan_mbox", mail_dir), "failed_per_archive"))
    got = {r["archive"]: (r["messages"], r["failed_count"]) for r in stored.collect()}
    want = {}
    for (archive, _), content in archive_rows.items():
        failed = mime.parse_message(mime.strip_envelope(content))["error"] is not None
        total, bad = want.get(archive, (0, 0))
        want[archive] = (total + 1, bad + int(failed))
    assert got == want


def test_archive_head_gapless(spark, mail_dir, archive_rows):
    got = catalog.archive_head(spark, mail_dir).collect()
    failed = {k for k, c in archive_rows.items() if mime.parse_message(mime.strip_envelope(c))["error"]}
    expected = {}
    for key in sorted(archive_rows):
        if key not in failed:
            expected.setdefault(key[0], []).append(key[1])
    per_archive = {}
    for r in got:
        per_archive.setdefault(r["archive"], []).append((r["rank"], r["ordinal"], r["filename"]))
    assert set(per_archive) == set(expected)
    for archive, items in per_archive.items():
        items.sort()
        assert [o for _, o, _ in items] == expected[archive][:200]
        assert [rk for rk, _, _ in items] == list(range(len(items)))
        assert all(name == f"phish_{rk:04d}.eml" for rk, _, name in items)


def test_archive_head_limit(spark, sf001):
    mbox = read_table(spark, sf001, "mbox_messages")
    head = mbox_io.archive_head(mbox, 3).groupBy("archive").count().collect()
    assert head and all(r["count"] <= 3 for r in head)


def test_archive_head_independent_of_partitioning(spark, mail_dir):
    mbox = read_table(spark, mail_dir, "mbox_messages")

    def head(df, limit):
        return sorted((r["archive"], r["rank"], r["ordinal"]) for r in mbox_io.archive_head(df, limit).collect())

    for limit in (1, 3, 50):
        base = head(mbox, limit)
        assert base
        for parts in (1, 5, 16):
            assert head(mbox.repartition(parts), limit) == base


def test_labels_and_triage(spark, mail_dir, archive_rows):
    labels = {(r["archive"], r["ordinal"]): r for r in catalog.mailbox_labels(spark, mail_dir).collect()}
    assert set(labels) == set(archive_rows)
    for key, content in archive_rows.items():
        want = mime.mailbox_view(mime.strip_envelope(content))["labels"]
        assert (list(labels[key]["labels"]) if labels[key]["labels"] is not None else None) == want
    triaged = {(r["archive"], r["ordinal"]): r for r in catalog.triage_messages(spark, mail_dir).collect()}
    counts = catalog.triage_counts(spark, mail_dir).collect()[0]
    skip = sum(1 for r in triaged.values() if r["route"] == "skip")
    assert counts["total"] == len(archive_rows)
    assert counts["spam_trash"] == skip
    assert counts["spam_trash"] + counts["likely_legit"] + counts["unlabelled"] == counts["total"]
    for key, r in triaged.items():
        items = labels[key]["labels"]
        assert r["route"] == ("skip" if ("Spam" in items or "Trash" in items) else "review")
        assert r["detail"] == (", ".join(items) if items else "(no labels)")
    freq = {r["label"]: r["messages"] for r in catalog.mailbox_label_frequency(spark, mail_dir).collect()}
    want = {}
    for r in labels.values():
        for item in set(r["labels"]):
            want[item] = want.get(item, 0) + 1
    assert freq == want


def test_triage_lists_written_in_order(spark, mail_dir, tmp_path):
    triaged = curation.triage_messages(catalog.mailbox_labels(spark, mail_dir))
    expected = {}
    for r in triaged.collect():
        if r["route"] is not None:
            expected.setdefault(r["route"], []).append((r["archive"], r["filename"], r["detail"]))
    out = tmp_path / "lists"
    curation.write_triage_lists(triaged, str(out))
    written = {}
    for folder in sorted(out.glob("route=*")):
        lines = []
        for part in sorted(folder.glob("part-*")):
            lines.extend(part.read_text(encoding="utf-8").splitlines())
        written[folder.name.split("=", 1)[1]] = lines
    assert set(written) == set(expected)
    for route, rows in expected.items():
        got = [tuple(line.split("\t", 2)) for line in written[route]]
        assert got == sorted(rows)


def test_sample_exact_and_partition_independent(spark, sf001, archive_rows):
    mbox = read_table(spark, sf001, "mbox_messages")
    first = curation.sample_messages(mbox, 37, 42).collect()
    again = curation.sample_messages(mbox.repartition(5), 37, 42).collect()
    assert len(first) == 37 == len({(r["archive"], r["ordinal"]) for r in first})
    assert {(r["archive"], r["ordinal"]) for r in first} == {(r["archive"], r["ordinal"]) for r in again}
    other = curation.sample_messages(mbox, 37, 7).collect()
    assert {(r["archive"], r["ordinal"]) for r in other} != {(r["archive"], r["ordinal"]) for r in first}
    everything = curation.sample_messages(mbox, 10**6, 42).count()
    assert everything == mbox.dropDuplicates(["archive", "ordinal"]).count()


def test_review_sample_listing(spark, sf001):
    listed = catalog.sample_mailbox_for_review(spark, sf001).collect()
    distinct = read_table(spark, sf001, "mbox_messages").dropDuplicates(["archive", "ordinal"]).count()
    assert len(listed) == min(200, distinct)
    assert [(r["archive"], r["filename"]) for r in listed] == sorted((r["archive"], r["filename"]) for r in listed)
    assert all(r["sender"] is not None and r["subject"] is not None for r in listed)


def test_merge_is_idempotent_and_counts(spark, mail_dir):
    corpus = read_table(spark, mail_dir, "corpus_files")
    uploads = read_table(spark, mail_dir, "review_uploads")
    once = curation.merge_corpus(corpus, uploads)
    twice = curation.merge_corpus(once.select("msg_id", "label", "content"), uploads)
    a = {(r["msg_id"], r["label"], bytes(r["content"])) for r in once.collect()}
    b = {(r["msg_id"], r["label"], bytes(r["content"])) for r in twice.collect()}
    assert a == b
    assert once.count() == once.select("msg_id").distinct().count()


def test_write_and_import_replace_by_name(spark, sf001):
    corpus = read_table(spark, sf001, "corpus_files")
    stored = catalog.write_messages(spark, sf001)
    rows = stored.collect()
    assert len(rows) == len({r["msg_id"] for r in rows})
    scanned = mbox_io.scan_mbox(read_table(spark, sf001, "mbox_messages"))
    latest = scanned.groupBy("filename").agg(F.max("archive").alias("archive"))
    expected = {
        "legit/" + r["filename"]: bytes(r["content"])
        for r in scanned.join(latest, ["filename", "archive"]).collect()
    }
    got = {r["msg_id"]: bytes(r["content"]) for r in rows}
    for msg_id, content in expected.items():
        assert got[msg_id] == content
    untouched = {r["msg_id"] for r in corpus.collect()} - set(expected)
    assert untouched <= set(got)
    again = catalog.write_messages(spark, sf001).collect()
    assert {(r["msg_id"], bytes(r["content"])) for r in again} == {(r["msg_id"], bytes(r["content"])) for r in rows}
    imported = catalog.import_phishing_archive(spark, sf001).collect()
    assert len(imported) == len({r["msg_id"] for r in imported})


def test_upsert_new_side_wins(spark):
    stored = spark.createDataFrame([("a", 0, b"old"), ("b", 1, b"keep")], "msg_id string, label int, content binary")
    new = spark.createDataFrame([("a", 0, b"new"), ("c", 0, b"add")], "msg_id string, label int, content binary")
    got = {r["msg_id"]: bytes(r["content"]) for r in upsert_by_id(stored, new).collect()}
    assert got == {"a": b"new", "b": b"keep", "c": b"add"}


def test_latest_review_listing(spark, mail_dir):
    listed = catalog.review_listing(spark, mail_dir).collect()
    names = [r["filename"] for r in listed]
    assert names == sorted(set(names))
    for r in listed:
        assert (r["error"] is None) == (r["sender"] is not None)


def test_duplicate_groups_same_whatever_counts_as_hot(spark, mail_dir):
    corpus = read_table(spark, mail_dir, "corpus_files")

    def rows(threshold):
        return sorted(map(tuple, curation.duplicate_corpus_contents(corpus, threshold).collect()))

    base = rows(curation.HOT_GROUP_FILES)
    assert base
    for threshold in (1, 2, 3):
        assert rows(threshold) == base


def test_archive_head_exact_on_a_hot_archive(spark):
    # Made-up archive rows: one archive holds most of them, spread over many
    # partitions, with re-delivered copies and undecodable messages mixed in.
    from mailsift.sources.tables import SCHEMAS

    rows = []
    for ordinal in range(1, 3001):
        bad = ordinal % 7 == 0
        content = b"From: =?x-unknown?q?a?= <a@x.test>\n\nbody\n" if bad else b"Subject: s%d\n\nbody\n" % ordinal
        rows.append(("hot.mbox", ordinal, None, content))
        if ordinal % 5 == 0:
            rows.append(("hot.mbox", ordinal, None, content))
    for archive in ("a.mbox", "b.mbox"):
        for ordinal in range(1, 6):
            rows.append((archive, ordinal, None, b"Subject: x\n\nbody\n"))
    archive_rows = spark.createDataFrame(rows, SCHEMAS["mbox_messages"]).repartition(24)
    for limit in (1, 7, 200):
        got = sorted((r["archive"], r["rank"], r["ordinal"]) for r in mbox_io.archive_head(archive_rows, limit).collect())
        want = []
        for archive, last in (("a.mbox", 5), ("b.mbox", 5), ("hot.mbox", 3000)):
            good = [o for o in range(1, last + 1) if not (archive == "hot.mbox" and o % 7 == 0)]
            want.extend((archive, rank, o) for rank, o in enumerate(good[:limit]))
        assert got == sorted(want)


def test_duplicate_groups_exact_with_a_third_of_files_identical(spark):
    # Made-up corpus: a third of the files are the same empty message, a few
    # small groups repeat, one group mixes classes, the rest are unique.
    rows = []
    for i in range(900):
        if i % 3 == 0:
            content, label = b"", i % 2
        elif i % 10 == 1:
            content, label = b"Subject: pair %d\n\nbody\n" % (i // 50), 1
        else:
            content, label = b"Subject: unique %d\n\nbody\n" % i, 0
        rows.append((f"{'phishing' if label else 'legit'}/{i:04d}.eml", label, content))
    corpus = spark.createDataFrame(rows, "msg_id string, label int, content binary").repartition(12)
    groups = {}
    for msg_id, label, content in rows:
        groups.setdefault(content, []).append((msg_id, label))
    want = sorted(
        (m, min(x for x, _ in members), len(members), len({lb for _, lb in members}) > 1)
        for members in groups.values() if len(members) > 1 for m, _ in members
    )
    for threshold in (10, curation.HOT_GROUP_FILES):
        got = sorted(map(tuple, curation.duplicate_corpus_contents(corpus, threshold).collect()))
        assert got == want


def test_upsert_paths_agree(spark, mail_dir):
    corpus = read_table(spark, mail_dir, "corpus_files")
    approved = curation.approved_uploads(read_table(spark, mail_dir, "review_uploads"))

    def rows(broadcast_keys):
        merged = curation.merge_approved(corpus, approved, broadcast_keys=broadcast_keys)
        return sorted((r["msg_id"], r["label"], bytes(r["content"]), r["source"]) for r in merged.collect())

    assert rows(True) == rows(False)
