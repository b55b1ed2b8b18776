"""Plan shape of the scale-sensitive jobs.

These tests read ``explain("formatted")`` and check the properties that keep
the jobs cheap on large inputs: shuffles the planner inserts for grouping,
de-duplication and windows never carry message bytes in jobs that do not
return them; scans read only the columns a job needs; and the per-archive
top-k is limited within each task before every shuffle.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from mailsift.plans import catalog


def formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def plan_nodes(plan: str) -> list[tuple[str, str]]:
    """``(operator, details)`` for each numbered node of a formatted plan."""
    found = []
    for block in re.split(r"\n\s*\n", plan):
        m = re.match(r"\s*\(\d+\) (.+)", block)
        if m:
            found.append((m.group(1).strip(), block))
    return found


def planned_shuffles(plan: str) -> list[str]:
    """Details of the exchanges the planner adds for grouping, joins and windows."""
    return [body for name, body in plan_nodes(plan) if name.startswith("Exchange") and "ENSURE_REQUIREMENTS" in body]


def shuffled_inputs(body: str) -> str:
    m = re.search(r"Input \[\d+\]: \[(.*)\]", body)
    return m.group(1) if m else ""


@pytest.mark.parametrize(
    "job",
    ["mailbox_labels", "triage_counts", "mailbox_label_frequency", "archive_threat_profile", "sender_domain_profile",
     "duplicate_corpus_contents", "inspect_messages"],
)
def test_no_message_bytes_in_planned_shuffles(spark, sf001, job):
    plan = formatted_plan(getattr(catalog, job)(spark, sf001))
    shuffles = planned_shuffles(plan)
    assert shuffles, "expected at least one grouping shuffle"
    for body in shuffles:
        assert "content#" not in shuffled_inputs(body), body


def test_review_sample_shuffles_only_keys_before_the_draw(spark, sf001):
    plan = formatted_plan(catalog.sample_messages(spark, sf001))
    nodes = plan_nodes(plan)
    names = [name for name, _ in nodes]
    assert any(name.startswith("TakeOrderedAndProject") for name in names)
    assert any(name.startswith("BroadcastHashJoin") for name in names)
    key_shuffles = [b for b in planned_shuffles(plan) if "content#" not in shuffled_inputs(b)]
    assert key_shuffles, "the distinct keys are shuffled without the message bytes"


def test_feature_scan_reads_only_needed_columns(spark, sf001):
    plan = formatted_plan(catalog.MailTables(spark, sf001).features())
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas == ["struct<msg_id:string,label:int,content:binary>"]


def test_archive_head_limits_within_tasks_before_each_shuffle(spark, sf001):
    plan = formatted_plan(catalog.archive_head(spark, sf001))
    limits = [body for name, body in plan_nodes(plan) if name.startswith("WindowGroupLimit")]
    partial = [b for b in limits if re.search(r"dense_rank\(ordinal#\d+L?\), 200, Partial", b)]
    final = [b for b in limits if re.search(r"dense_rank\(ordinal#\d+L?\), 200, Final", b)]
    # Two levels among the messages that are good for sure, and two among those whose headers were checked.
    assert len(partial) == 4 and len(final) == 4
    shuffles = planned_shuffles(plan)
    assert all("hashpartitioning(archive#" in body or "content#" not in body for body in shuffles)
    names = [name for name, _ in plan_nodes(plan)]
    assert "BroadcastHashJoin" in " ".join(names[: next(i for i, n in enumerate(names) if n.startswith("MapInArrow"))])


def test_named_archives_are_chosen_by_their_keys_alone(spark, sf001):
    from mailsift.sources import mbox
    from mailsift.sources.tables import read_table

    plan = formatted_plan(mbox.named_rows(read_table(spark, sf001, "mbox_messages")))
    assert "MapInArrow" not in plan and "BroadcastHashJoin" in plan
    assert all("content#" not in body for body in planned_shuffles(plan))


def test_checked_upsert_filters_stored_rows_without_shuffling_them(spark, sf001):
    from mailsift.operators import curation
    from mailsift.sources import corpus as corpus_io
    from mailsift.sources.tables import read_table

    corpus = read_table(spark, sf001, "corpus_files")
    approved = curation.approved_uploads(read_table(spark, sf001, "review_uploads"))
    assert corpus_io.keys_fit_broadcast(approved)
    plan = formatted_plan(curation.merge_approved(corpus, approved, broadcast_keys=True))
    names = [name for name, _ in plan_nodes(plan)]
    assert any(name.startswith("BroadcastHashJoin") for name in names)
    assert not any(name.startswith("SortMergeJoin") for name in names)
    scans = [body for name, body in plan_nodes(plan) if name.startswith("Scan parquet") and "corpus_files" in body]
    assert scans
    # The only shuffle groups the uploads by file name; the corpus is never shuffled on msg_id.
    for body in planned_shuffles(plan):
        assert "hashpartitioning(filename#" in body, body


@pytest.mark.parametrize("job", ["parse_messages", "mailbox_labels", "archive_head", "sample_messages", "review_listing"])
def test_building_a_plan_runs_no_job(spark, sf001, job):
    # Sizing the decode input must not execute shuffles just to count partitions.
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    getattr(catalog, job)(spark, sf001)
    assert set(tracker.getJobIdsForGroup()) == before


@pytest.mark.parametrize("job", ["nearest_brand_domain", "review_false_negatives"])
def test_phishing_only_jobs_push_the_class_filter_into_the_scan(spark, sf001, job):
    plan = formatted_plan(getattr(catalog, job)(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(label,1\)", plan), plan
