"""Operators on documents against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailsift.llm import line_frequency, ring, signature_tree, source_mix, storage, suffix_dedup
from mailsift.llm.shingles import shingle_sets
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_linked_documents_equal_all_pairs(docs, texts, words, percent):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(sets)))
    for _ in root:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = min(root[i], root[j])
    found = by_id(signature_tree.linked(docs, words, percent))
    assert {k: (r["n_shingles"], r["component_id"]) for k, r in found.items()} == {
        3 * i: (len(s), 3 * root[i]) for i, s in enumerate(sets)
    }


def test_a_family_larger_than_a_tree_keeps_its_links(docs, monkeypatch):
    whole = by_id(signature_tree.linked(docs, 3, 90))
    monkeypatch.setattr(signature_tree, "TREE_SHINGLES", 300)
    assert by_id(signature_tree.linked(docs, 3, 90)) == whole


def test_only_what_a_large_family_leaves_out_meets_all_its_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(signature_tree, "TREE_SHINGLES", 100)

    def placed(n: int, apart: int) -> int:
        """Places of a family of ``n`` nodes with ten shingles, of which the first ``apart`` are linked with none."""
        rows = [(b"f", n // 10, i % (n // 10), b"%d" % i, 10, (i, i)) for i in range(n)]
        schema = "family binary, parts int, part int, node binary, n long, text_of struct<doc_id:long,content:long>"
        roots = spark.createDataFrame([(b"%d" % i, b"root") for i in range(apart, n)], "node binary, root binary")
        return signature_tree.visits(spark.createDataFrame(rows, schema), roots, f"{tmp_path}/{n}-{apart}").count()

    assert placed(200, 0) == 0
    assert (placed(200, 5), placed(400, 5)) == (200 + 5 * 20, 400 + 5 * 40)


@pytest.mark.parametrize("hot", [suffix_dedup.HOT, 5, 0])
def test_repeated_passages_equal_a_scan_of_all_strings(docs, texts, hot, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT", hot)
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p : p + 100])
        spans = sum(p - 1 not in gone for p in gone)
        expected[3 * i] = (len(data), len(gone), spans, bytes(b for p, b in enumerate(data) if p not in gone))
    found = by_id(suffix_dedup.without_repeats(docs))
    assert {k: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for k, r in found.items()} == expected


def test_cleaned_documents_keep_their_columns(docs):
    assert suffix_dedup.drop_repeats(docs).dtypes == docs.dtypes
    kept = by_id(suffix_dedup.drop_repeats(docs))
    assert 3 not in kept and 0 in kept  # a whole copy goes, its original stays


def test_line_measures(docs, texts):
    found = by_id(line_frequency.judge(docs))
    for i, t in enumerate(texts):
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        at = defaultdict(list)
        for k in range(len(words) - 7):
            at[tuple(words[k : k + 8])].append(k)
        covered = {p for v in at.values() if len(v) > 1 for k in v for p in range(k, k + 8)}
        r = found[3 * i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(80)]
    menu = " ".join(f"menu{k}" for k in range(30))
    rows = [(i, f"{menu}\n{t}", "site") for i, t in enumerate(own)] + [(100, menu.upper(), "site"), (101, menu, "other")]
    rows += [(200 + i, "copied " + own[0] + " page", "site") for i in range(90)]  # copies aren't boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = by_id(line_frequency.clean(docs))
    assert set(cleaned) == {r[0] for r in rows} - {100}
    assert cleaned[5]["text"] == own[5] and cleaned[101]["text"] == menu and cleaned[200]["text"] == rows[-1][1]


@pytest.mark.parametrize("lengths", [[9] * 12, [40, 30, 38]])
def test_near_copies_dont_make_their_content_boilerplate(spark, lengths):
    footer = "all rights reserved by the site"
    lines = [[f"l{k}w{j}" for j in range(n)] for k, n in enumerate(lengths)]
    rows = []
    for i in range(300):
        k = i % len(lines)
        changed = [[f"new{i}" if (n, j) == (k, i % len(x)) else w for j, w in enumerate(x)] for n, x in enumerate(lines)]
        rows.append((i, "\n".join(map(" ".join, changed))))
    rows += [(1000 + i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(600)]
    docs = spark.createDataFrame([(i, f"{t}\n{footer}", "site") for i, t in rows], "doc_id long, text string, source string")
    assert {i: r["text"] for i, r in by_id(line_frequency.clean(docs)).items()} == dict(rows)


def test_small_hosts_lose_boilerplate_but_no_near_copies(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(34)]
    copied = [[f"l{k}w{j}" for j in range(12)] for k in range(8)]
    copies = ["\n".join(" ".join(x) for x in [*copied[:i], [f"new{i}", *copied[i][1:]], *copied[i + 1 :]]) for i in range(6)]
    texts = own + copies
    rows = [(i, f"{t}\nall rights reserved" if i % 2 else t, "site") for i, t in enumerate(texts)]
    cleaned = by_id(line_frequency.clean(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {i: r["text"] for i, r in cleaned.items()} == dict(enumerate(texts))


@pytest.mark.parametrize("text", ["one", "two words", "three short words", "four of these words"])
def test_a_short_text_alone_has_one_shingle(text):
    alone, among = ([s.tolist() for s in shingle_sets(pa.array(x), 5)] for x in ([text], [text, "a b c d e f g"]))
    assert len(alone[0]) == 1 and alone[0] == among[0]


def test_copies_count_once_before_windows_and_lines_are_dealt_out(spark, monkeypatch):
    plans, stored = {}, line_frequency.stored

    def noted(df, folder, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, folder, name)

    monkeypatch.setattr(line_frequency, "stored", noted)
    pages = [f"{prose(i, 40)}\nHome | News | Contact\nHome | News | Contact" for i in range(3)]
    rows = [(i, text, host) for host in (None, "h") for i, text in enumerate([*pages, *[pages[0]] * 5])]
    rows += [(9, f"{prose(9, 40)}\nhome |  news | contact", "h"), (None, None, None), (None, "", "h")]
    found = line_frequency.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # Three distinct pages are too few, four are enough.
    assert {r["host"] for r in found if r["removed"]} == {"h"}
    assert sum(bool(r["removed"]) for r in found) == 9
    dealt = [x for plan in plans.values() for x in re.findall(r"hashpartitioning\(.*", plan)]
    assert dealt and not [x for x in dealt if "content#" in x and re.search("(window|line)#", x)]


def test_repeated_and_missing_ids_are_judged_row_by_row(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(64)) for i in range(20)]
    menu = " ".join(f"menu{k}" for k in range(36))
    ids = [None if i < 8 else i for i in range(20)] + [19, 19]
    rows = [(i, f"{menu}\n{t}", "site") for i, t in zip(ids, [*own, own[19], own[19]])] + [(None, menu, "site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_frequency.clean(docs)
    assert sorted(r["text"] for r in cleaned.collect()) == sorted([*own, own[19], own[19]])
    left = signature_tree.drop_near_copies(cleaned)
    assert left.dtypes == docs.dtypes and sorted(r["text"] for r in left.collect()) == sorted(own)


@pytest.mark.parametrize("ids", [(None, None, None), (5, 5, 5), (5, None, 5)])
def test_passages_are_cut_row_by_row_whatever_the_ids(spark, ids):
    shared, own = (" ".join(f"{name}{k}" for k in range(60)) for name in ("shared", "own"))
    rows = [(ids[0], f"{shared} first", "s"), (ids[1], f"{own} alone", "s"), (ids[2], f"last {shared}", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {r["text"] for r in suffix_dedup.drop_repeats(docs).collect()}
    assert rows[1][1] in left and len(left) == 3
    assert left & {rows[0][1], rows[2][1]} and sum(len(t) for t in left) < 600 + len(own)
    assert suffix_dedup.drop_repeats(docs.unionAll(docs)).count() == 3


def test_one_row_of_near_copies_stays_with_the_smallest_id(spark):
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(None, text), (None, text), (7, f"{text} more"), (4, f"{text} end"), (4, f"{text} end"), (9, text)]
    found = signature_tree.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(4, f"{text} end")]


def test_shards_are_even_and_a_new_one_moves_few_rows(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, 7, id) doc_id", "id % 10 size", "1 slot")
    found = ring.assign(rows, "doc_id", ["size"], 16).collect()
    counts = Counter(r["shard"] for r in found)
    assert len(found) == 3000 and set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    before = {r["doc_id"]: r["shard"] for r in ring.assign(ids, "doc_id", [], 16).collect()}
    after = {r["doc_id"]: r["shard"] for r in ring.assign(ids, "doc_id", [], 17).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)  # plain modulo would move 94 %


def test_mixture_meets_its_targets(docs, texts):
    found = source_mix.taken(docs).collect()
    assert len(found) == len(texts)
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    names = sorted(set(sources.values()), key=lambda s: (s is None, s or ""))
    sizes = Counter()
    for i, t in enumerate(texts):
        sizes[sources[3 * i]] += len(WORD.findall(t or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, rest, free = {}, 1.5 * sum(sizes.values()), set(names)
    while over := {s for s in free if rest * weight[s] / sum(weight[x] for x in free) > 2 * sizes[s]}:
        target |= {s: 2.0 * sizes[s] for s in over}
        rest, free = rest - sum(2 * sizes[s] for s in over), free - over
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    taken = Counter()
    for r in found:
        s = sources[r["doc_id"]]
        taken[s] += r["taken"]
        assert r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[s] and r["target"] == pytest.approx(target[s])
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert all((r["first_time"] is None) == (r["taken"] == 0) for r in found)


def test_sources_alternate_in_the_mixture(spark):
    """Each stretch of the mixture has its share of every source, and rows without an id of their own stay apart."""
    rows = [(i if i % 3 else None, f"{i} " + "word " * 511, "abc"[i % 10 // 4], "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, time string").repartition(5)
    mixed = source_mix.mix(docs, weights=(1, 1, 1), share=1)
    assert mixed.dtypes == docs.dtypes
    found = mixed.collect()
    assert Counter(r["text"] for r in found) == Counter(t for _, t, _, _ in rows)
    whole = Counter(r["source"] for r in found)
    for k in range(0, 600, 100):
        part = Counter(r["source"] for r in found[k : k + 100])
        assert all(abs(part[s] - n / 6) <= 8 for s, n in whole.items())


def test_mixing_documents_with_unique_ids_stores_no_texts(spark, docs, monkeypatch):
    columns = set()

    def stored(df, folder, name):
        columns.update(df.columns)
        return storage.stored(df, folder, name)

    monkeypatch.setattr(source_mix, "stored", stored)
    mixed = source_mix.mix(docs)
    assert columns and "text" not in columns
    counts = Counter(r["doc_id"] for r in mixed.collect())
    assert counts.keys() == {r["doc_id"] for r in docs.collect()}
    # Rows with repeated or missing ids are mixed one by one.
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 30, F.lit(7)))
    assert {r["text"] for r in source_mix.mix(odd).collect()} == {r["text"] for r in docs.collect()}


def test_short_runs_of_many_groups_share_batches():
    passages = [prose(i, 40) for i in range(300)]
    found = pa.table({"id": [1], "text": ["\n".join(passages)]})
    anchors = [suffix_dedup.stretches(np.frombuffer(t.encode(), np.uint8), np.array([len(t.encode())]))[2] for t in found["text"].to_pylist()]
    found = found.append_column("anchors", pa.array(anchors, pa.list_(pa.int64()))).append_column("hot", pa.array([[]], pa.list_(pa.int64())))
    batches = list(suffix_dedup._sorted_runs(1000)(iter(found.to_batches())))
    rows = [r for b in batches for r in b.to_pylist()]
    assert len(rows) > 500 and len(batches) == 1
    assert sum(len(r["ids"]) for r in rows) == len(anchors[0])


def test_schedule_serves_all_sources_evenly(spark, tmp_path):
    slots = source_mix.schedule(spark.range(1), [600, 300, 100], str(tmp_path)).orderBy("time").collect()
    assert sorted((r["k"], r["block"]) for r in slots) == [(k, b) for k, n in enumerate((600, 300, 100)) for b in range(n)]
    first = Counter(r["k"] for r in slots[:100])
    assert all(abs(first[k] - n) <= 4 for k, n in enumerate((60, 30, 10)))


def test_empty_tables(no_docs):
    assert signature_tree.linked(no_docs).count() == 0
    assert suffix_dedup.drop_repeats(no_docs).count() == 0
    assert line_frequency.clean(no_docs).count() == 0
    assert source_mix.mix(no_docs).count() == 0
    assert ring.assign(no_docs.select("doc_id"), "doc_id", [], 4).count() == 0
