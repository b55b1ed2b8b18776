"""Domains joined by edit distance against measuring every pair. All domains are made up for the tests."""

from __future__ import annotations

import random

from mailsift.operators import near_domains, signals
from mailsift.plans import catalog
from mailsift.sources.mbox import scan_mbox


def _edited(text: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        i = rng.randrange(len(text) + 1)
        text = rng.choice([text[:i] + rng.choice("abé") + text[i:], text[:i] + text[i + 1 :], text[:i] + "b" + text[i + 1 :]])
    return text


def test_pairs_match_measuring_all(spark):
    rng = random.Random(7)
    listed = {"".join(rng.choices("abc.", k=rng.choice([1, 3, 5, 8]))) for _ in range(80)}
    listed |= {"".join(rng.choices("abcdefgh", k=n)) for n in (60, 62, 63, 64, 65, 66, 67, 70, 130, 900)}
    names = {_edited(x, rng.randint(0, 3), rng) for x in sorted(listed) for _ in range(4)} | {""}
    frames = spark.createDataFrame([(x,) for x in sorted(names)], "name string"), spark.createDataFrame([(x,) for x in sorted(listed)], "near string")
    found = near_domains.near_pairs(*frames).collect()
    measured = frames[0].crossJoin(frames[1]).selectExpr("name", "near", "levenshtein(name, near) distance").where("distance <= 2").collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, measured)) and len(measured) > 300


def test_long_brand_lists_decide_as_short_ones(spark, mail_dir):
    t = catalog.MailTables(spark, mail_dir)
    decoded = t.decoded(bodies=False)
    want = sorted(map(tuple, signals.homograph_domains(decoded, t.rules).collect()))
    assert sorted(map(tuple, near_domains.homograph_domains(decoded, t.table("brand_domains")).collect())) == want


def test_a_hundred_thousand_brands(spark):
    rng = random.Random(8)
    brands = [(i, "b", "".join(rng.choices("abcdefghiklmnoprst", k=rng.randint(4, 12))) + rng.choice([".test", ".example"])) for i in range(100_000)]
    some = [rng.choice(brands)[2] for _ in range(60)]
    domains = [_edited(d, i % 4, rng) for i, d in enumerate(some)] + ["mail." + some[0], "", "x" * 3000]
    table = spark.createDataFrame(brands, "ord int, brand string, domain string")
    names = spark.createDataFrame([(d,) for d in domains], "name string")
    found = {r["name"]: r["near_domain"] for r in near_domains.deciding_brands(names, table).collect()}
    close = names.crossJoin(table).where("name != '' and levenshtein(name, domain, 2) >= 0").collect()
    owners = {d: i for i, _, d in reversed(brands)}
    for name in domains:
        near = min(((r["ord"], 1, r["domain"]) for r in close if r["name"] == name), default=None)
        own = min(((owners[d], 0, None) for k in range(len(name.split("."))) if (d := ".".join(name.split(".")[k:])) in owners), default=None)
        assert found.get(name) == (min(x for x in (near, own) if x)[2] if near or own else None)
