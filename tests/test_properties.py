"""Properties and round trips of the decoding, archive and export jobs.

- Arbitrary bytes never fail a task: every decoding helper returns a row.
- Known fields rendered as MIME (and wrapped as archive rows) come back from
  the decoder and the archive scan.
- Decodable plus quarantined messages are exactly the corpus.
- The feature CSV export reads back as the feature table.
"""

from __future__ import annotations

import random
from email.message import EmailMessage

from hypothesis import given, settings
from hypothesis import strategies as st

from mailsift.functions import mime
from mailsift.operators import curation, parsing
from mailsift.plans import catalog
from mailsift.sources import mbox as mbox_io
from mailsift.sources.tables import SCHEMAS, read_table

# Byte prefixes that steer random input into header, encoded-word and MIME code paths.
PREFIXES = [b"", b"From ", b"Subject: =?", b"From: =?utf-8?q?", b"Content-Type: multipart/mixed; boundary=x\n\n--x\n",
            b"X-Gmail-Labels: ", b"Authentication-Results: spf=", b"Content-Transfer-Encoding: base64\n\n"]


@settings(max_examples=300, deadline=None)
@given(st.sampled_from(PREFIXES), st.binary(max_size=400))
def test_arbitrary_bytes_give_a_row(prefix, tail):
    content = prefix + tail
    parsed = mime.parse_message(content)
    assert set(parsed) >= {"error"}
    assert (parsed["error"] is None) == ("subject" in parsed)
    assert "error" in mime.mailbox_view(content)
    mime.header_failure(content)
    assert mime.strip_envelope(content) is not None


def test_arbitrary_bytes_never_fail_the_decode_stage(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        prefix = PREFIXES[i % len(PREFIXES)]
        rows.append((f"junk/{i:04d}.eml", i % 2, prefix + bytes(rng.randrange(256) for _ in range(rng.randrange(300)))))
    raw = spark.createDataFrame(rows, "msg_id string, label int, content binary")
    decoded = parsing.decode_messages(raw).collect()
    assert len(decoded) == len(rows)
    labels = curation_labels(spark, rows)
    assert len(labels) == len(rows)


def curation_labels(spark, rows):
    archive = spark.createDataFrame(
        [("junk.mbox", i + 1, None, content) for i, (_, _, content) in enumerate(rows)], SCHEMAS["mbox_messages"]
    )
    return curation.mailbox_labels(archive).collect()


# Invented senders, subjects and bodies for the round trip; all domains are reserved test names.
KNOWN = [
    {
        "subject": "Quarterly report",
        "name": "Ada Example",
        "address": "ada@mail.example",
        "reply": "help@desk.test",
        "body": "Please see https://files.example/report and reply.\n",
        "html": '<p>Open <a href="https://login.test/x">login.example</a> now</p>',
        "labels": "Inbox,Important",
    },
    {
        "subject": "Überprüfung Ihres Kontos",
        "name": "Zoë Müller",
        "address": "zoe@bank.test",
        "reply": None,
        "body": "Grüße aus dem Büro.\n",
        "html": None,
        "labels": None,
    },
]


def render(fields: dict) -> bytes:
    msg = EmailMessage()
    msg["Subject"] = fields["subject"]
    msg["From"] = f"{fields['name']} <{fields['address']}>"
    if fields["reply"]:
        msg["Reply-To"] = fields["reply"]
    if fields["labels"]:
        msg["X-Gmail-Labels"] = fields["labels"]
    msg.set_content(fields["body"])
    if fields["html"]:
        msg.add_alternative(fields["html"], subtype="html")
    return msg.as_bytes()


def test_mime_round_trip(spark):
    rows = [(f"legit/{i}.eml", 0, render(f)) for i, f in enumerate(KNOWN)]
    raw = spark.createDataFrame(rows, "msg_id string, label int, content binary")
    got = {r["msg_id"]: r for r in parsing.with_identities(parsing.decode_messages(raw)).collect()}
    for i, fields in enumerate(KNOWN):
        r = got[f"legit/{i}.eml"]
        assert r["error"] is None
        assert r["subject"] == fields["subject"]
        assert r["display_name"] == fields["name"]
        assert r["actual_address"] == fields["address"]
        assert r["actual_domain"] == fields["address"].split("@")[1]
        assert r["reply_address"] == (fields["reply"] or "")
        assert r["body"].strip() == fields["body"].strip()
        if fields["html"]:
            assert [(a["href"], a["text"]) for a in r["anchors"]] == [("https://login.test/x", "login.example")]
        else:
            assert r["html_body"] is None


def test_archive_round_trip(spark):
    messages = [render(f) for f in KNOWN] + [b"Subject: quoted\n\n>From the archive, a quoted line\n"]
    envelope = b"From sender@mail.example Mon Jan  1 00:00:00 2024\n"
    rows = []
    for i, body in enumerate(messages, 1):
        rows.append(("round.mbox", i, None, envelope + body))
    rows.append(rows[0])  # a re-delivered copy
    archive = spark.createDataFrame(rows, SCHEMAS["mbox_messages"])
    got = {r["ordinal"]: r for r in mbox_io.scan_mbox(archive).collect()}
    assert sorted(got) == list(range(1, len(messages) + 1))
    for i, body in enumerate(messages, 1):
        assert bytes(got[i]["content"]) == body
        assert got[i]["filename"] == f"eml_{i:04d}.eml"
        assert got[i]["failed"] is False
    labels = {r["ordinal"]: list(r["labels"]) for r in curation.mailbox_labels(archive).collect()}
    assert labels == {1: ["Inbox", "Important"], 2: [], 3: []}


def test_good_and_quarantined_make_the_corpus(spark, mail_dir):
    corpus = {r["msg_id"] for r in read_table(spark, mail_dir, "corpus_files").select("msg_id").collect()}
    good = [r["msg_id"] for r in catalog.feature_table(spark, mail_dir).select("msg_id").collect()]
    failed = [r["msg_id"] for r in catalog.quarantine_errors(spark, mail_dir).select("msg_id").collect()]
    assert len(good) == len(set(good)) and len(failed) == len(set(failed))
    assert not set(good) & set(failed)
    assert set(good) | set(failed) == corpus


def test_feature_csv_reads_back_as_the_table(spark, mail_dir):
    table = catalog.feature_table(spark, mail_dir)
    exported = catalog.feature_csv(spark, mail_dir)
    assert exported.schema == table.schema
    assert sorted(map(tuple, exported.collect())) == sorted(map(tuple, table.collect()))
