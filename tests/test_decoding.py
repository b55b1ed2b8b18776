"""Header-only decoding gives what a full MIME parse gives.

The mailbox view, the quarantine check and the header fields of the decoder
parse only the header block of a message. These tests compare them with a
full parse of every stored message of the test tables and of hand-made
messages with awkward headers and bodies.
"""

from __future__ import annotations

import email
import email.policy
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mailsift.functions import mime
from mailsift.operators import parsing


def full_mailbox_view(content: bytes) -> dict:
    try:
        msg = email.message_from_bytes(content or b"", policy=email.policy.default)
        sender, subject = msg.get("From"), msg.get("Subject")
        raw = msg.get("X-Gmail-Labels", "")
        labels = [item.strip() for item in str(raw).split(",")] if raw else []
    except Exception as exc:
        return {"sender": None, "subject": None, "labels": None, "error": f"{type(exc).__name__}: {exc}"}
    return {"sender": None if sender is None else str(sender), "subject": None if subject is None else str(subject),
            "labels": labels, "error": None}


def full_header_failure(content: bytes):
    msg = email.message_from_bytes(content or b"")
    try:
        for name in ("subject", "from", "reply-to"):
            mime.decode_header_text(mime._raw_header(msg, name))
    except Exception as exc:
        return f"{type(exc).__name__}: {exc}"
    return None


def full_header_fields(content: bytes) -> dict:
    fields = mime.parse_message(content)
    return {k: v for k, v in fields.items() if k not in ("body", "html_body", "anchors")}


# Invented messages for this test: folded and encoded headers, unknown
# charsets, raw 8-bit bytes, a broken multipart body and no headers at all.
MADE_UP = [
    b"",
    b"\x00\xff\xfe junk",
    b"no headers at all\n",
    b"From: A <a@x.test>\nSubject: folded\n subject line\nX-Gmail-Labels: Inbox,\n Spam , ,Trash\n\nbody\n",
    b"From: =?utf-8?b?w6lsw6g=?= <e@x.test>\nSubject: =?x-unknown?q?abc?=\n\nbody\n",
    b"From: \xe9l\xe8ve <e@x.test>\nReply-To: =?bogus?b?AAAA?=\nSubject: 8-bit \xff\n\nbody\n",
    b"From: b@x.test\nContent-Type: multipart/mixed; boundary=zz\n\n--zz\nContent-Type: text/plain\n\nhi\n",
    b"Subject: only a subject\nX-Gmail-Labels:\n\n",
    b"From: \"Help, Desk\" <h@x.test>, other@y.test\nX-Gmail-Labels: Important,Spam\n\n<html></html>\n",
]


def stored_messages() -> list:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    found = []
    for folder in ("sf0.01", "odd"):
        for table in ("mbox_messages", "corpus_files", "review_uploads"):
            path = os.path.join(root, folder, f"{table}.parquet")
            if os.path.exists(path):
                found.extend(pq.read_table(path, columns=["content"]).column("content").to_pylist())
    return found


@pytest.fixture(scope="module")
def messages():
    rows = stored_messages() + MADE_UP
    return rows + [mime.strip_envelope(c) for c in rows if c and c.startswith(b"From ")]


def test_mailbox_view_matches_full_parse(messages):
    for content in messages:
        assert mime.mailbox_view(content) == full_mailbox_view(content), content[:200]


def test_header_failure_matches_full_parse(messages):
    for content in messages:
        assert mime.header_failure(content) == full_header_failure(content), content[:200]


def test_header_fields_match_full_parse(messages):
    for content in messages:
        assert mime.parse_message(content, False, False) == full_header_fields(content), content[:200]


@pytest.mark.parametrize("options", [
    {},
    {"envelope": True, "labels": True},
    {"anchors": False},
])
def test_large_batches_are_decoded_in_slices(spark, monkeypatch, options):
    run = []
    none = spark.createDataFrame([], "msg_id string, content binary")
    monkeypatch.setattr(type(none), "mapInArrow", lambda df, decode, schema: run.append(decode) or df)
    parsing.decode_messages(none, keep=("msg_id",), balance=False, **options)
    # Messages made up for the test.
    contents = [None, b"", *[b"From: a@b.test\nSubject: %d\n\n" % i + b"x" * (i % 7 * 1000) for i in range(2000)], b"\n" * 3_000_000, b"Subject: last\n\n"]
    table = pa.record_batch({"msg_id": [str(i) for i in range(len(contents))], "content": contents})
    batches = list(run[0](iter([table])))
    assert [i for b in batches for i in b["msg_id"].to_pylist()] == table["msg_id"].to_pylist()
    assert [s for b in batches for s in b["subject"].to_pylist()] == ["", "", *map(str, range(2000)), "", "last"]
    sizes = [sum(len(contents[int(i)] or b"") for i in b["msg_id"].to_pylist()) for b in batches]
    assert all(size <= parsing.SLICE_BYTES or b.num_rows == 1 for size, b in zip(sizes, batches))
