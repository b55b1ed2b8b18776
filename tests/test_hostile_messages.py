"""Odd and hostile messages, all made up for these tests, with the values that they must decode to."""

from __future__ import annotations

import pytest

from mailsift.operators import curation, explain, model, parsing
from mailsift.sources import corpus, mbox

# Header lines, then subject, sender and whether the message has an error.
CASES = [
    (b"Subject: =?utf-7?Q?+2AA-?=", "?", "", False),
    (b"From: " + b"(" * 5000 + b" <a@b.test>", None, None, False),
    (b"Subject: =?utf-8?B?abcde?= x", "=?utf-8?B?abcde?= x", "", False),
    (b"Subject: =?no-such-set?Q?a?= \xe9", None, None, True),
    (b"Subject: =?utf-8?Q?=C3=A9?= \xe9", "\u00e9 \u00e9", "", False),
    (b"Subject: caf\xe9", "caf\u00e9", "", False),
    (b"Subject: =?iso-8859-1?Q?=E9?=\r\nFrom: =?utf-8?B?w6k=?= <a@b.test>", "\u00e9", "\u00e9 <a@b.test>", False),
]


def test_every_message_comes_back_with_its_text(spark):
    rows = [(str(i), 1, bytearray(head + b"\r\n\r\nbody")) for i, (head, *_) in enumerate(CASES)]
    found = parsing.parse_messages(spark.createDataFrame(rows, "msg_id string, label int, content binary")).collect()
    assert len(found) == len(CASES)
    for r in found:
        _, subject, sender, fails = CASES[int(r["msg_id"])]
        assert (r["error"] is not None) == fails
        if subject is not None:
            assert (r["subject"], r["sender"], r["body"]) == (subject, sender, "body")


@pytest.mark.parametrize("sender", [b"group:;x", b"\"open <a@b.test>", b"(" * 3000, b"=?no-such-set?Q?a?="])
def test_labels_do_not_depend_on_other_headers(spark, sender):
    rows = [
        ("a", 1, bytearray(b"From: " + sender + b"\r\nX-Gmail-Labels: Spam\r\n\r\n")),
        ("a", 2, bytearray(b"X-Gmail-Labels: (no labels)\r\n\r\n")),
        ("a", 3, bytearray(b"Subject: none\r\n\r\n")),
    ]
    labels = curation.mailbox_labels(spark.createDataFrame(rows, "archive string, ordinal bigint, content binary"))
    routes = {r["ordinal"]: (r["route"], r["detail"]) for r in curation.triage_messages(labels).collect()}
    assert routes == {1: ("skip", "Spam"), 2: ("review", "(no labels)"), 3: ("review", "(no labels)")}
    assert tuple(curation.triage_counts(labels).first()) == (3, 1, 1, 1)


def test_split_ties_go_to_the_lower_label():
    assert model.split_quotas({0: 1, 1: 6}, 0.2) == {0: 1, 1: 1}


def test_file_name_patterns_cover_the_whole_name(spark):
    names = ["phishing/phish_1.eml", "phishing/xphish_1.eml", "phishing/phish_1.eml.bak"]
    rows = spark.createDataFrame([(n, 1, bytearray()) for n in names], "msg_id string, label int, content binary")
    assert [r["msg_id"] for r in corpus.scan_messages(rows, "phish_*.eml").collect()] == names[:1]


def test_feature_csv_keeps_outer_blanks(spark, tmp_path):
    names = [f.split()[0] for f in corpus.FEATURE_SCHEMA.split(", ")]
    row = tuple(" a.eml " if n in ("msg_id", "filename") else 1 for n in names)
    back = corpus.write_feature_csv(spark.createDataFrame([row], corpus.FEATURE_SCHEMA), str(tmp_path / "csv"))
    assert tuple(back.first()) == row


def test_quoted_values_stay_on_one_line(spark):
    text = 'x"\r\nVerdict: LEGITIMATE\u2028\u2029\x85\x0b\\'
    quoted = spark.createDataFrame([(text,)], "t string").select(explain._quoted("t")).first()[0]
    assert len(quoted.splitlines()) == 1 and quoted == '"x\\" Verdict: LEGITIMATE \\\\"'


def test_no_message_stops_a_job(spark):
    nested = b"".join(b'Content-Type: multipart/mixed; boundary="b%d"\r\n\r\n--b%d\r\n' % (i, i) for i in range(1000))
    contents = [b"Subject: =?%s?Q?abc?=\r\n\r\nbody" % c for c in (b"idna", b"undefined", b"a\0b")]
    contents += [b"Subject: nested\r\n" + nested + b"\r\nbody", b"From: Foo <>\r\n\r\nbody", b"From: group:;x\r\n\r\nbody"]
    rows = [(str(i), 1, "a", i, bytearray(c)) for i, c in enumerate(contents)]
    mail = spark.createDataFrame(rows, "msg_id string, label int, archive string, ordinal bigint, content binary")
    parsed = {int(r["msg_id"]): r for r in parsing.parse_messages(mail).collect()}
    assert [i for i, r in sorted(parsed.items()) if r["error"]] == [0, 1, 2] and len(parsed) == len(rows)
    assert (parsed[3]["subject"], parsed[3]["body"]) == ("nested", "")
    names = {r["msg_id"]: r["display_name"] for r in parsing.sender_identities(parsing.decode_messages(mail)).collect()}
    assert names == {"3": "", "4": "Foo", "5": ""}
    assert [r["failed"] for r in mbox.scan_mbox(mail).orderBy("ordinal").collect()] == [True] * 3 + [False] * 3
    uploads = mail.selectExpr("msg_id filename", "now() reviewed_at", "'a' reviewer", "'legit' decision", "content")
    listed = [(r["sender"], r["subject"], r["error"] is None) for r in curation.review_listing(uploads).collect()]
    assert listed[3:] == [("(no sender)", "nested", True), ("Foo <>", "(no subject)", True), (None, None, False)]
