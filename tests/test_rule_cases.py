"""Table-driven rule cases on small messages the test builds.

All names, addresses and brands below are made up for the tests.
"""

from __future__ import annotations

import base64
import re

import pytest
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.functions import mime
from mailsift.operators import signals
from mailsift.operators.parsing import decode_messages
from mailsift.rules import Rules

RULES = Rules(
    brand_domains=(
        (1, "paypal", "paypal.com"),
        (2, "apple", "apple.com"),
        (3, "irs", "irs.gov"),
        (4, "usps", "usps.com"),
        (5, "aim", "aim.com"),
        (6, "aol", "aol.com"),
        (7, "microsoft", "microsoft.com"),
    ),
    hard_terms=("urgent", "act now", "password has expired"),
    soft_terms=("expire", "click here"),
    authority_terms=("it admin", "help desk", "mail delivery system"),
)


def message(sender="A <a@x.example>", subject="hello", body="text", reply_to=None, auth=None, html=None,
            extra=""):
    headers = [f"From: {sender}", f"Subject: {subject}"]
    if reply_to is not None:
        headers.append(f"Reply-To: {reply_to}")
    if auth is not None:
        headers.append(f"Authentication-Results: {auth}")
    head = "\n".join(headers) + extra
    if html is None:
        return (head + "\nContent-Type: text/plain; charset=utf-8\n\n" + body + "\n").encode("utf-8")
    b = "==b=="
    plain = base64.b64encode(body.encode("utf-8")).decode()
    markup = base64.b64encode(html.encode("utf-8")).decode()
    return (
        head + f'\nMIME-Version: 1.0\nContent-Type: multipart/alternative; boundary="{b}"\n\n'
        f"--{b}\nContent-Type: text/plain; charset=utf-8\nContent-Transfer-Encoding: base64\n\n{plain}\n"
        f"--{b}\nContent-Type: text/html; charset=utf-8\nContent-Transfer-Encoding: base64\n\n{markup}\n"
        f"--{b}--\n"
    ).encode("utf-8")


def features_of(spark, messages):
    rows = [(f"m{i:03d}", 1, c) for i, c in enumerate(messages)]
    raw = spark.createDataFrame(rows, "msg_id string, label int, content binary")
    got = signals.feature_table(decode_messages(raw), RULES).orderBy("msg_id").collect()
    return [r.asDict() for r in got]


def column(spark, messages, name):
    return [r[name] for r in features_of(spark, messages)]


def test_homograph_cases(spark):
    senders = ["paypa1.com", "paypal.com", "mail.paypal.com", "random-blog.com", "ups.com", "aol.com",
               "micros0ft-verify.com"]
    msgs = [message(sender=f"X <x@{d}>") for d in senders] + [message(sender="no address here")]
    assert column(spark, msgs, "homograph_domain") == [1, 0, 0, 0, 1, 1, 0, 0]


def test_auth_first_match_wins(spark):
    msgs = [
        message(auth="mx; SPF=Pass; dkim=fail; dkim=pass"),
        message(auth="mx; (note: spf=pass upstream) spf=none; dmarc=PASS"),
        message(),
    ]
    got = features_of(spark, msgs)
    assert [(r["spf_pass"], r["dkim_pass"], r["dmarc_pass"]) for r in got] == [(1, 0, 0), (1, 0, 1), (0, 0, 0)]


def test_links_are_case_sensitive_and_repeat(spark):
    body = "http://a.example http://a.example HTTP://b.example https://c.example/x tail https://d.example\x1cx"
    assert column(spark, [message(body=body)], "num_links") == [4]


def test_urgency_terms_counted_once(spark):
    msgs = [
        message(subject="URGENT", body="urgent: password has expired"),
        message(subject="act", body="now"),
        message(subject="Purchase", body="nothing"),
    ]
    got = features_of(spark, msgs)
    assert [(r["num_hard_urgency_keywords"], r["num_soft_urgency_keywords"]) for r in got] == [(2, 1), (1, 0), (0, 0)]


def test_link_mismatch_cases(spark):
    def html(text, href):
        return f'<p><a href="{href}">{text}</a></p>'

    msgs = [
        message(html=html("a.example", "https://a.example/x")),
        message(html=html("a.example", "https://www.a.example")),
        message(html=html("a.example", "https://a.example:443")),
        message(html=html("a.example", "/x")),
        message(html=html("a.example", "mailto:x@b.example")),
        message(html=html("Read more", "https://b.example")),
        message(html=html("a.example/path", "  \thttps://b.example?q")),
        message(html='<p><a href="https://b.example">a.<b>example</b></p><a href="https://c.example">c.example</a>'),
    ]
    assert column(spark, msgs, "num_link_mismatches") == [0, 1, 1, 0, 0, 0, 1, 1]


def test_single_part_html_has_no_anchor_checks(spark):
    body = '<a href="https://evil.example">paypal.com</a>'
    raw = (
        "From: A <a@x.example>\nSubject: s\nContent-Type: text/html; charset=utf-8\n\n" + body + "\n"
    ).encode()
    got = features_of(spark, [raw])[0]
    assert got["num_link_mismatches"] == 0 and got["num_links"] == 1


def test_brand_cases(spark):
    msgs = [
        message(sender="PayPal <a@mail.paypal.com>"),
        message(sender="PayPal <a@x.example>"),
        message(sender="First Bank <a@x.example>"),
        message(sender="Apple Support <>"),
    ]
    assert column(spark, msgs, "brand_mismatch") == [0, 1, 1, 1]


def test_embedded_address_cases(spark):
    msgs = [
        message(sender="a@x.example <b@y.example>"),
        message(sender='"A@X.example" <a@x.example>'),
    ]
    assert column(spark, msgs, "embedded_address_mismatch") == [1, 0]


def test_authority_cases(spark):
    msgs = [
        message(sender="IT ADMIN <a@x.example>"),
        message(sender="a@x.example (Help Desk)"),
        message(sender="Mail Delivery System"),
    ]
    assert column(spark, msgs, "generic_authority_sender") == [1, 1, 0]


def test_local_part_thresholds(spark):
    def addr(length, digits):
        local = "1" * digits + "a" * (length - digits)
        return message(sender=f"N <{local}@x.example>")

    msgs = [addr(20, 8), addr(19, 8), addr(20, 7), message(sender="N <¹²³" + "4" * 5 + "b" * 12 + "@x.example>")]
    assert column(spark, msgs, "suspicious_local_part") == [1, 0, 0, 1]


def test_reply_to_cases(spark):
    msgs = [
        message(sender="A <a@a.x.example>", reply_to="r@b.x.example"),
        message(sender="A <a@x.example>", reply_to="r@y.example"),
        message(sender="A <a@a.co.uk>", reply_to="r@b.co.uk"),
        message(sender="A <a@x.example>"),
    ]
    assert column(spark, msgs, "reply_to_mismatch") == [0, 1, 0, 0]


def test_unknown_charset_is_quarantined(spark):
    rows = [("bad", 1, message(subject="=?x-bad?q?x?=")), ("ok", 0, message())]
    raw = spark.createDataFrame(rows, "msg_id string, label int, content binary")
    decoded = {r["msg_id"]: r for r in decode_messages(raw).collect()}
    assert decoded["bad"]["error"] and decoded["bad"]["subject"] is None
    assert decoded["ok"]["error"] is None


@pytest.mark.parametrize(
    "raw, subject",
    [
        (b"Subject: =?utf-8?b?WsO2ZQ==?=\n\nx", "Zöe"),
        (b"Subject: caf\xe9\n\nx", "café"),
        (b"Subject: a\n b\n\nx", "a\n b"),
        (b"From x@y Mon Jan  1 00:00:00 2024\nSubject: s\n\nx", "s"),
        (b"", ""),
        (b"\x00\xff\xfe junk", ""),
    ],
)
def test_header_decoding(raw, subject):
    assert mime.parse_message(raw)["subject"] == subject


def test_bodies_first_non_empty_and_charset_ignored():
    raw = (
        b'Content-Type: multipart/mixed; boundary="b"\n\n--b\nContent-Type: text/plain\n\n\n'
        b'--b\nContent-Type: text/plain; charset=windows-1252\n\nprix \x80 caf\xc3\xa9\n'
        b'--b\nContent-Type: text/html\n\n<p>x</p>\n'
    )
    row = mime.parse_message(raw)
    assert row["body"].startswith("prix  café")
    assert row["html_body"].startswith("<p>x</p>")


def test_anchor_text_and_entities():
    html = '<a href="a?x=1&amp;y=2">Tom &amp; <i>Jerry</i> </a><a>no href</a><a href=b>open<p>para</p></a>'
    assert mime.html_anchors(html) == [("a?x=1&y=2", "Tom & Jerry"), ("b", "openpara")]


def test_envelope_strip():
    assert mime.strip_envelope(b"From a@b x\nSubject: s\n\n>From body\n") == b"Subject: s\n\n>From body\n"
    assert mime.strip_envelope(b"Subject: s\n") == b"Subject: s\n"
    assert mime.strip_envelope(b"From only") == b""


def test_mailbox_labels_view():
    raw = b"X-Gmail-Labels: Inbox,\n Category Updates , Spam\nSubject: s\n\nx"
    assert mime.mailbox_view(raw)["labels"] == ["Inbox", "Category Updates", "Spam"]
    assert mime.mailbox_view(b"Subject: s\n\nx")["labels"] == []
    assert mime.mailbox_view(b"X-Gmail-Labels: Inbox,\n\nx")["labels"] == ["Inbox", ""]


def test_labels_come_with_the_message_that_is_parsed_anyway(monkeypatch):
    read, read_one = [], mime._read
    monkeypatch.setattr(mime, "_read", lambda *args, **options: read.append(args) or read_one(*args, **options))
    # Made-up messages: plain, encoded, 8-bit and damaged labels, and a subject that can't be decoded.
    heads = {
        b"X-Gmail-Labels: Inbox,\r\n Sp\tam , \x00": ["Inbox", "Sp\tam", "\x00"],
        b"X-Gmail-Labels: =?utf-8?q?Caf=C3=A9=2CSpam?=": ["Café", "Spam"],
        b"X-Gmail-Labels: Caf\xc3\xa9": ["Café"],
        b"x-gmail-labels: A\nX-Gmail-Labels: B\nSubject: =?none?q?x?=": ["A"],
        b"From: a <a@x.test>": [],
    }
    for head, labels in heads.items():
        row = mime.parse_message(head + b"\n\nbody", want_labels=True)
        assert row["labels"] == labels
        assert (row["error"] is None) == (b"none" not in head)
    assert len(read) == len(heads)


def test_word_characters_are_pythons_with_the_common_ones_first(spark):
    text = "".join(chr(c) for c in range(1, 0x110000) if not 0xD800 <= c < 0xE000)
    found = F.regexp_extract_all(F.col("text"), F.lit(f"[{C.word_class()}]+"), 0)
    assert spark.createDataFrame([(text,)], "text string").select(found).first()[0] == re.findall(r"\w+", text)
    assert C.word_class().split("[")[0] == r"\x{30}-\x{39}\x{41}-\x{5A}\x{5F}\x{61}-\x{7A}"
