"""Per-message decoding helpers that run inside Spark's Python workers.

Spark has no MIME, RFC 2047 or RFC 5322 address parser, so these small
routines wrap the standard ``email`` package for one message at a time.
They are called from one Arrow-batched stage (see ``operators.parsing``);
every rule applied to their output is a native Spark expression.

The module depends on the standard library only, so it can be shipped to
executors by value.
"""

from __future__ import annotations

import email
import email.errors
import email.header
import email.parser
import email.policy
import email.utils
import re
from html.parser import HTMLParser

# Headers whose encoded words decide whether a message decodes.
DECODED_HEADERS = ("subject", "from", "reply-to")

_ANGLE_ADDRESS = re.compile(r"<([^<>]+)>")

# Header-only parser: top-level header values are the same as a full parse
# gives, without building the MIME tree of the body.
_LEGACY_HEADERS = email.parser.BytesHeaderParser()


def _read(content: bytes, bodies: bool = True):
    """The message object (legacy policy); headers only unless ``bodies``.

    A body whose parts are nested too deeply for the parser is left out.
    """
    if bodies:
        try:
            return email.message_from_bytes(content or b"")
        except RecursionError:
            msg = _LEGACY_HEADERS.parsebytes(content)
            msg.set_payload("")
            return msg
    return _LEGACY_HEADERS.parsebytes(content or b"")


def _raw_header(msg, name: str):
    """The first header ``name`` as it stands, 8-bit bytes read as Latin-1; None when absent."""
    for key, value in msg.raw_items():
        if key.lower() == name.lower():
            return str(value).encode("utf-8", "surrogateescape").decode("latin-1") if not str(value).isascii() else value
    return None


def _decodes(word: str) -> bool:
    try:
        email.header.decode_header(word)
    except email.errors.HeaderParseError:
        return False
    return True


def _check_charset(name: str) -> None:
    """Raise ``LookupError`` unless text can be decoded from ``name``, which some codecs and malformed names don't allow."""
    try:
        b"a".decode(name, "ignore")
        "a".encode(name)
    except ValueError as exc:
        raise LookupError(f"unknown encoding: {name!a}") from exc


def decode_header_text(raw) -> str:
    """Decode a header's text.

    Encoded words use their declared charset with undecodable bytes dropped; a word that is no valid base64 stays as
    written. An unknown charset raises ``LookupError``, which the caller turns into a quarantine reason.
    """
    if raw is None:
        return ""
    for word in email.header.ecre.finditer(raw):
        _check_charset(word["charset"])
    # A NUL keeps a damaged word from being read as one.
    sound = email.header.ecre.sub(lambda m: m[0] if _decodes(m[0]) else m[0].replace("=?", "=\0?", 1), raw)
    out = []
    for chunk, charset in email.header.decode_header(sound):
        if isinstance(chunk, bytes):
            chunk = chunk.decode(charset or "latin-1", "ignore")
        out.append(chunk)
    return "".join(out).replace("=\0?", "=?")


def split_address(header: str):
    """Display name and address of a From-like header value.

    Uses the standard RFC 5322 parser; when it finds no address, the first
    ``<...>`` holds the address and the text before it the name. Without
    either, the name is the parser's.
    """
    if not header:
        return "", ""
    try:
        name, address = email.utils.parseaddr(header)
    except (RecursionError, ValueError, IndexError):  # comments or groups nested beyond reason
        name, address = "", ""
    if address:
        return name, address
    found = _ANGLE_ADDRESS.search(header)
    if found is None:
        return name, ""
    return header[: found.start()].strip(), found.group(1).strip()


def _payload_text(part) -> str:
    data = part.get_payload(decode=True)
    if data is None:
        return ""
    if isinstance(data, str):
        data = data.encode("utf-8", "surrogateescape")
    return data.decode("utf-8", "ignore")


def message_bodies(msg):
    """Plain and HTML bodies: first non-empty part of each type, depth first.

    A single-part message puts its payload in the plain body whatever its
    type, and has no HTML body.
    """
    if not msg.is_multipart():
        return _payload_text(msg), None
    body = ""
    html = None
    for part in msg.walk():
        kind = part.get_content_type()
        if kind == "text/plain" and not body:
            body = _payload_text(part)
        elif kind == "text/html" and not html:
            html = _payload_text(part)
    return body, html


class _AnchorCollector(HTMLParser):
    """Collects ``<a href>`` elements with their descendant text.

    Lenient like a tree builder: an end tag closes every element opened after
    its start tag, an unmatched end tag is ignored, and a new anchor closes
    an anchor still open. Comments, scripts and styles give no text.
    """

    _SILENT = ("script", "style", "template")

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.anchors = []
        self._stack = []
        self._open = None
        self._silent = 0

    def _close_anchor(self):
        if self._open is not None:
            href, parts = self._open
            self.anchors.append((href, "".join(parts).strip()))
            self._open = None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self._pop_to("a")
            href = None
            for key, value in attrs:
                if key == "href":
                    href = "" if value is None else value
                    break
            self._stack.append("a")
            if href is not None:
                self._open = (href, [])
            return
        if tag in self._SILENT:
            self._silent += 1
        self._stack.append(tag)

    def handle_startendtag(self, tag, attrs):
        if tag == "a":
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def _pop_to(self, tag):
        if tag not in self._stack:
            return False
        while self._stack:
            top = self._stack.pop()
            if top == "a":
                self._close_anchor()
            elif top in self._SILENT:
                self._silent -= 1
            if top == tag:
                break
        return True

    def handle_endtag(self, tag):
        self._pop_to(tag)

    def handle_data(self, data):
        if self._open is not None and self._silent == 0:
            self._open[1].append(data)

    def close(self):
        super().close()
        self._pop_to_all()

    def _pop_to_all(self):
        while self._stack:
            top = self._stack.pop()
            if top == "a":
                self._close_anchor()
        self._close_anchor()


def html_anchors(html):
    """``(href, text)`` for every anchor with an href, in document order."""
    if not html:
        return []
    collector = _AnchorCollector()
    try:
        collector.feed(html)
        collector.close()
    except Exception:
        collector._pop_to_all()
    return collector.anchors


def parse_message(content: bytes, want_bodies: bool = True, want_anchors: bool = True, want_labels: bool = False) -> dict:
    """Decode one raw message into the fields the detection rules read.

    ``error`` is set, and the text fields are None, exactly when Subject,
    From or Reply-To holds an encoded word whose charset is unknown. The
    mailbox ``labels`` are there in any case, if wanted.
    """
    msg = _read(content, want_bodies)
    view = mailbox_view(content, msg, headers=False) if want_labels else {}
    try:
        subject, sender, reply_to = (decode_header_text(_raw_header(msg, name)) for name in DECODED_HEADERS)
    except LookupError as exc:
        return view | {"error": f"{type(exc).__name__}: {exc}"}
    auth_header = _raw_header(msg, "Authentication-Results") or ""
    name, address = split_address(sender)
    _, reply_address = split_address(reply_to)
    row = view | {
        "subject": subject,
        "sender": sender,
        "reply_to": reply_to,
        "auth_header": auth_header,
        "display_name": name,
        "actual_address": address,
        "reply_address": reply_address,
        "error": None,
    }
    if want_bodies:
        try:
            body, html = message_bodies(msg)
        except Exception:
            body, html = "", None
        row["body"] = body
        row["html_body"] = html
        if want_anchors:
            row["anchors"] = [{"href": h, "text": t} for h, t in html_anchors(html)]
    return row


def header_failure(content: bytes):
    """The quarantine reason of a message, or None when it decodes."""
    msg = _read(content, bodies=False)
    try:
        for name in DECODED_HEADERS:
            decode_header_text(_raw_header(msg, name))
    except LookupError as exc:
        return f"{type(exc).__name__}: {exc}"
    return None


def without_surrogates(value):
    """``value`` (text, or lists and dicts of it) with halves of surrogate pairs replaced by question marks."""
    if isinstance(value, str):
        return value.encode("utf-8", "replace").decode("utf-8")
    if isinstance(value, list):
        return [without_surrogates(v) for v in value]
    if isinstance(value, dict):
        return {k: without_surrogates(v) for k, v in value.items()}
    return value


def slices(sizes, most):
    """``(start, length)`` of slices of neighbouring messages that hold ``most`` bytes at most, or one message.

    A message counts as a thousand bytes at least, for its headers and fields take room as well.
    """
    start, held = 0, 0
    for i, size in enumerate(sizes):
        size = max(size or 0, 1000)
        if i > start and held + size > most:
            yield start, i - start
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes) - start


def strip_envelope(content: bytes) -> bytes:
    """Drop a leading mbox ``From `` envelope line, line break included."""
    if content and content.startswith(b"From "):
        cut = content.find(b"\n")
        return b"" if cut < 0 else content[cut + 1:]
    return content


def _shown(msg, name: str):
    """A header as a mail client shows it, or None; raises what the address parser raises."""
    for key, value in msg.raw_items():
        if key.lower() == name.lower():
            return str(email.policy.default.header_fetch_parse(key, value))
    return None


def _shown_labels(msg) -> str | None:
    """The label header as ``_shown`` gives it; one that can't be read that way is only decoded."""
    raw = _raw_header(msg, "X-Gmail-Labels")
    if raw is None:
        return None
    unfolded = re.sub(r"[\r\n]+", "", raw)
    if raw.isascii() and "=?" not in raw:  # nothing to decode
        return unfolded
    try:
        return _shown(msg, "X-Gmail-Labels")
    except Exception:
        pass
    try:
        return decode_header_text(unfolded)
    except LookupError:
        return unfolded


def mailbox_view(content: bytes, msg=None, headers: bool = True) -> dict:
    """Unfolded, decoded From, Subject and label list, as a mail client shows them.

    Absent headers are None. When From or Subject can't be read, ``error`` holds the reason and both are None. Labels
    come from the comma-separated ``X-Gmail-Labels`` header, each item stripped, whatever the other headers hold; an
    absent or empty header gives an empty list.

    ``msg`` is the message, if it has been parsed before. Without ``headers`` the view has the labels only.
    """
    if msg is None:
        msg = _read(content, bodies=False)
    labels = _shown_labels(msg)
    view = {"labels": [item.strip() for item in labels.split(",")] if labels else []}
    if not headers:
        return view
    try:
        return view | {"sender": _shown(msg, "From"), "subject": _shown(msg, "Subject"), "error": None}
    except Exception as exc:  # the parser raises many kinds
        return view | {"sender": None, "subject": None, "error": f"{type(exc).__name__}: {exc}"}
