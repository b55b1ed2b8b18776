"""Native column expressions shared by the detection rules.

Java regular expressions and Python's disagree on what white space, a digit
or a word character is. The rules here follow Python's string predicates,
so the character classes are generated from them once, on the driver, and
embedded in the patterns as literals.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges(predicate):
    """Java character-class body covering every code point that satisfies ``predicate``."""
    spans = []
    start = prev = None
    for cp in range(0x110000):
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                spans.append((start, prev))
                start = prev = cp
    if start is not None:
        spans.append((start, prev))
    parts = []
    for lo, hi in spans:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


@lru_cache(maxsize=None)
def whitespace_class() -> str:
    """Characters Python's ``str.isspace`` accepts (includes \\x1c-\\x1f)."""
    return _ranges(str.isspace)


@lru_cache(maxsize=None)
def digit_class() -> str:
    """Characters Python's ``str.isdigit`` accepts (superscript digits included)."""
    return _ranges(str.isdigit)


@lru_cache(maxsize=None)
def word_class() -> str:
    """Characters matched by Python's Unicode ``\\w``.

    The ASCII ones come first and the hundreds of ranges beyond them form a class within the class. Java would otherwise
    test all ranges for each letter, as it starts with the innermost one.
    """
    word = re.compile(r"\w")
    plain, others = (_ranges(lambda c: c.isascii() == ascii and word.match(c) is not None) for ascii in (True, False))
    return f"{plain}[{others}]"


@lru_cache(maxsize=None)
def link_pattern() -> str:
    """``http`` or ``https``, ``://``, then characters that are not space, ``<``, ``>`` or quotes."""
    return "https?://[^" + whitespace_class() + "<>\"']+"


def verdict_pattern(mechanism: str) -> str:
    """Case-insensitive ``<mechanism>=`` followed by a run of word characters."""
    return "(?iu)" + re.escape(mechanism) + "=([" + word_class() + "]+)"


# An address-looking string inside a display name.
EMBEDDED_ADDRESS = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Network location of a URL: after an optional scheme and '//', up to '/', '?' or '#'.
NETLOC = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"


def domain_of(address: Column) -> Column:
    """Lower-cased text after the last '@', or '' without '@'."""
    return F.when(address.contains("@"), F.lower(F.substring_index(address, "@", -1))).otherwise(F.lit(""))


def root_domain(domain: Column) -> Column:
    """Last two dot-separated labels (the whole domain when it has one)."""
    return F.substring_index(domain, ".", -2)


def url_netloc(href: Column) -> Column:
    """Network location as a URL splitter reads it, kept exactly (user info and port included).

    Leading control characters and spaces are dropped, then every tab, CR and LF.
    """
    cleaned = F.regexp_replace(F.regexp_replace(href, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")
    return F.regexp_extract(cleaned, NETLOC, 1)


def count_digits(text: Column) -> Column:
    """Number of characters of ``text`` that Python counts as digits."""
    return F.length(F.regexp_replace(text, "[^" + digit_class() + "]", ""))


def after_first_line(content: Column) -> Column:
    """The bytes that follow the first line break; none without one."""
    # As text only to look for the line break: lengths are in bytes, so invalid text does no harm.
    line = F.octet_length(F.substring_index(content.cast("string"), "\n", 1))
    return F.substring(content, line + 2, F.octet_length(content))


def without_envelope(content: Column) -> Column:
    """A message's bytes without a leading ``From `` line."""
    return F.when(content.cast("string").startswith("From "), after_first_line(content)).otherwise(content)
