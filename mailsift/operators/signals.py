"""Detection signals: native column expressions over decoded messages.

Each signal is a projection of the decoded-message table, computed in the
same stage as the decode with no shuffle. Dictionaries from :class:`Rules`
are unrolled into ``CASE WHEN`` chains and ``contains`` tests, which keeps
first-match order, short-circuits, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import good_rows, with_identities
from mailsift.rules import Rules

MECHANISMS = ("spf", "dkim", "dmarc")

FEATURES = (
    "spf_pass",
    "dkim_pass",
    "dmarc_pass",
    "num_links",
    "num_hard_urgency_keywords",
    "num_soft_urgency_keywords",
    "num_link_mismatches",
    "brand_mismatch",
    "embedded_address_mismatch",
    "generic_authority_sender",
    "suspicious_local_part",
    "reply_to_mismatch",
    "homograph_domain",
)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _text(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


# --------------------------------------------------------------------------
# Column builders


def verdict(mechanism: str) -> Column:
    """First ``<mechanism>=word`` in the authentication header, lower-cased, else 'none'."""
    word = F.regexp_extract(_text("auth_header"), C.verdict_pattern(mechanism), 1)
    return F.coalesce(F.nullif(F.lower(word), F.lit("")), F.lit("none"))


def links() -> Column:
    """Web links written in the plain body, in order, repeats kept."""
    return F.regexp_extract_all(_text("body"), F.lit(C.link_pattern()), 0)


def lower_text() -> Column:
    """Subject and body, joined by a blank, in lower case."""
    return F.lower(F.concat(_text("subject"), F.lit(" "), _text("body")))


def term_hits(text: Column, terms) -> Column:
    """Terms found in ``text`` as substrings, in lexicon order, each once."""
    if not terms:
        return F.array().cast("array<string>")
    seen = list(dict.fromkeys(terms))
    # The text is bound once; written out for each term, it would be lower-cased for each.
    found = F.transform(F.array(text), lambda x: F.array(*[F.when(x.contains(t), F.lit(t)) for t in seen]))
    return F.array_compact(found[0])


def term_count(text: Column, terms) -> Column:
    """Number of distinct ``terms`` found in ``text``; a plain sum, so the text is computed once for all of them."""
    return reduce(lambda n, t: n + text.contains(t).cast("int"), dict.fromkeys(terms), F.lit(0))


def any_term(text: Column, terms) -> Column:
    """True when ``text`` contains any of ``terms``."""
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(t) for t in dict.fromkeys(terms)])


def link_mismatch_count() -> Column:
    """Anchors whose visible host differs from the host the link goes to."""

    def mismatch(anchor):
        text = anchor["text"]
        text_host = F.substring_index(
            F.replace(F.replace(text, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit("")), "/", 1
        )
        href_host = C.url_netloc(anchor["href"])
        tested = text.contains(".") & ~text.contains(" ")
        return tested & (text_host != "") & (href_host != "") & (text_host != href_host)

    anchors = F.coalesce(F.col("anchors"), F.array().cast("array<struct<href:string,text:string>>"))
    return F.size(F.filter(anchors, mismatch))


def _owns(domain: Column, owned) -> Column:
    return reduce(lambda a, b: a | b, [(domain == d) | domain.endswith("." + d) for d in owned])


def matched_brand(rules: Rules) -> Column:
    """First brand, in dictionary order, named inside the lower-cased display name."""
    name = F.lower(_text("display_name"))
    brands = rules.brands
    if not brands:
        return F.lit(None).cast("string")
    expr = F.when(name.contains(brands[0][0]), F.lit(brands[0][0]))
    for brand, _ in brands[1:]:
        expr = expr.when(name.contains(brand), F.lit(brand))
    return expr


def brand_mismatch(rules: Rules) -> Column:
    """1 when the first matched brand does not own the sending domain."""
    name = F.lower(_text("display_name"))
    domain = _text("actual_domain")
    brands = rules.brands
    if not brands:
        return F.lit(0)
    first, owned = brands[0]
    expr = F.when(name.contains(first), _flag(~_owns(domain, owned)))
    for brand, owned in brands[1:]:
        expr = expr.when(name.contains(brand), _flag(~_owns(domain, owned)))
    return expr.otherwise(F.lit(0))


def embedded_address_mismatch() -> Column:
    """1 when the display name holds an address other than the sending one."""
    embedded = F.regexp_extract(_text("display_name"), C.EMBEDDED_ADDRESS, 0)
    return _flag((embedded != "") & (F.lower(embedded) != F.lower(_text("actual_address"))))


def generic_authority_sender(rules: Rules) -> Column:
    """1 when the lower-cased display name contains an authority term."""
    return _flag(any_term(F.lower(_text("display_name")), rules.authority_terms))


def suspicious_local_part(rules: Rules) -> Column:
    """1 when the local part is long and digit-heavy."""
    address = _text("actual_address")
    local = F.substring_index(address, "@", 1)
    return _flag(
        address.contains("@")
        & (F.length(local) >= rules.min_local_length)
        & (C.count_digits(local) >= rules.min_local_digits)
    )


def reply_to_mismatch() -> Column:
    """1 when From and Reply-To domains are set and their roots differ."""
    sender, reply = _text("actual_domain"), _text("reply_domain")
    return _flag((sender != "") & (reply != "") & (C.root_domain(sender) != C.root_domain(reply)))


def _lookalike_chain(rules: Rules, hit, miss):
    """CASE over brand domains in order: ownership decides ``miss``, nearness ``hit(d)``."""
    domain = _text("actual_domain")
    expr = None
    for d in rules.domains:
        owned = (domain == d) | domain.endswith("." + d)
        expr = F.when(owned, miss) if expr is None else expr.when(owned, miss)
        if len(d) >= rules.min_brand_domain_length:
            near = F.levenshtein(domain, F.lit(d), rules.max_lookalike_distance) >= 0
            expr = expr.when(near, hit(d))
    return domain, expr


def homograph_domain(rules: Rules) -> Column:
    """1 when the first deciding brand domain is a near lookalike of the sender domain."""
    domain, expr = _lookalike_chain(rules, lambda d: F.lit(1), F.lit(0))
    if expr is None:
        return F.lit(0)
    return F.when(domain == "", F.lit(0)).otherwise(expr.otherwise(F.lit(0)))


def near_domain(rules: Rules) -> Column:
    """The deciding brand domain when ``homograph_domain`` is 1, else null."""
    none = F.lit(None).cast("string")
    domain, expr = _lookalike_chain(rules, F.lit, none)
    if expr is None:
        return none
    return F.when(domain == "", none).otherwise(expr.otherwise(none))


# --------------------------------------------------------------------------
# Query-level operators over decoded messages (``decode_messages`` output)


def _prepared(decoded: DataFrame) -> DataFrame:
    return with_identities(good_rows(decoded))


def auth_verdicts(decoded: DataFrame) -> DataFrame:
    """SPF, DKIM and DMARC verdicts and their pass flags."""
    v = _prepared(decoded).select("msg_id", *[verdict(m).alias(m) for m in MECHANISMS])
    return v.select("*", *[_flag(F.col(m) == "pass").alias(f"{m}_pass") for m in MECHANISMS])


def extract_links(decoded: DataFrame) -> DataFrame:
    """Links of the plain body and their number."""
    return _prepared(decoded).select("msg_id", links().alias("links")).select(
        "msg_id", "links", F.size("links").alias("num_links")
    )


def urgency_keywords(decoded: DataFrame, rules: Rules) -> DataFrame:
    """Hard and soft urgency terms found in subject and body."""
    text = lower_text()
    return (
        _prepared(decoded)
        .select("msg_id", term_hits(text, rules.hard_terms).alias("hard_hits"),
                term_hits(text, rules.soft_terms).alias("soft_hits"))
        .select("*", F.size("hard_hits").alias("num_hard_urgency_keywords"),
                F.size("soft_hits").alias("num_soft_urgency_keywords"))
    )


def link_mismatches(decoded: DataFrame) -> DataFrame:
    """Number of anchors whose text names another host than the href."""
    return _prepared(decoded).select("msg_id", link_mismatch_count().alias("num_link_mismatches"))


def brand_mismatches(decoded: DataFrame, rules: Rules) -> DataFrame:
    """Matched brand and the brand mismatch flag."""
    return _prepared(decoded).select(
        "msg_id", matched_brand(rules).alias("matched_brand"), brand_mismatch(rules).alias("brand_mismatch")
    )


def embedded_address_mismatches(decoded: DataFrame) -> DataFrame:
    return _prepared(decoded).select("msg_id", embedded_address_mismatch().alias("embedded_address_mismatch"))


def generic_authority_senders(decoded: DataFrame, rules: Rules) -> DataFrame:
    return _prepared(decoded).select("msg_id", generic_authority_sender(rules).alias("generic_authority_sender"))


def suspicious_local_parts(decoded: DataFrame, rules: Rules) -> DataFrame:
    return _prepared(decoded).select("msg_id", suspicious_local_part(rules).alias("suspicious_local_part"))


def reply_to_mismatches(decoded: DataFrame) -> DataFrame:
    return _prepared(decoded).select("msg_id", reply_to_mismatch().alias("reply_to_mismatch"))


def homograph_domains(decoded: DataFrame, rules: Rules) -> DataFrame:
    return _prepared(decoded).select(
        "msg_id", homograph_domain(rules).alias("homograph_domain"), near_domain(rules).alias("near_domain")
    )


def feature_columns(rules: Rules) -> list[Column]:
    """The thirteen features, in table order, as non-null integers.

    The expressions are built once per rule set: unrolled dictionaries make
    hundreds of expression nodes, and building them is driver work.
    """
    return list(_feature_columns(rules))


@lru_cache(maxsize=16)
def _feature_columns(rules: Rules) -> tuple:
    text = lower_text()
    return (
        *[_flag(verdict(m) == "pass").alias(f"{m}_pass") for m in MECHANISMS],
        F.size(links()).alias("num_links"),
        term_count(text, rules.hard_terms).alias("num_hard_urgency_keywords"),
        term_count(text, rules.soft_terms).alias("num_soft_urgency_keywords"),
        link_mismatch_count().alias("num_link_mismatches"),
        brand_mismatch(rules).alias("brand_mismatch"),
        embedded_address_mismatch().alias("embedded_address_mismatch"),
        generic_authority_sender(rules).alias("generic_authority_sender"),
        suspicious_local_part(rules).alias("suspicious_local_part"),
        reply_to_mismatch().alias("reply_to_mismatch"),
        homograph_domain(rules).alias("homograph_domain"),
    )


def feature_rows(decoded: DataFrame, rules: Rules, keep=("msg_id",)) -> DataFrame:
    """Features of every decodable message, with the ``keep`` columns first."""
    return _prepared(decoded).select(*keep, *feature_columns(rules))


def feature_table(decoded: DataFrame, rules: Rules) -> DataFrame:
    """One row per decodable corpus message: 13 features, filename and label."""
    return feature_rows(decoded, rules, keep=("msg_id", "label")).select(
        "msg_id", *FEATURES,
        F.substring_index("msg_id", "/", -1).alias("filename"),
        "label",
    )
