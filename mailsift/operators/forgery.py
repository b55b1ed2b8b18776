"""Archived mail whose sender domain was probably forged: it fails authentication where the domain's mail mostly passes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.operators.parsing import decode_messages, good_rows, with_identities
from mailsift.operators.signals import MECHANISMS, verdict
from mailsift.sources.mbox import KEY


def authenticated_mail(mbox: DataFrame) -> DataFrame:
    """archive, ordinal, actual_domain and verdicts of every distinct archived message that was checked at all.

    Messages without a sender domain or an authentication header take no part.
    Headers are read next to the scan; only these few columns are shuffled.
    """
    decoded = decode_messages(mbox.select(*KEY, "content"), keep=KEY, bodies=False, envelope=True)
    checked = with_identities(good_rows(decoded)).where((F.col("actual_domain") != "") & F.col("auth_header").rlike(f"[^{C.whitespace_class()}]"))
    return checked.select(*KEY, "actual_domain", *[verdict(m).alias(m) for m in MECHANISMS]).dropDuplicates(list(KEY))


def spoofed_domain_messages(mail: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Messages without a DMARC pass from domains more than half of whose mail has one.

    Only that verdict vouches for the visible sender's domain. ``checked`` and
    ``passed`` count the domain's messages. ``mail`` is
    :func:`authenticated_mail`; ``store(df, name)`` writes a table and reads it
    back, so that Spark can divide the messages of a busy domain when they are
    joined with its counts.
    """
    mail = store(mail, "authenticated")
    passes = F.col("dmarc") == "pass"
    domains = mail.groupBy("actual_domain").agg(F.count(F.lit(1)).alias("checked"), F.count_if(passes).alias("passed"))
    domains = store(domains.where("2 * passed > checked and passed < checked"), "domains")
    return mail.where(~passes).join(domains, "actual_domain").select(*KEY, "actual_domain", *MECHANISMS, "checked", "passed")
