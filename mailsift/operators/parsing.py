"""Message decoding: the one Python stage of the mail jobs.

Raw bytes cross into Python once per Arrow batch, are decoded with the
standard ``email`` package, and come back as plain string columns. Every
rule downstream is a native Spark expression over those columns.

``mapInArrow`` is an optimizer barrier: filters and projections above it are
not pushed into the scan. Callers therefore select the columns they need and
filter rows before decoding.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.functions import columns as C
from mailsift.functions import mime
from mailsift.operators.common import with_scalars

# The decoding helpers travel to executors with the task, so workers need
# not have this package installed.
cloudpickle.register_pickle_by_value(mime)

ANCHOR_TYPE = "array<struct<href:string,text:string>>"

_IDENTITY_FIELDS = [
    ("subject", "string"),
    ("sender", "string"),
    ("reply_to", "string"),
    ("auth_header", "string"),
    ("display_name", "string"),
    ("actual_address", "string"),
    ("reply_address", "string"),
]
_BODY_FIELDS = [("body", "string"), ("html_body", "string")]
_ANCHOR_FIELDS = [("anchors", ANCHOR_TYPE)]
_ERROR_FIELDS = [("error", "string")]
_LABEL_FIELDS = [("labels", "array<string>")]
_MAILBOX_FIELDS = [
    ("sender", "string"),
    ("subject", "string"),
    ("labels", "array<string>"),
    ("error", "string"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    ANCHOR_TYPE: pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())])),
}


# Bytes of raw messages that a worker decodes at a time. It holds a few copies of them
# meanwhile, so its memory depends neither on the size of Arrow batches nor of the table.
SLICE_BYTES = 1 << 20

# Partitions up to which a small table is spread: 4 GB at the usual split size, however large the cluster.
SPREAD_PARTITIONS = 32


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a small scanned input enough partitions to keep every core busy.

    Large inputs already arrive in many file splits and are left alone, so no
    shuffle is added at scale; a table held in one or two row groups is hashed
    on its key over the default parallelism before the costly decode.

    Only for inputs read straight from files: counting the partitions of a
    plan that shuffles would run that shuffle. Decode steps whose input comes
    out of a shuffle take ``balance=False`` and keep the shuffle's partitions.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    target = min(spark.sparkContext.defaultParallelism, SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def _decode_stage(df: DataFrame, keep, fields, decode, envelope=False):
    """Run ``decode(content) -> dict`` over ``content`` in Arrow batches.

    With ``envelope``, a leading mbox envelope line is removed first.
    """
    keep = list(keep)
    if envelope:
        inner = decode

        def decode(content):
            return inner(mime.strip_envelope(content))

    out_schema = ", ".join(
        [df.schema[c].simpleString().replace(":", " ", 1) for c in keep]
        + [f"{name} {kind}" for name, kind in fields]
    )
    return df.select(*keep, "content").mapInArrow(_batch_decoder(keep, fields, decode), out_schema)


def _batch_decoder(keep, fields, decode):
    """A function from Arrow batches with ``content`` to batches of ``keep`` and the decoded ``fields``.

    Batches are decoded in slices of about ``SLICE_BYTES``.
    """
    arrow_fields = [(name, _ARROW_TYPES[kind]) for name, kind in fields]
    slice_bytes = SLICE_BYTES

    def decode_slice(batch):
        contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
        decoded = [decode(c) for c in contents]
        arrays = [batch.column(batch.schema.get_field_index(c)) for c in keep]
        names = list(keep)
        for name, kind in arrow_fields:
            values = [d.get(name) for d in decoded]
            try:
                arrays.append(pa.array(values, type=kind))
            except UnicodeEncodeError:  # half of a surrogate pair, as UTF-7 words can hold
                arrays.append(pa.array(mime.without_surrogates(values), type=kind))
            names.append(name)
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def run(batches):
        for batch in batches:
            sizes = pc.binary_length(batch.column(batch.schema.get_field_index("content"))).to_pylist()
            for start, rows in mime.slices(sizes, slice_bytes):
                yield decode_slice(batch.slice(start, rows))

    return run


def decode_messages(raw: DataFrame, keep=("msg_id", "label"), bodies=True, anchors=True,
                    envelope=False, balance=True, labels=False) -> DataFrame:
    """Decode raw messages into header, identity and body columns.

    Output columns: ``keep``, then subject, sender, reply_to, auth_header,
    display_name, actual_address, reply_address, [body, html_body, [anchors]],
    error, [labels]. Text columns are null when ``error`` is set. ``balance``
    spreads a scanned input over the cores first (see :func:`spread`);
    ``labels`` adds the mailbox labels.
    """
    fields = list(_IDENTITY_FIELDS)
    if bodies:
        fields += _BODY_FIELDS
        if anchors:
            fields += _ANCHOR_FIELDS
    fields += _ERROR_FIELDS
    if labels:
        fields += _LABEL_FIELDS
    want_bodies, want_anchors = bodies, bodies and anchors

    def decode(content):
        return mime.parse_message(content, want_bodies, want_anchors, labels)

    return _decode_stage(_balanced(raw, keep, balance), keep, fields, decode, envelope)


def _balanced(df: DataFrame, keep, balance: bool) -> DataFrame:
    return spread(df, *keep) if balance else df


def decode_failures(raw: DataFrame, keep, envelope=False, balance=True) -> DataFrame:
    """Only the quarantine reason (``error``) of each message; headers only, cheap."""

    def decode(content):
        return {"error": mime.header_failure(content)}

    return _decode_stage(_balanced(raw, keep, balance), keep, _ERROR_FIELDS, decode, envelope)


def split_envelopes(raw: DataFrame, keep, balance=True) -> DataFrame:
    """Archive messages without their envelope line, with their quarantine reason."""

    def decode(content):
        stripped = mime.strip_envelope(content)
        return {"content": stripped, "error": mime.header_failure(stripped)}

    return _decode_stage(_balanced(raw, keep, balance), keep, [("content", "binary")] + _ERROR_FIELDS, decode)


def decode_mailbox_view(raw: DataFrame, keep, envelope=False, balance=True) -> DataFrame:
    """Unfolded From and Subject (null when absent), label list and read error."""
    return _decode_stage(_balanced(raw, keep, balance), keep, _MAILBOX_FIELDS, mime.mailbox_view, envelope)


# --------------------------------------------------------------------------
# Query-level operators


def parse_messages(raw: DataFrame) -> DataFrame:
    """One row per raw corpus message with its decoded headers and bodies."""
    return decode_messages(raw, keep=("msg_id", "label"), anchors=False).select(
        "msg_id", "label", "subject", "sender", "reply_to", "auth_header", "body", "html_body", "error"
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Messages that decoded."""
    return parsed.where(F.col("error").isNull())


def quarantine_errors(parsed: DataFrame) -> DataFrame:
    """Messages that failed to decode, with the failure count and the first ten by id.

    The count is a one-row aggregate and the first ten a bounded top-k, both
    joined back by broadcast: no window gathers the failed set into one task.
    """
    failed = parsed.where(F.col("error").isNotNull()).select("msg_id", "error")
    totals = failed.agg(F.count(F.lit(1)).alias("n_failed"))
    first = failed.select("msg_id").orderBy("msg_id").limit(10).select("msg_id", F.lit(True).alias("_first"))
    return (
        with_scalars(failed, totals)
        .join(F.broadcast(first), "msg_id", "left")
        .select("msg_id", "error", "n_failed", F.coalesce("_first", F.lit(False)).alias("first_ten"))
    )


def identity_columns() -> list[Column]:
    """Sender domain and Reply-To domain derived from the decoded addresses."""
    return [
        C.domain_of(F.col("actual_address")).alias("actual_domain"),
        C.domain_of(F.col("reply_address")).alias("reply_domain"),
    ]


def with_identities(parsed: DataFrame) -> DataFrame:
    """Add ``actual_domain`` and ``reply_domain``."""
    return parsed.select("*", *identity_columns())


def sender_identities(parsed: DataFrame) -> DataFrame:
    """Display name, address and domain of From, and the Reply-To domain."""
    return with_identities(good_rows(parsed)).select(
        "msg_id", "display_name", "actual_address", "actual_domain", "reply_domain"
    )


def extract_anchors(parsed: DataFrame) -> DataFrame:
    """One row per HTML anchor with an href: position, href and visible text."""
    return (
        good_rows(parsed)
        .where(F.col("html_body").isNotNull())
        .select("msg_id", F.posexplode("anchors").alias("pos", "anchor"))
        .select("msg_id", F.col("pos").cast("int").alias("pos"), "anchor.href", "anchor.text")
    )
