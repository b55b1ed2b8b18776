"""Readers for the mail tables, each with an explicit schema.

Reading with a declared schema avoids inference passes over large inputs and
fails fast when a table drifts from what the jobs expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "mbox_messages": "archive string, ordinal bigint, ingested_at timestamp, content binary",
    "corpus_files": (
        "msg_id string, folder string, label int, size_bytes bigint, "
        "modified_at timestamp, content binary"
    ),
    "review_uploads": (
        "filename string, reviewed_at timestamp, reviewer string, decision string, content binary"
    ),
    "narration_replies": (
        "msg_id string, requested_at timestamp, status_code int, latency_ms int, reply string"
    ),
    "brand_domains": "ord int, brand string, domain string",
    "lexicon_terms": "term_id int, lexicon string, term string",
    "model_weights": (
        "model_version string, ord int, feature string, mean double, scale double, "
        "coefficient double, intercept double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one mail table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
