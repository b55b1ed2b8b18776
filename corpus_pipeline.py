"""Turns raw documents into token ids for training, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. What it returns is written as Parquet and read again as the
next stage's ``docs``, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import chunked_bpe, line_frequency, signature_tree, source_mix, suffix_dedup
from mailsift.llm.storage import new_folder, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return line_frequency.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return signature_tree.drop_near_copies(docs, words=5, percent=80)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of a hundred bytes that an earlier one has."""
    return suffix_dedup.drop_repeats(docs)


def source_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once; those of sources below their target weight twice, as far as it asks."""
    return source_mix.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's BPE ids, as little-endian unsigned 32-bit integers."""
    ids = chunked_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = docs.select("doc_id", "lang", "source", ids.alias("ids"))
    return rows.withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    folder = new_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), folder, name.replace(" ", "-"))
    return docs
