"""Token counts with a digest cache: a text is encoded only if no stored count exists for its content and tokenizer.

The cache is a Parquet folder of (content, tokenizer, n_tokens): SHA-256 of the normalised content, SHA-256 of the
tokenizer's file, and the count. Normalising must not change counts; by default a null text becomes an empty one and
nothing else changes, since white space and letter case count for most tokenizers. New counts are appended; a run that
fails midway leaves whole files only, and the next run encodes what is still missing. Counts stored twice (by runs at
the same time) are equal and read once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsift.llm.storage import new_folder, short_batches, stored
from mailsift.llm.words import read_file, token_counter

CACHE = "content binary, tokenizer string, n_tokens long"


def as_written(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def cached_counts(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """The counts that ``cache`` has for a tokenizer; none if the folder doesn't exist yet."""
    spark = docs.sparkSession
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], CACHE)
    return found.where(F.col("tokenizer") == tokenizer).select("content", "n_tokens").dropDuplicates(["content"])


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, normalise: Callable[[Column], Column] = as_written) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row of ``docs``; misses are added to ``cache`` on the way."""
    short_batches(docs.sparkSession)
    model = read_file(tokenizer_path)
    version = hashlib.sha256(model).hexdigest()
    kind = tokenizer_path.rpartition(".")[2]
    text = normalise(F.col("text"))
    keyed = docs.select("doc_id", "text").withColumn("__content", F.unhex(F.sha2(text, 256)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(model, kind)
        for batch in batches:
            n = [count(t.as_buffer().to_pybytes()) for t in batch.column("text").cast(pa.large_binary())]
            names = ["content", "tokenizer", "n_tokens"]
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array([version] * len(n), pa.string()), pa.array(n, pa.int64())], names)

    known = cached_counts(docs, cache, version)
    texts = keyed.select(F.col("__content").alias("content"), text.alias("text"))
    misses = texts.join(known, "content", "left_anti").dropDuplicates(["content"])
    misses.mapInArrow(encode, CACHE).write.mode("append").option("compression", "zstd").parquet(cache)

    # Stored, so that the join can divide the rows of a very common text among tasks.
    counts = stored(cached_counts(docs, cache, version), new_folder(docs.sparkSession, "known-counts"), "counts")
    counts = counts.withColumnRenamed("content", "__content")
    rows = keyed.withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long")).drop("text")
    return rows.join(counts, "__content").drop("__content")
