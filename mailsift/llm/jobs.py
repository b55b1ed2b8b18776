"""One function per operator, over the whole tables of a folder or over documents that it is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.llm import (
    chunked_bpe,
    direct_codes,
    embedding_lsh,
    language_labels,
    line_frequency,
    periodic_runs,
    ring,
    signature_tree,
    source_mix,
    spelling_variants as spelling,
    suffix_dedup,
    token_counts,
    warc,
)
from mailsift.llm.storage import new_folder

SHARDS = 16
#: Tokens that end a document in token files, and that a context window holds.
END_ID, TOKEN_LIMIT = 1, 4096


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shingle_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return signature_tree.linked(_table(spark, data_dir, "documents"), words=3, percent=90)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, and read each record's payload and type back from them."""
    records = warc.read_pages(warc.write_pages(_table(spark, data_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of embeddings of one label with a cosine of 0.98 or more."""
    return embedding_lsh.linked(_table(spark, data_dir, "embeddings"), cosine=0.98)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of a hundred bytes that occur earlier."""
    rows = suffix_dedup.without_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept once its host's boilerplate lines are gone."""
    return line_frequency.judge(_table(spark, data_dir, "documents")).drop("removed")


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    out = ring.assign(rows, "doc_id", ["text_crc32", "size"], SHARDS)
    return out.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mixture at 5 : 2 : 1 takes."""
    return source_mix.taken(_table(spark, data_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files, and read each document's place and checksum from them."""
    files = direct_codes.write_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    return direct_codes.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def cached_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and whether it exceeds a context window.

    The cache is new in each run; give :func:`token_counts.count_tokens` a lasting folder to keep counts.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counts = token_counts.count_tokens(docs, _tokenizer("piece_bpe_32k.model"), new_folder(spark, "token-counts"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    path = _tokenizer("word_bpe_49k.json")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", chunked_bpe.encode(docs, path).alias("ids"))
    decoded = encoded.withColumn("decoded", chunked_bpe.decode(encoded, path))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The frequent words of all texts, each with the form that it most likely is a misspelling of."""
    return spelling.group_variants(spelling.vocabulary(docs))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of those that have one; ``held_out`` marks the others."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_labels.fit(docs.where(~held_out))
    found = language_labels.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Number of runs of every text, its longest one, and digests of all runs and of the text without their repeats."""
    found = periodic_runs.periodic_runs(docs)
    key = lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))
    longest = F.array_min(F.transform("runs", key))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), F.array_join(lines, "").alias("lines"), "collapsed")
    return rows.select(
        "doc_id",
        "n_runs",
        F.col("r.s").alias("start"),
        (-F.col("r.l")).alias("length"),
        F.col("r.p").alias("period"),
        F.expr("-1000 * r.l div r.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
