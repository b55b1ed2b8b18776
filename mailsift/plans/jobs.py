"""End-to-end jobs: each composes operators and stores its tables under a folder it is given.

The expensive decode runs once per job: its narrow result (features plus the
quarantine reason) is materialised, and every later step reads that.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import (
    campaigns,
    contacts,
    curation,
    explain,
    forgery,
    hunting,
    model,
    phrases,
    profiles,
    signals,
    validation,
)
from mailsift.operators.parsing import (
    decode_mailbox_view,
    decode_messages,
    identity_columns,
    quarantine_errors,
)
from mailsift.rules import Rules
from mailsift.sources import corpus as corpus_io
from mailsift.sources import mbox as mbox_io
from mailsift.streaming import arrivals

SCORED_SCHEMA = "archive string, ordinal bigint, margin double, predicted int, probability double"
MESSAGE_SCHEMA = "archive string, ordinal bigint, filename string, content binary"


def _path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, name)


def run_together(*steps: Callable[[], Any]) -> list:
    """Run independent steps at the same time and return their results in order.

    Each step submits its own Spark jobs. Side outputs such as profiles and
    evaluation tables are small jobs of few tasks; submitting them together
    lets the scheduler fill free task slots instead of running them one after
    another. The first failure is raised once every step has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        wait(futures)
    return [f.result() for f in futures]


# --------------------------------------------------------------------------
# Corpus to features


def store_features(corpus_files: DataFrame, rules: Rules, out_dir: str) -> dict:
    """Decode the corpus once; store the features of good messages and the quarantine of failed ones.

    The decode result (features plus the quarantine reason) is stored first,
    so the two outputs are split from one table instead of decoding twice.
    Returns the stored ``features`` and ``quarantine``.
    """
    raw = corpus_io.scan_messages(corpus_files)
    decoded = decode_messages(raw, keep=("msg_id", "label")).select("*", *identity_columns())
    combined = decoded.select("msg_id", "label", "error", *signals.feature_columns(rules)).withColumns(
        {"filename": F.substring_index("msg_id", "/", -1)}
    )
    combined = corpus_io.store_table(
        combined.select("msg_id", "label", "error", *signals.FEATURES, "filename"),
        _path(out_dir, "decoded_features"),
    )
    features, quarantine = run_together(
        lambda: corpus_io.store_table(
            combined.where(F.col("error").isNull()).select("msg_id", *signals.FEATURES, "filename", "label"),
            _path(out_dir, "features"),
        ),
        lambda: corpus_io.store_table(
            quarantine_errors(combined.select("msg_id", "error")), _path(out_dir, "quarantine")
        ),
    )
    return {"features": features, "quarantine": quarantine}


def build_feature_dataset(corpus_files: DataFrame, rules: Rules, out_dir: str) -> dict:
    """Decode the corpus once; store features, quarantine, CSV export and counts.

    Returns the stored tables by name: ``features``, ``quarantine``,
    ``class_counts``, ``failures`` (count and first ten) and ``csv``.
    """
    stored = store_features(corpus_files, rules, out_dir)
    features, quarantine = stored["features"], stored["quarantine"]
    counts, csv = run_together(
        lambda: corpus_io.store_table(profiles.class_counts(features), _path(out_dir, "class_counts")),
        lambda: corpus_io.write_feature_csv(features, _path(out_dir, "features_csv")),
    )
    failures = quarantine.where("first_ten").select("msg_id", "error", "n_failed").orderBy("msg_id")
    return {"features": features, "quarantine": quarantine, "class_counts": counts, "failures": failures,
            "csv": csv}


# --------------------------------------------------------------------------
# Features to audited model


def train_evaluate_model(features: DataFrame, out_dir: str, test_fraction: float = 0.2, seed: int = 42) -> dict:
    """Profile, split, scale, fit and evaluate; stores every intermediate table.

    The feature profiles are stored while the model path runs, and the four
    evaluation tables are stored together once the model exists.
    Returns ``report`` (classification report on the test rows) with
    ``confusion``, ``misclassified``, ``audit``, ``model`` and ``split``.
    """

    def store(df: DataFrame, name: str):
        return lambda: corpus_io.store_table(df, _path(out_dir, name))

    def fit() -> dict:
        # One stored table of model inputs with their assignment: scaling,
        # weights, the training rows and the test rows are filters and
        # projections of it, never joins on msg_id.
        inputs = corpus_io.store_table(
            model.assign_split(model.model_inputs(features), test_fraction, seed), _path(out_dir, "inputs")
        )
        split = corpus_io.store_table(inputs.select("msg_id", "label", "split"), _path(out_dir, "split"))
        scaler = model.training_scaler(inputs)
        scaled = model.standardize_features(inputs, scaler=scaler, keep_label=True)
        weights = model.class_weights(inputs)
        table = corpus_io.store_table(model.fit_classifier(scaled, None, weights, scaler), _path(out_dir, "model"))
        return {"inputs": inputs, "split": split, "model": table}

    *_, fitted_tables = run_together(
        store(profiles.class_counts(features), "profile_class_counts"),
        store(profiles.feature_correlation(features), "profile_correlation"),
        store(profiles.feature_histogram(features), "profile_histogram"),
        fit,
    )
    inputs, split, table = fitted_tables["inputs"], fitted_tables["split"], fitted_tables["model"]
    fitted = model.model_from_table(table, "fitted")

    test = inputs.where(F.col("split") == "test").drop("split")
    scored = model.score_messages(test, {"fitted": fitted})
    confusion, misclassified, audit, report = run_together(
        store(model.confusion_matrix(scored), "confusion"),
        store(model.misclassified_rows(test, fitted), "misclassified"),
        store(model.coefficient_audit(table.withColumn("model_version", F.lit("fitted"))), "audit"),
        store(model.classification_report(scored), "report"),
    )
    return {"report": report, "confusion": confusion, "misclassified": misclassified, "audit": audit,
            "model": table, "split": split, "inputs": inputs}


def cross_validate_model(inputs: DataFrame, out_dir: str, folds: int = 5, seed: int = 42) -> dict:
    """Score every message with a model that was fitted without its fold; store the scores and a report per fold.

    ``inputs`` is ``model_inputs`` output. Scalers and class weights of all
    folds come from one pass; the models are fitted side by side.
    """
    inputs = corpus_io.store_table(inputs, _path(out_dir, "decoded_inputs"))
    dealt = corpus_io.store_table(validation.assign_folds(inputs, folds, seed), _path(out_dir, "folds"))

    def fit(fold: int, part: validation.TrainingPart) -> model.LinearModel:
        rows = dealt.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        scaled = model.standardize_features(rows, scaler=part.scaler, keep_label=True)
        weights = dealt.sparkSession.createDataFrame([(k, *w) for k, w in part.weights.items()], "label int, n bigint, weight double")
        return model.model_from_table(model.fit_classifier(scaled, None, weights, part.scaler), f"fold {fold}")

    parts = validation.training_parts(dealt)
    fitted = run_together(*[lambda f=fold, p=part: fit(f, p) for fold, part in parts.items()])
    scores = corpus_io.store_table(validation.score_folds(dealt, dict(zip(parts, fitted))), _path(out_dir, "scores"))
    report = scores.groupBy("fold").agg(F.count(F.lit(1)).alias("tested"), *validation.accuracy_measures())
    return {"scores": scores, "report": corpus_io.store_table(report, _path(out_dir, "report")), "models": fitted}


def retrain_with_reviews(corpus_files: DataFrame, uploads: DataFrame, rules: Rules, stored: model.LinearModel,
                         out_dir: str) -> DataFrame:
    """Apply review decisions to the corpus, refit on it, and judge both models on the same held-out messages.

    Stores the reviewed corpus, its quarantine, the split and the refitted model.
    """
    decided = corpus_io.store_table(curation.decided_uploads(uploads), _path(out_dir, "decided"))
    corpus = corpus_io.store_table(
        curation.apply_decisions(corpus_files, decided, corpus_io.keys_fit_broadcast(decided)), _path(out_dir, "corpus")
    )
    trained = train_evaluate_model(store_features(corpus, rules, out_dir)["features"], out_dir)
    models = {"refitted": model.model_from_table(trained["model"], "refitted"), "stored": replace(stored, version="stored")}
    scored = model.score_messages(trained["inputs"].where(F.col("split") == "test"), models)
    measures = scored.groupBy(F.col("model_version").alias("model")).agg(
        F.count(F.lit(1)).alias("tested"), *validation.accuracy_measures()
    )
    return corpus_io.store_table(measures, _path(out_dir, "comparison"))


# --------------------------------------------------------------------------
# Mailbox curation


def triage_mailbox(mbox: DataFrame, out_dir: str) -> DataFrame:
    """Write skip and review lists (tab-separated) and return the route counts."""
    labels = corpus_io.store_table(curation.mailbox_labels(mbox), _path(out_dir, "labels"))
    triaged = curation.triage_messages(labels)
    curation.write_triage_lists(triaged, _path(out_dir, "lists"))
    return curation.triage_counts(labels)


def sample_mailbox_for_review(mbox: DataFrame, out_dir: str, n: int = 200, seed: int = 42) -> DataFrame:
    """Store the seeded review sample and list its senders and subjects."""
    sample = corpus_io.store_table(curation.sample_messages(mbox, n, seed), _path(out_dir, "sample"))
    listed = curation.with_headers(sample, keep=("archive", "ordinal", "filename"))
    return listed.select("archive", "ordinal", "filename", "sender", "subject").orderBy("archive", "filename")


def scan_mailbox(mbox: DataFrame, out_dir: str) -> dict:
    """Store the distinct named archive messages and the failed count per archive.

    The scanned table is stored once and the counts are read from it, so the
    envelope split and header check run once.
    """
    scanned = corpus_io.store_table(mbox_io.scan_mbox(mbox), _path(out_dir, "messages"))
    failed = corpus_io.store_table(mbox_io.failed_per_archive(scanned), _path(out_dir, "failed_per_archive"))
    return {"messages": scanned, "failed": failed}


def merge_reviewed_messages(corpus_files: DataFrame, uploads: DataFrame, out_dir: str) -> dict:
    """Store the merged corpus and the number of copied messages."""
    approved = corpus_io.store_table(curation.approved_uploads(uploads), _path(out_dir, "incoming"))
    merged = corpus_io.store_table(
        curation.merge_approved(corpus_files, approved, corpus_io.keys_fit_broadcast(approved)),
        _path(out_dir, "corpus"),
    )
    copied = corpus_io.store_table(
        merged.agg(F.count_if(F.col("source") == "review").alias("copied")), _path(out_dir, "copied")
    )
    return {"corpus": merged, "copied": copied}


def import_phishing_archive(mbox: DataFrame, corpus_files: DataFrame, out_dir: str, limit: int = 200) -> DataFrame:
    """Store the corpus with each archive's first good messages added as class 1."""
    new = corpus_io.store_table(
        mbox_io.named_for_corpus(mbox_io.archive_head(mbox, limit), "phishing", 1), _path(out_dir, "incoming")
    )
    return corpus_io.store_table(
        corpus_io.upsert_by_id(corpus_files, new, corpus_io.keys_fit_broadcast(new)), _path(out_dir, "corpus")
    )


def write_messages(mbox: DataFrame, corpus_files: DataFrame, out_dir: str) -> DataFrame:
    """Store the corpus with every distinct archived message written as class 0 by name."""
    new = corpus_io.store_table(
        mbox_io.named_for_corpus(mbox_io.named_rows(mbox), "legit", 0), _path(out_dir, "incoming")
    )
    return corpus_io.store_table(
        corpus_io.upsert_by_id(corpus_files, new, corpus_io.keys_fit_broadcast(new)), _path(out_dir, "corpus")
    )


def phishing_campaigns(decoded: DataFrame, out_dir: str) -> DataFrame:
    """The campaign of every phishing message; the steps of the search are stored under ``out_dir``."""
    return campaigns.phishing_campaigns(decoded, lambda df, name: corpus_io.store_table(df, _path(out_dir, name)))


def spoofed_domain_messages(mbox: DataFrame, out_dir: str) -> DataFrame:
    """Archived messages with a probably forged sender domain; what was checked is stored under ``out_dir``."""
    mail = forgery.authenticated_mail(mbox)
    return forgery.spoofed_domain_messages(mail, lambda df, name: corpus_io.store_table(df, _path(out_dir, name)))


def contact_impersonation(mbox: DataFrame, out_dir: str) -> DataFrame:
    """Archived messages under a known name from a new domain; the names' mail is stored under ``out_dir``."""
    mail = contacts.named_mail(mbox)
    return contacts.contact_impersonation(mail, lambda df, name: corpus_io.store_table(df, _path(out_dir, name)))


def hunt_known_phishing(corpus: DataFrame, mbox: DataFrame, out_dir: str) -> DataFrame:
    """Store and return what archived messages share with confirmed phishing; failed messages are stored beside it.

    ``corpus`` holds decoded messages.
    """
    archived = hunting.archived_indicators(decode_messages(mbox.select(*mbox_io.KEY, "content"), keep=mbox_io.KEY, envelope=True))
    return hunting.hunt(archived, hunting.known_bad(corpus), lambda df, name: corpus_io.store_table(df, _path(out_dir, name)))


def suggest_urgency_terms(decoded: DataFrame, rules: Rules, out_dir: str) -> DataFrame:
    """Phrases that mark phishing; the words of all messages are stored under ``out_dir``."""
    words = phrases.word_table(decoded, rules)
    return phrases.suggest_terms(words, lambda df, name: corpus_io.store_table(df, _path(out_dir, name)))


# --------------------------------------------------------------------------
# Explanations


def mailbox_threat_report(mbox: DataFrame, rules: Rules, scoring: model.LinearModel, out_dir: str) -> dict:
    """Store the ``report`` of phishing that the mail provider let through, and the ``failed`` messages with their error.

    Messages are scored where they are read, and only those that one of the
    two tables lists are shuffled.
    """
    decoded = decode_messages(mbox.select(*mbox_io.KEY, "content"), keep=mbox_io.KEY, envelope=True, labels=True)
    details = explain.scored_details(decoded, rules, scoring, keep=(*mbox_io.KEY, "labels", "actual_domain", "error"), failed=True)
    found = corpus_io.store_table(explain.threat_report(details).dropDuplicates(list(mbox_io.KEY)), _path(out_dir, "found"))
    report, failed = run_together(
        lambda: corpus_io.store_table(found.where("error is null").drop("error"), _path(out_dir, "report")),
        lambda: corpus_io.store_table(found.where("error is not null").select(*mbox_io.KEY, "error"), _path(out_dir, "failed")),
    )
    return {"report": report, "failed": failed}


def explain_verdicts(corpus_files: DataFrame, rules: Rules, scoring: model.LinearModel, replies: DataFrame,
                     out_dir: str) -> DataFrame:
    """Score every decodable message, store prompts and explanations, return verdicts."""
    decoded = decode_messages(corpus_io.scan_messages(corpus_files), keep=("msg_id", "label"))
    details = corpus_io.store_table(
        explain.scored_details(decoded, rules, scoring), _path(out_dir, "details")
    )
    narrated = explain.narrate_verdicts(
        explain.template_explanations(details, keep=("probability",)), replies, keep=("probability",)
    )
    _, stored = run_together(
        lambda: corpus_io.store_table(explain.evidence_prompts(details), _path(out_dir, "prompts")),
        lambda: corpus_io.store_table(narrated, _path(out_dir, "explanations")),
    )
    return stored.select("msg_id", "verdict", "confidence", "probability", "explanation", "source")


# --------------------------------------------------------------------------
# Archive ingestion as a stream


def import_mailbox_archive(spark: SparkSession, archives: str, out_dir: str,
                           max_files_per_trigger: int = arrivals.FILES_PER_BATCH) -> dict:
    """Ingest archive rows into a stored table of distinct named messages, resumably.

    Returns the stored ``messages`` and, counted from them, the ``failed`` ones per archive.
    """
    root = _path(out_dir, "messages")

    rows = arrivals.read_arrivals(spark, archives, max_files_per_trigger).select(*mbox_io.KEY, "content")
    split = mbox_io.split_envelopes(arrivals.once(rows), keep=mbox_io.KEY, balance=False)
    arrivals.store_batches(split.withColumn("filename", mbox_io.eml_name(F.col("ordinal"))), root, _path(out_dir, "_checkpoint"))
    stored = arrivals.read_batches(spark, root, f"{MESSAGE_SCHEMA}, error string")
    failed = stored.where("error is not null").groupBy("archive").agg(F.count(F.lit(1)).alias("failed_count"))
    return {
        "messages": stored.where("error is null").drop("error"),
        "failed": failed,
    }


def stream_score_arrivals(spark: SparkSession, archives: str, rules: Rules, scoring: model.LinearModel, out_dir: str,
                          max_files_per_trigger: int = arrivals.FILES_PER_BATCH) -> dict:
    """Score each distinct archived message once as it arrives; failures are set apart with their error.

    Rows are scored where they are read; only their few numbers are shuffled to drop repeats.
    """
    root = _path(out_dir, "scored")

    rows = arrivals.read_arrivals(spark, archives, max_files_per_trigger).select(*mbox_io.KEY, "content")
    decoded = decode_messages(rows, keep=mbox_io.KEY, envelope=True, balance=False)
    inputs = decoded.select("*", *identity_columns()).select(*mbox_io.KEY, "error", *signals.feature_columns(rules))
    inputs = inputs.withColumn("auth_score", (F.col("spf_pass") + F.col("dkim_pass") + F.col("dmarc_pass")).cast("int"))
    scored = inputs.select(*mbox_io.KEY, "error", *model.score_columns(scoring))
    arrivals.store_batches(arrivals.once(scored), root, _path(out_dir, "_checkpoint"))
    stored = arrivals.read_batches(spark, root, f"{SCORED_SCHEMA}, error string")
    return {
        "scored": stored.where("error is null").drop("error"),
        "failed": stored.where("error is not null").select(*mbox_io.KEY, "error"),
    }


def stream_triage_counts(spark: SparkSession, archives: str, out_dir: str,
                         max_files_per_trigger: int = arrivals.FILES_PER_BATCH) -> DataFrame:
    """Per-archive triage counts of all messages that have arrived so far."""
    root = _path(out_dir, "labels")

    rows = arrivals.read_arrivals(spark, archives, max_files_per_trigger).select(*mbox_io.KEY, "content")
    view = decode_mailbox_view(rows, keep=mbox_io.KEY, envelope=True, balance=False)
    arrivals.store_batches(arrivals.once(view.select(*mbox_io.KEY, "labels")), root, _path(out_dir, "_checkpoint"))
    labels = arrivals.read_batches(spark, root, "archive string, ordinal bigint, labels array<string>")
    return labels.groupBy("archive").agg(*curation.triage_totals())


# --------------------------------------------------------------------------
# Archive scoring in batch


def archive_threat_profile(mbox: DataFrame, rules: Rules, scoring: model.LinearModel) -> DataFrame:
    """Per archive: distinct messages, failures, messages flagged as phishing, mean probability.

    Every delivered row is decoded and scored where it is read; the scored
    rows (a few numbers each) are then de-duplicated by message, so the
    mailbox bytes are never shuffled. Grouping by archive combines partially
    in every task, so the busiest archive adds one row per task to the
    shuffle, not its messages.
    """
    decoded = decode_messages(mbox.select(*mbox_io.KEY, "content"), keep=mbox_io.KEY, envelope=True)
    scored = (
        decoded.select("*", *identity_columns())
        .select(*mbox_io.KEY, F.col("error").isNotNull().alias("_failed"), *signals.feature_columns(rules))
        .withColumn("auth_score", (F.col("spf_pass") + F.col("dkim_pass") + F.col("dmarc_pass")).cast("int"))
        .select(*mbox_io.KEY, "_failed", *model.score_columns(scoring))
        .dropDuplicates(list(mbox_io.KEY))
    )
    ok = ~F.col("_failed")
    return scored.groupBy("archive").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_failed")).alias("failed"),
        F.count_if(ok & (F.col("predicted") == 1)).alias("flagged"),
        F.avg(F.when(ok, F.col("probability"))).alias("mean_probability"),
    )
