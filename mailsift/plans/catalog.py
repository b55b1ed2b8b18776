"""Entry points of the mail analytics, one per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named after the mail tables
(``corpus_files``, ``mbox_messages``, ``review_uploads``,
``narration_replies``, ``brand_domains``, ``lexicon_terms``,
``model_weights``). Jobs that store tables write them under the folder named
by ``spark.checkpoint.dir`` (see :func:`mailsift.session.output_dir`).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import (
    curation,
    explain,
    link_hosts,
    lookalikes,
    model,
    near_domains,
    parsing,
    profiles,
    signals,
    trends,
    validation,
)
from mailsift.plans import jobs
from mailsift.rules import load_rules
from mailsift.session import output_dir
from mailsift.sources import corpus as corpus_io
from mailsift.sources import mbox as mbox_io
from mailsift.sources.tables import read_table, table_path

DEFAULT_MODEL_VERSION = "v1"

# Brand domains that are tested one by one within a projection.
MAX_PLANNED_BRANDS = 500


class MailTables:
    """The mail tables of one data folder and what the jobs derive from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def rules(self):
        return load_rules(self.table("brand_domains"), self.table("lexicon_terms"))

    @cached_property
    def models(self) -> dict:
        return model.load_models(self.table("model_weights"))

    def model(self, version: str = DEFAULT_MODEL_VERSION) -> model.LinearModel:
        return self.models[version]

    def raw(self) -> DataFrame:
        return corpus_io.scan_messages(self.table("corpus_files"))

    def decoded(self, bodies: bool = True, anchors: bool = True, label: int | None = None) -> DataFrame:
        """Decoded corpus messages keyed by ``msg_id`` with ``label``.

        With ``label``, only that class is read (the filter reaches the
        Parquet scan) and decoded; the decode stage is a barrier to pushdown,
        so the filter has to come first.
        """
        raw = self.raw()
        if label is not None:
            raw = raw.where(F.col("label") == label)
        return parsing.decode_messages(raw, keep=("msg_id", "label"), bodies=bodies, anchors=anchors)

    def prepared(self, bodies: bool = True, anchors: bool = True) -> DataFrame:
        """Decodable corpus messages with sender and Reply-To domains."""
        return parsing.with_identities(parsing.good_rows(self.decoded(bodies, anchors)))

    def features(self) -> DataFrame:
        return signals.feature_table(self.decoded(), self.rules)

    def inputs(self) -> DataFrame:
        return model.model_inputs(self.features())

    def details(self, version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
        return explain.scored_details(self.decoded(), self.rules, self.model(version))

    def out(self, job: str, lasting: bool = False) -> str:
        return output_dir(self.spark, job, self.data_dir, lasting)


# --------------------------------------------------------------------------
# Sources and sinks


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw corpus messages with file name and class."""
    return MailTables(spark, data_dir).raw()


def scan_mbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archived messages, named, envelope removed, with a failed flag (stored).

    The failed count per archive is stored beside the messages.
    """
    t = MailTables(spark, data_dir)
    return jobs.scan_mailbox(t.table("mbox_messages"), t.out("scan_mbox"))["messages"]


def archive_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 200 good messages of each archive with gapless names."""
    return mbox_io.archive_head(MailTables(spark, data_dir).table("mbox_messages"), 200)


def write_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus after writing every distinct archived message as class 0."""
    t = MailTables(spark, data_dir)
    return jobs.write_messages(t.table("mbox_messages"), t.table("corpus_files"), t.out("write_messages"))


def feature_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written as CSV with a header and read back."""
    t = MailTables(spark, data_dir)
    return corpus_io.write_feature_csv(t.features(), os.path.join(t.out("feature_csv"), "features_csv"))


def import_mailbox_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored distinct archive messages, ingested resumably from the archive rows."""
    t = MailTables(spark, data_dir)
    result = jobs.import_mailbox_archive(spark, table_path(data_dir, "mbox_messages"), t.out("import_mailbox_archive", lasting=True))
    return result["messages"]


def import_phishing_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus after importing each archive's first 200 good messages as class 1."""
    t = MailTables(spark, data_dir)
    return jobs.import_phishing_archive(t.table("mbox_messages"), t.table("corpus_files"),
                                        t.out("import_phishing_archive"))


# --------------------------------------------------------------------------
# Decoding and signals


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_messages(MailTables(spark, data_dir).raw())


def quarantine_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine of undecodable messages; the good ones go on to the stored features."""
    t = MailTables(spark, data_dir)
    return jobs.store_features(t.table("corpus_files"), t.rules, t.out("quarantine_errors"))["quarantine"]


def sender_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.sender_identities(MailTables(spark, data_dir).decoded(bodies=False))


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.extract_anchors(MailTables(spark, data_dir).decoded())


def auth_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.auth_verdicts(MailTables(spark, data_dir).decoded(bodies=False))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.extract_links(MailTables(spark, data_dir).decoded(anchors=False))


def urgency_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return signals.urgency_keywords(t.decoded(anchors=False), t.rules)


def link_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.link_mismatches(MailTables(spark, data_dir).decoded())


def brand_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return signals.brand_mismatches(t.decoded(bodies=False), t.rules)


def embedded_address_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.embedded_address_mismatches(MailTables(spark, data_dir).decoded(bodies=False))


def generic_authority_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return signals.generic_authority_senders(t.decoded(bodies=False), t.rules)


def suspicious_local_part(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return signals.suspicious_local_parts(t.decoded(bodies=False), t.rules)


def reply_to_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.reply_to_mismatches(MailTables(spark, data_dir).decoded(bodies=False))


def homograph_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders near a brand's domain; a long list of brands is joined instead of written into the plan."""
    t = MailTables(spark, data_dir)
    brands = t.table("brand_domains")
    if brands.limit(MAX_PLANNED_BRANDS + 1).count() > MAX_PLANNED_BRANDS:
        return near_domains.homograph_domains(t.decoded(bodies=False), brands)
    return signals.homograph_domains(t.decoded(bodies=False), t.rules)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored thirteen features of every decodable corpus message; failures are quarantined."""
    t = MailTables(spark, data_dir)
    return jobs.store_features(t.table("corpus_files"), t.rules, t.out("feature_table"))["features"]


def build_feature_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature table (plus quarantine, CSV export and counts)."""
    t = MailTables(spark, data_dir)
    return jobs.build_feature_dataset(t.table("corpus_files"), t.rules, t.out("build_feature_dataset"))["features"]


# --------------------------------------------------------------------------
# Lookalikes and look-ups


def nearest_brand_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest brand domain of each phishing sender; only phishing messages are read and decoded."""
    t = MailTables(spark, data_dir)
    return lookalikes.nearest_brand_domain(t.decoded(bodies=False, label=1), t.rules)


def top_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookalikes.top_lookalikes(nearest_brand_domain(spark, data_dir), 25)


def lookalike_domain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 phishing senders closest to a brand domain."""
    return top_lookalikes(spark, data_dir)


def inspect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender details of the messages whose verdicts were sent for narration."""
    t = MailTables(spark, data_dir)
    ids = t.table("narration_replies").select("msg_id")
    return curation.inspect_messages(ids, lookup_decoded(t, ids), signals.matched_brand(t.rules))


def lookup_decoded(t: MailTables, ids: DataFrame) -> DataFrame:
    """Decoded corpus messages (no anchors) with identities, for look-ups of ``ids``.

    When the distinct ids are few enough to broadcast (a bounded count), the
    corpus is filtered by a broadcast semi join where it is read, so only the
    requested messages are decoded and no message bytes are shuffled;
    otherwise every message is decoded and the look-up joins the small
    decoded rows.
    """
    wanted = ids.select("msg_id").where(F.col("msg_id").isNotNull()).distinct()
    if not corpus_io.keys_fit_broadcast(wanted):
        return parsing.with_identities(t.decoded(anchors=False))
    raw = parsing.spread(t.raw(), "msg_id").join(F.broadcast(wanted), "msg_id", "left_semi")
    decoded = parsing.decode_messages(raw, keep=("msg_id", "label"), anchors=False, balance=False)
    return parsing.with_identities(decoded)


def review_false_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phishing messages the stored model lets through, with sender details."""
    t = MailTables(spark, data_dir)
    details = explain.scored_details(
        t.decoded(label=1), t.rules, t.model(), keep=("msg_id", "label", "actual_domain", "body")
    )
    return details.where((F.col("label") == 1) & (F.col("predicted") == 0)).select(
        "msg_id",
        "probability",
        "sender",
        "display_name",
        "actual_domain",
        "matched_brand",
        "subject",
        F.substring(F.coalesce("body", F.lit("")), 1, 400).alias("body_head"),
    )


def duplicate_corpus_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.duplicate_corpus_contents(MailTables(spark, data_dir).table("corpus_files"))


# --------------------------------------------------------------------------
# Mailbox curation


def mailbox_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.mailbox_labels(MailTables(spark, data_dir).table("mbox_messages"))


def triage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip or review route of each archived message; both lists are written as text."""
    t = MailTables(spark, data_dir)
    labels = corpus_io.store_table(mailbox_labels(spark, data_dir), os.path.join(t.out("triage_messages"), "labels"))
    triaged = curation.triage_messages(labels)
    curation.write_triage_lists(triaged, os.path.join(t.out("triage_messages"), "lists"))
    return triaged.orderBy("archive", "filename")


def triage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.triage_counts(mailbox_labels(spark, data_dir))


def triage_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.triage_mailbox(t.table("mbox_messages"), t.out("triage_mailbox"))


def mailbox_label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.mailbox_label_frequency(mailbox_labels(spark, data_dir))


def sample_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.sample_messages(MailTables(spark, data_dir).table("mbox_messages"), 200, 42)


def sample_mailbox_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.sample_mailbox_for_review(t.table("mbox_messages"), t.out("sample_mailbox_for_review"), 200, 42)


def review_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.review_listing(MailTables(spark, data_dir).table("review_uploads"))


def latest_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.latest_review_decisions(MailTables(spark, data_dir).table("review_uploads"))


def merge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored corpus after the review upsert; the copied count is stored beside it."""
    t = MailTables(spark, data_dir)
    return jobs.merge_reviewed_messages(t.table("corpus_files"), t.table("review_uploads"),
                                        t.out("merge_corpus"))["corpus"]


def merge_reviewed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.merge_reviewed_messages(t.table("corpus_files"), t.table("review_uploads"),
                                        t.out("merge_reviewed_messages"))["corpus"]


# --------------------------------------------------------------------------
# Profiles


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.class_counts(MailTables(spark, data_dir).prepared(bodies=False).select("label"))


def flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    rows = t.prepared(bodies=False).select("label", signals.homograph_domain(t.rules).alias("homograph_domain"))
    return profiles.flag_totals(rows, "homograph_domain")


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.feature_histogram(MailTables(spark, data_dir).features())


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.feature_correlation(signals.auth_verdicts(MailTables(spark, data_dir).decoded(bodies=False)))


def signal_rates_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.signal_rates_by_label(MailTables(spark, data_dir).features())


def auth_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = MailTables(spark, data_dir).prepared(bodies=False)
    verdicts = prepared.select("label", *[signals.verdict(m).alias(m) for m in signals.MECHANISMS])
    return profiles.auth_absence(verdicts)


def authentication_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, messages lacking SPF and DKIM verdicts; undecodable ones are quarantined first."""
    t = MailTables(spark, data_dir)
    decoded = corpus_io.store_table(
        t.decoded(bodies=False).select("msg_id", "label", "auth_header", "error"),
        os.path.join(t.out("authentication_coverage_report"), "decoded"),
    )
    corpus_io.store_table(
        parsing.quarantine_errors(decoded.select("msg_id", "error")),
        os.path.join(t.out("authentication_coverage_report"), "quarantine"),
    )
    verdicts = parsing.good_rows(decoded).select("label", *[signals.verdict(m).alias(m) for m in signals.MECHANISMS])
    return profiles.auth_absence(verdicts)


def brand_impersonation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    rows = t.prepared(bodies=False).select(
        "label", "actual_domain",
        signals.matched_brand(t.rules).alias("matched_brand"),
        signals.brand_mismatch(t.rules).alias("brand_mismatch"),
    )
    return profiles.brand_impersonation_summary(rows)


def sender_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    rows = t.prepared(bodies=False).select(
        "label", "actual_domain", "actual_address", signals.homograph_domain(t.rules).alias("homograph_domain")
    )
    return profiles.sender_domain_profile(rows)


def link_host_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = MailTables(spark, data_dir).prepared(anchors=False)
    return profiles.link_host_profile(prepared.select("msg_id", "label", signals.links().alias("links")))


def reply_to_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = MailTables(spark, data_dir).prepared(bodies=False)
    return profiles.reply_to_domain_pairs(prepared.select("label", "actual_domain", "reply_domain"))


def narration_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.narration_outcomes(MailTables(spark, data_dir).table("narration_replies"))


# --------------------------------------------------------------------------
# Model


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return MailTables(spark, data_dir).inputs()


def _stored_inputs(t: MailTables, job: str) -> DataFrame:
    """Model inputs, stored: the split reads them three times and would decode every message as often."""
    return corpus_io.store_table(t.inputs(), os.path.join(t.out(job), "decoded_inputs"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.stratified_split(_stored_inputs(MailTables(spark, data_dir), "stratified_split"), 0.2, 42)


def _stored_assignment(t: MailTables, job: str) -> DataFrame:
    """Stored model inputs carrying their split column; the split assignment is stored beside them."""
    inputs = corpus_io.store_table(model.assign_split(_stored_inputs(t, job), 0.2, 42), os.path.join(t.out(job), "inputs"))
    corpus_io.store_table(inputs.select("msg_id", "label", "split"), os.path.join(t.out(job), "split"))
    return inputs


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.standardize_features(_stored_assignment(t, "standardize_features"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.class_weights(_stored_assignment(t, "class_weights"))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted scaler and model table, stored."""
    t = MailTables(spark, data_dir)
    inputs = _stored_assignment(t, "fit_classifier")
    scaler = model.training_scaler(inputs)
    fitted = model.fit_classifier(
        model.standardize_features(inputs, scaler=scaler, keep_label=True), None, model.class_weights(inputs), scaler
    )
    return corpus_io.store_table(fitted, os.path.join(t.out("fit_classifier"), "model"))


def train_evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    out = t.out("train_evaluate_model")
    features = corpus_io.store_table(t.features(), os.path.join(out, "features"))
    return jobs.train_evaluate_model(features, out)["report"]


def score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.score_messages(t.inputs(), t.models)


def _scored_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.score_messages(t.inputs(), {DEFAULT_MODEL_VERSION: t.model()})


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.confusion_matrix(_scored_v1(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classification_report(_scored_v1(spark, data_dir))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.misclassified_rows(t.inputs(), t.model())


def coefficient_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.coefficient_audit(MailTables(spark, data_dir).table("model_weights"))


def feature_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.feature_contributions(t.inputs(), t.models)


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return model.compare_model_versions(t.inputs(), t.models)


def archive_threat_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.archive_threat_profile(t.table("mbox_messages"), t.rules, t.model())


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus message scored by a model that never saw its fold; accuracy per fold is stored."""
    t = MailTables(spark, data_dir)
    return jobs.cross_validate_model(t.inputs(), t.out("cross_validate_model"))["scores"]


def retrain_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a model refitted after the reviews, and of the stored one, on the same messages."""
    t = MailTables(spark, data_dir)
    return jobs.retrain_with_reviews(t.table("corpus_files"), t.table("review_uploads"), t.rules, t.model(),
                                     t.out("retrain_with_reviews"))


def threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missed phishing and false alarms of the stored model at every whole percent of probability."""
    return validation.threshold_tradeoff(_scored_v1(spark, data_dir))


# --------------------------------------------------------------------------
# Campaigns and trends


def phishing_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phishing messages grouped by the addresses and subjects that they share."""
    t = MailTables(spark, data_dir)
    return jobs.phishing_campaigns(t.decoded(bodies=False, label=1), t.out("phishing_campaigns"))


def trusted_sender_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived senders whose domain imitates one that legitimate mail comes from."""
    t = MailTables(spark, data_dir)
    return near_domains.trusted_sender_lookalikes(t.table("corpus_files"), t.table("mbox_messages"))


def lookalike_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts in corpus links that imitate a brand's domain."""
    t = MailTables(spark, data_dir)
    return link_hosts.lookalike_link_hosts(t.decoded(), t.rules)


def spoofed_domain_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages that fail authentication although most mail of their domain passes."""
    t = MailTables(spark, data_dir)
    return jobs.spoofed_domain_messages(t.table("mbox_messages"), t.out("spoofed_domain_messages"))


def contact_impersonation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages that use a known correspondent's name from a domain new to that name."""
    t = MailTables(spark, data_dir)
    return jobs.contact_impersonation(t.table("mbox_messages"), t.out("contact_impersonation"))


def hunt_known_phishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived messages that share a sending address or a link host with confirmed phishing."""
    t = MailTables(spark, data_dir)
    return jobs.hunt_known_phishing(t.decoded(), t.table("mbox_messages"), t.out("hunt_known_phishing"))


def suggest_urgency_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that mark phishing in the corpus, with the phishing that the urgency terms miss."""
    t = MailTables(spark, data_dir)
    return jobs.suggest_urgency_terms(t.decoded(anchors=False), t.rules, t.out("suggest_urgency_terms"))


def sender_reputation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of each sending domain's archived mail that the stored model calls phishing."""
    t = MailTables(spark, data_dir)
    return trends.sender_reputation_trend(trends.monthly_inputs(t.table("mbox_messages"), t.rules), t.model())


def model_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's archived mail lies from what the stored model was scaled on."""
    t = MailTables(spark, data_dir)
    return trends.model_input_drift(trends.monthly_inputs(t.table("mbox_messages"), t.rules), t.model())


# --------------------------------------------------------------------------
# Explanations


def evidence_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.evidence_prompts(MailTables(spark, data_dir).details())


def template_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.template_explanations(MailTables(spark, data_dir).details())


def narrate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return explain.narrate_verdicts(explain.template_explanations(t.details()), t.table("narration_replies"))


def explain_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.explain_verdicts(t.table("corpus_files"), t.rules, t.model(), t.table("narration_replies"),
                                 t.out("explain_verdicts"))


def mailbox_threat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived phishing that the mail provider left outside spam and trash, with evidence and an explanation."""
    t = MailTables(spark, data_dir)
    return jobs.mailbox_threat_report(t.table("mbox_messages"), t.rules, t.model(), t.out("mailbox_threat_report"))["report"]


def generate_narrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A narration of every verdict that restates its evidence; ``explain.generate_narrations`` takes a real generator."""
    return explain.evidence_summaries(MailTables(spark, data_dir).details())


# --------------------------------------------------------------------------
# Streams


def stream_score_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    result = jobs.stream_score_arrivals(spark, table_path(data_dir, "mbox_messages"), t.rules, t.model(),
                                        t.out("stream_score_arrivals", lasting=True))
    return result["scored"]


def stream_triage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MailTables(spark, data_dir)
    return jobs.stream_triage_counts(spark, table_path(data_dir, "mbox_messages"), t.out("stream_triage_counts", lasting=True))
