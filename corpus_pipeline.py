"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontamination import drop_contaminated
from rollcall.llm.pii import redact_pii, train_span_classifier
from rollcall.llm.quality_rules import drop_low_quality
from rollcall.llm.queries import (
    SIMHASH_CONFIG,
    load_documents,
    load_labels,
    table,
    summarize_tokens,
)
from rollcall.llm.simhash import drop_near_duplicates
from rollcall.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base or calibrated rules, including null and empty texts."""
    return drop_low_quality(docs, load_labels(spark, sf_dir, "quality"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SIMHASH_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    redacted = redact_pii(docs, train_span_classifier(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with hashes of the ids and decoded text. Null text has no ids."""
    return summarize_tokens(docs, with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("bpe_encoding_and_decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
