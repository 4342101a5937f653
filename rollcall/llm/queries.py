"""Queries that run each corpus operator on a directory of tables and return comparable results."""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import bpe, quality_rules
from rollcall.llm.batches import Ragged
from rollcall.llm.corpus import configure_for_text, sanitized_text
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.pii import find_pii, train_span_classifier
from rollcall.llm.pii_labelers import DETECTORS
from rollcall.llm.quality_classifier import score_quality, train_quality_model
from rollcall.llm.sharding import assign_shards
from rollcall.llm.simhash import SimHashConfig, cluster_near_duplicates
from rollcall.llm.token_files import read_token_files, write_token_files
from rollcall.llm.toxicity import score_toxicity, train_toxicity_model
from rollcall.session import estimate_size_bytes
from rollcall.sources.scratch import materialize, new_scratch_path

# Minimum split size that Spark assigns to a file scan task.
SCAN_TASK_BYTES = 4 << 20
NUM_SHARDS = 16
SIMHASH_CONFIG = SimHashConfig(shingle_words=4, max_distance=4)
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
NUM_FOLDS = 5
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_for_text(spark).read.parquet(f"{data_dir}/{name}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if the scan is too small to use all cores."""
    docs = table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * SCAN_TASK_BYTES
        else docs
    )


def load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased to ``label``, from the ``labels`` table."""
    return table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, co-locating identical texts."""
    docs = table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(sanitized_text())
    )
    return assign_shards(docs, NUM_SHARDS, keep=["text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(null) AS grown_shard",
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        load_documents(spark, data_dir), SIMHASH_CONFIG
    )
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its similarity."""
    return find_contamination(
        load_documents(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return summarize_tokens(load_documents(spark, data_dir), with_ids=False)


def summarize_tokens(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``, optionally ``ids``."""
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

    @F.arrow_udf(f"{schema}, ids array<int>" if with_ids else schema)
    def compute_digests(tokens: pa.Array) -> pa.Array:
        ids = Ragged.from_arrow(tokens.field("ids"))
        decoded = Ragged.from_bytes(tokens.field("decoded"))
        fields = {
            "n_tokens": ids.lengths(),
            "ids_sha256": [
                sha256(token_ids.astype("<u4")).hexdigest() for token_ids in ids.lists()
            ],
            "decoded_sha256": [
                sha256(text_bytes).hexdigest() for text_bytes in decoded.lists()
            ],
        }
        if with_ids:
            fields["ids"] = tokens.field("ids")
        return pa.record_batch(fields).to_struct_array()

    encoded_df = bpe.encode_and_decode(
        docs, bpe.Vocabulary.from_file(resolve_tokenizer_path())
    )
    return encoded_df.select("doc_id", compute_digests("tokens").alias("found")).select(
        "doc_id", "found.*"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the ids from training."""
    docs = load_documents(spark, data_dir)
    model = train_quality_model(
        docs, load_labels(spark, data_dir, "quality").filter(~_is_held_out())
    )
    return _with_prediction(score_quality(docs, model), QUALITY_THRESHOLD)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load_documents(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *(
            count_base_spans(detector.kind)
            for detector in DETECTORS
            if detector.is_base
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and the results of quality rules calibrated per language."""
    docs = load_documents(spark, data_dir).select("doc_id", "text", "lang")
    metrics_df = materialize(quality_rules.compute_quality_metrics(docs).drop("text"))
    cutoffs = quality_rules.calibrate_cutoffs(
        metrics_df, load_labels(spark, data_dir, "quality")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    evaluated_df = quality_rules.evaluate_quality_rules(metrics_df, cutoffs)
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one fifth of the ids from training."""
    docs = load_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, load_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    )
    return _with_prediction(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = new_scratch_path(spark)
    write_token_files(
        table(spark, data_dir, "documents"),
        output_path,
        resolve_tokenizer_path(),
        EOS_TOKEN_ID,
    )
    return read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
