"""Shared utilities for corpus operators: text column handling, batch sizing and training samples."""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import iter_batch_slices
from rollcall.operators.relational import drop_nulls
from rollcall.session import SETTINGS, configure
from rollcall.sources.scratch import materialize

T = TypeVar("T")

ARROW_BATCH_BYTES = 16 << 20
# Spark sizes Arrow batches by row count by default, which is a poor proxy for the size of documents.
TEXT_SETTINGS = SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply ``TEXT_SETTINGS`` without overriding settings that the user has configured."""
    return configure(spark, TEXT_SETTINGS)


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by the empty string and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def map_texts(
    docs_df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Return a column that applies ``func`` to whole texts, in batches of about ``batch_bytes``."""
    configure_for_text(docs_df.sparkSession)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts, batch_bytes)
            ]
        )

    return F.arrow_udf(apply_in_batches, return_type)(sanitized_text())


def cache_per_worker(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a small object and return a getter for a per-Python-worker copy reused across tasks."""
    # Broadcast variables pickle their class by reference, and executors may not have it installed.
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy() -> T:
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


def sample_labelled_documents(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a materialized training sample of whole texts, as ``draw``, ``label`` and ``text``.

    ``labels_df`` has ``doc_id`` and ``label`` (0 or 1). Rows with a null in either are ignored, and
    multiple labels for one id are averaged. Documents are selected in the pseudo-random order of
    ``draw``, a hash of only the id and seed, subject to ``max_documents`` and ``max_bytes``.
    Duplicates of an already selected text are skipped.
    """
    sampled_labels_df = (
        drop_nulls(labels_df.select("doc_id", F.col("label").cast("double")))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts_df = docs_df.select("doc_id", sanitized_text().alias("text"))
    sample_df = materialize(
        texts_df.join(F.broadcast(sampled_labels_df), "doc_id").select(
            "draw", "label", "text"
        )
    )

    sizes_df = sample_df.groupBy("draw").agg(
        F.sum(F.octet_length("text") + 1), F.min(F.xxhash64("text"))
    )
    draw_by_text_hash, remaining_bytes = {}, max_bytes
    for draw, size, text_hash in sorted(sizes_df.collect()):
        if size <= remaining_bytes and text_hash not in draw_by_text_hash:
            draw_by_text_hash[text_hash] = draw
            remaining_bytes -= size
    selected_draws = pa.table(
        {"draw": pa.array(draw_by_text_hash.values(), pa.int64())}
    )
    return sample_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(selected_draws)),
        "draw",
        "left_semi",
    )


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text``, ``row_key`` and ``document``, a struct of the full input row."""
    document = F.struct(docs_df["*"]).alias("document")
    return docs_df.select("doc_id", "text", row_key().alias("row_key"), document)


def row_key() -> Column:
    """Return a join key that sorts by id, nulls last, and distinguishes texts that share an id."""
    key = F.struct(
        F.isnull("doc_id"), F.coalesce("doc_id", F.lit(0)), F.xxhash64("text")
    )
    # Match the nullable type of a materialized key, so joins need no cast and reuse the partitioning.
    return key.cast("struct<lacks_id: boolean, id: bigint, text_hash: bigint>")
