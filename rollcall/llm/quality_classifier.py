"""Document quality classifier that uses attention pooling over passages.

Document-level labels do not identify the low-quality passages, so the network learns how to weight
them. Feature extraction and scoring run in the tasks that read the text, without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm.attention import Network, fit_network
from rollcall.llm.batches import Ragged
from rollcall.llm.corpus import sample_labelled_documents, map_texts
from rollcall.llm.passages import NUM_FEATURES, extract_passage_features

TEXT_BATCH_BYTES = 1 << 18


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_bytes: int = 20 << 20,
    steps: int = 800,
    seed: int = 0,
) -> Network:
    """Train the quality model on ``labels`` (``doc_id`` and ``label``, where 1 means good).

    The network is fitted on a sample of whole labelled documents, capped by ``max_documents`` and
    ``max_bytes``. Null labels are ignored. If there are no labels, every score is 0.5.
    """

    def extract_flat_features(texts: pa.Array) -> pa.Array:
        passages = extract_passage_features(texts.to_pylist())
        return Ragged(
            passages.values.ravel(), passages.bounds * NUM_FEATURES
        ).to_arrow()

    sample_df = sample_labelled_documents(docs, labels, max_documents, max_bytes, seed)
    features = map_texts(
        sample_df, extract_flat_features, "array<float>", TEXT_BATCH_BYTES
    ).alias("features")
    examples = sample_df.select("draw", "label", features).toArrow().sort_by("draw")
    flat_features = Ragged.from_arrow(examples["features"].combine_chunks())
    bags = Ragged(
        flat_features.values.reshape(-1, NUM_FEATURES),
        flat_features.bounds // NUM_FEATURES,
    )
    return fit_network(bags, examples["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, model: Network) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher is better. Null text is scored as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.forward(extract_passage_features(texts.to_pylist())).scores
        )

    return docs.withColumn(
        "score", map_texts(docs, score_batch, "double", TEXT_BATCH_BYTES)
    )


def add_attention_weights(docs: DataFrame, model: Network) -> DataFrame:
    """Add an ``attention`` column with the weight of each equal-length passage in the score."""

    def compute_weights(texts: pa.Array) -> pa.Array:
        passages = extract_passage_features(texts.to_pylist())
        attention = model.forward(passages).attention.astype(np.float32)
        return Ragged(attention, passages.bounds).to_arrow()

    return docs.withColumn(
        "attention", map_texts(docs, compute_weights, "array<float>", TEXT_BATCH_BYTES)
    )
