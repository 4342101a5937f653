"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often names a group, so a naive classifier learns to flag the identity term itself. To
counter this, identity terms in the labelled sentences are swapped and the squared logit difference
is added to the loss (counterfactual logit pairing; Garg et al., 2019). The model is a sparse
logistic regression on words, stems and bigrams. Its weights are non-negative, so padding a toxic
text with benign content cannot lower its score.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import Ragged
from rollcall.llm.corpus import sample_labelled_documents, map_texts
from rollcall.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from rollcall.llm.optimisation import Adam, sigmoid
from rollcall.llm.term_features import (
    get_feature_indices,
    hash_terms,
    sum_feature_weights,
)
from rollcall.sources.scratch import materialize

TEXT_BATCH_BYTES = 1 << 20
CANDIDATES_PER_TERM = 32
# Critical value of the likelihood-ratio test for association with toxicity, at p = 0.001.
MIN_LIKELIHOOD_RATIO = 10.8


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sampling limits.

    ``fairness`` scales the counterfactual penalty, ``sparsity`` scales weight regularisation, and
    ``toxic_weight`` is the class weight of toxic examples relative to non-toxic ones. The model is
    fitted on a sample of whole labelled documents capped by ``max_documents`` and ``max_bytes``,
    and on counterfactuals of up to ``max_sentences`` of their sentences. ``max_terms`` caps the
    vocabulary size.
    """

    fairness: float = 1.0
    sparsity: float = 1.0
    toxic_weight: float = 3.0
    identity_terms: Sequence[str] = IDENTITY_TERMS
    max_documents: int = 40_000
    max_bytes: int = 128 << 20
    max_sentences: int = 10_000
    max_terms: int = 4_096
    steps: int = 400
    seed: int = 0


class ToxicityModel(NamedTuple):
    """A fitted model: the hashes of the selected terms, their feature weights and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                sum_feature_weights(
                    get_feature_indices(texts, self.terms), self.weights
                )
                + self.bias
            )
        )


class _TrainingExamples(NamedTuple):
    """Distinct feature lists, each with its counts of toxic and non-toxic texts."""

    features: Ragged
    toxic: np.ndarray
    harmless: np.ndarray


class _CounterfactualSwaps(NamedTuple):
    """The features that each distinct swap adds and removes, and how often it occurs."""

    gained: Ragged
    lost: Ragged
    counts: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``docs`` and ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

    Null labels are ignored. If there are no toxic examples, no text is scored as toxic.
    """
    sample = sample_labelled_documents(
        docs, labels, config.max_documents, config.max_bytes, config.seed
    )
    swapper = IdentityTermSwapper(config.identity_terms)
    ratios_by_term = _select_predictive_terms(sample, config.max_terms)
    terms = np.array(list(ratios_by_term), np.int64)

    examples = _count_by_class(
        sample.select(_extract_features(sample, terms).alias("key"), "label")
    )
    weights, bias = _fit_weights(
        _TrainingExamples(*_fetch(examples)),
        _CounterfactualSwaps(
            *_fetch(
                _count_counterfactual_swaps(
                    sample, terms, swapper, config.max_sentences
                )
            )
        ),
        np.ravel(list(ratios_by_term.values())),
        config,
    )
    weights_by_term = weights.reshape(-1, 2)
    is_nonzero = weights_by_term.any(axis=1)
    return ToxicityModel(terms[is_nonzero], weights_by_term[is_nonzero].ravel(), bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column in [0, 1]. Null or empty texts get the model's minimum score."""
    return docs.withColumn(
        "score", map_texts(docs, model.scores, "double", TEXT_BATCH_BYTES)
    )


def _extract_features(docs: DataFrame, terms: np.ndarray) -> Column:
    def featurise_batch(batch: pa.Array) -> pa.Array:
        return get_feature_indices(batch, terms).to_arrow()

    return map_texts(docs, featurise_batch, "array<int>", TEXT_BATCH_BYTES)


def _count_by_class(df: DataFrame) -> DataFrame:
    """Count the toxic and non-toxic rows for each ``key``."""
    return df.groupBy("key").agg(F.sum("label"), F.sum(1 - F.col("label")))


def _fetch(counts: DataFrame) -> list[Ragged | np.ndarray]:
    """Collect the sample's counts to the driver as column arrays, in deterministic row order."""
    columns = (
        column.combine_chunks() for column in counts.orderBy(1, 2).toArrow().columns
    )
    return [
        Ragged.from_arrow(c) if pa.types.is_list(c.type) else c.to_numpy()
        for c in columns
    ]


def _select_predictive_terms(
    sample: DataFrame, max_terms: int
) -> dict[int, np.ndarray]:
    """Map the terms most associated with toxicity to the likelihood ratios of their two features."""
    terms = map_texts(
        sample,
        lambda batch: hash_terms(batch).to_arrow(),
        "array<long>",
        TEXT_BATCH_BYTES,
    )
    toxic_terms = sample.filter("label > 0").select(
        F.explode(F.array_distinct(terms)).alias("term")
    )
    frequent_terms = (
        toxic_terms.groupBy("term")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "term")
    )
    candidates = (
        frequent_terms.limit(CANDIDATES_PER_TERM * max_terms)
        .toArrow()["term"]
        .to_numpy()
    )
    if not len(candidates):
        return {}

    # Append the sentinel feature -1 to every text, so its counts are the sample's class totals.
    features = F.explode(F.array_append(_extract_features(sample, candidates), -1))
    feature_indices, *class_counts = _fetch(
        _count_by_class(sample.select(features.alias("key"), "label"))
    )
    counts = np.column_stack(class_counts)
    ratios = np.zeros((len(candidates), 2))
    ratios.flat[feature_indices[1:]] = _compute_likelihood_ratios(
        counts[1:], totals=counts[0]
    )
    top_indices = np.argsort(-ratios.max(axis=1), kind="stable")[:max_terms]
    return {
        int(candidates[i]): ratios[i]
        for i in top_indices
        if ratios[i].max() >= MIN_LIKELIHOOD_RATIO
    }


def _compute_likelihood_ratios(
    feature_counts: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each feature's likelihood-ratio (G-test) statistic, or 0 if it skews non-toxic."""
    observed = np.stack([feature_counts, totals - feature_counts])
    expected = observed.sum(axis=2, keepdims=True) * totals / totals.sum()
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 2)) * (ratios[0, :, 0] > 1)


def _count_counterfactual_swaps(
    sample: DataFrame,
    terms: np.ndarray,
    swapper: IdentityTermSwapper,
    max_sentences: int,
) -> DataFrame:
    """Count the feature diffs from swaps in up to ``max_sentences`` sentences with identity terms."""
    index_list_type = pa.list_(pa.int32())
    arrow_type = pa.list_(
        pa.struct({"gained": index_list_type, "lost": index_list_type})
    )

    def diff_features(sentences: pa.Array) -> pa.Array:
        variant_groups = [
            [text, *swapper.counterfactuals(text)] for text in sentences.to_pylist()
        ]
        features = get_feature_indices(
            [text for group in variant_groups for text in group], terms
        ).lists()
        feature_sets = (
            [set(next(features).tolist()) for _ in group] for group in variant_groups
        )
        diffs = [
            [(sorted(new - old), sorted(old - new)) for new in swapped]
            for old, *swapped in feature_sets
        ]
        return pa.array(diffs, arrow_type)

    identity_sentences = map_texts(
        sample, swapper.sentences_with_terms, "array<string>", TEXT_BATCH_BYTES
    )
    sentences = materialize(
        sample.select(F.explode(identity_sentences).alias("text")).distinct()
    )
    smallest_hashes = (
        sentences.select(F.xxhash64("text").alias("draw"))
        .orderBy("draw")
        .limit(max_sentences)
    )
    sampled_sentences = sentences.filter(
        F.xxhash64("text") <= F.lit(smallest_hashes.agg(F.max("draw")).first()[0])
    )
    return_type = "array<struct<gained: array<int>, lost: array<int>>>"
    swaps = sampled_sentences.select(
        F.inline(
            map_texts(
                sampled_sentences, diff_features, return_type, TEXT_BATCH_BYTES // 8
            )
        )
    )
    return swaps.groupBy("gained", "lost").count()


def _fit_weights(
    examples: _TrainingExamples,
    swaps: _CounterfactualSwaps,
    likelihood_ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Features with higher likelihood ratios are regularised less."""
    weights = np.zeros(len(likelihood_ratios))
    bias = np.zeros(1)
    penalties = (
        config.sparsity
        * MIN_LIKELIHOOD_RATIO
        / np.maximum(likelihood_ratios, MIN_LIKELIHOOD_RATIO)
    )
    upper_bounds = np.where(likelihood_ratios >= MIN_LIKELIHOOD_RATIO, np.inf, 0)
    weighted_toxic = config.toxic_weight * examples.toxic
    example_weights = weighted_toxic + examples.harmless
    swap_weights = (
        config.fairness
        * example_weights.sum()
        * swaps.counts
        / max(swaps.counts.sum(), 1)
    )

    def scatter_add(indices: Ragged, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            indices.values, np.repeat(row_values, indices.lengths()), len(weights)
        )

    optimiser = Adam([weights, bias], rate=0.3, steps=config.steps)
    for _ in range(config.steps):
        errors = (
            example_weights
            * sigmoid(sum_feature_weights(examples.features, weights) + bias)
            - weighted_toxic
        )
        swap_grads = (
            2
            * swap_weights
            * (
                sum_feature_weights(swaps.gained, weights)
                - sum_feature_weights(swaps.lost, weights)
            )
        )
        fairness_grads = scatter_add(swaps.gained, swap_grads) - scatter_add(
            swaps.lost, swap_grads
        )
        weight_grads = (
            scatter_add(examples.features, errors)
            + fairness_grads
            + penalties * (1 + weights)
        )
        # A pseudo-observation with no features and a soft label of 0.1 keeps the bias finite.
        optimiser.step([weight_grads, errors.sum() + sigmoid(bias) - 0.1])
        weights.clip(0, upper_bounds, out=weights)
    return weights, float(bias[0])
