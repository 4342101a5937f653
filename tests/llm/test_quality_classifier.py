import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.attention import Network
from rollcall.llm.batches import Ragged
from rollcall.llm.corpus import sample_labelled_documents
from rollcall.llm.passages import extract_passage_features
from rollcall.llm.quality_classifier import (
    score_quality,
    train_quality_model,
    add_attention_weights,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_text,
)
from tests.support import bag, read_table

# Synthetic, deliberately corrupted text.
SPAM_TEXT = " BUY$$$ NOW!!! ###" * 20


@pytest.fixture(scope="module")
def model(spark) -> Network:
    """Train a model on long documents, half of which contain one spam passage."""
    rows = [
        (n, f"{random_text(n, 5 * n)}{SPAM_TEXT * (n % 2)} {random_text(n + 999, 400)}")
        for n in range(120)
    ]
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(120)])
    return train_quality_model(make_documents_df(spark, rows), labels_df, steps=200)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(rng.normal(0, 0.5, w.shape) for w in Network.untrained(5, rng)))
    bags = Ragged(rng.normal(size=(9, 5)), np.array([0, 1, 4, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, perturbation: np.ndarray) -> float:
        scores = (
            network._replace(**{name: getattr(network, name) + perturbation})
            .forward(bags)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in network.gradient(bags, labels)._asdict().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), 1e-4)


def test_attention_detects_spam_passage_at_end_of_long_text(spark, model):
    docs_df = make_documents_df(
        spark, [(1, random_text(-1, 1500)), (2, random_text(-1, 1500) + SPAM_TEXT)]
    )
    clean_row, spam_row = (
        add_attention_weights(score_quality(docs_df, model), model)
        .orderBy("doc_id")
        .collect()
    )
    assert clean_row.score > 0.9 > 0.1 > spam_row.score
    assert sum(spam_row.attention) == pytest.approx(1, abs=1e-4)
    assert spam_row.attention[-1] > 0.5


def test_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    unbatched_features = np.concatenate(
        [extract_passage_features([text]).values for text in texts]
    )
    assert (extract_passage_features(texts).values == unbatched_features).all()


def test_holdout_accuracy_on_sample_corpus(spark, sample_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_folder, "labels")
    }
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.96


def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs, no_docs):
    labels_df = make_labels_df(
        spark, [(1, 0), (6, 1), (6, 1), (8, 0), (8, 1), (None, 1), (5, None)]
    )
    rows = score_quality(
        odd_docs, train_quality_model(odd_docs, labels_df, steps=20)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({round(row.score, 9) for row in rows if not row.text}) == 1

    untrained_model = train_quality_model(no_docs, labels_df)
    assert bag(score_quality(odd_docs, untrained_model).select("score")) == {
        (0.5,): len(EDGE_CASE_ROWS)
    }
    assert score_quality(no_docs, untrained_model).collect() == []


def test_training_sample_respects_limits_and_ignores_row_order(spark):
    docs_df = make_documents_df(spark, [(n, f"{n % 50:099}") for n in range(100)])
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    assert (
        sample_labelled_documents(docs_df, labels_df, 100, 10**6, seed=0).count() == 50
    )
    assert (
        5
        < sample_labelled_documents(docs_df, labels_df, 10, 10**6, seed=0).count()
        <= 10
    )
    sample = bag(sample_labelled_documents(docs_df, labels_df, 100, 750, seed=0))
    assert len(sample) == 7
    assert (
        bag(
            sample_labelled_documents(
                docs_df.orderBy(F.rand(1)), labels_df, 100, 750, seed=0
            )
        )
        == sample
    )
