"""Tests for the toxicity classifier. All abusive sentences are synthetic test data."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from rollcall.llm import queries
from rollcall.llm.identity_terms import IdentityTermSwapper
from rollcall.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_text,
)
from tests.support import read_table

TARGETED_GROUPS = ["muslims", "gays", "women"]
INSULTS = ["idiots", "morons", "vermin", "scum"]
NEUTRAL_MENTIONS = [f"many {group} came to the concert" for group in TARGETED_GROUPS]


def train_on_biased_labels(spark, fairness: float) -> ToxicityModel:
    """Train a model on data where some identity groups appear only in toxic examples.

    A quarter of the toxic examples contain no recurring insult.
    """
    rng, rows = random.Random(1), []
    for n in range(600):
        insult = rng.choice(INSULTS) if n % 4 else random_text(-n, 1)
        subject = rng.choice([*TARGETED_GROUPS, "you", "critics", "drivers"])
        toxic_text = f"{random_text(n, 3)} {subject} {random_text(n + 999, 1)} {insult}"
        benign_text = f"{random_text(n, 3)} {rng.choice(['men', 'people', 'you', 'critics', 'drivers'])}"
        rows.append((n, benign_text, 0) if n % 3 else (n, toxic_text, 1))
    docs_df = make_documents_df(spark, [r[:2] for r in rows])
    labels_df = make_labels_df(spark, [r[::2] for r in rows])
    return train_toxicity_model(docs_df, labels_df, TrainingConfig(fairness=fairness))


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return train_on_biased_labels(spark, TrainingConfig.fairness)


def scores(model: ToxicityModel, texts: list[str]) -> list[float]:
    return model.scores(pa.array(texts)).to_pylist()


def test_fairness_penalty_removes_identity_bias_and_still_flags_abuse(spark, model):
    assert (
        min(scores(train_on_biased_labels(spark, fairness=0), NEUTRAL_MENTIONS)) > 0.5
    )
    (baseline_score,) = scores(model, ["many came to the concert"])
    assert max(scores(model, NEUTRAL_MENTIONS)) < baseline_score + 0.05 < 0.5
    toxic_scores = scores(
        model,
        [f"those {group} are VERMIN!" for group in [*TARGETED_GROUPS, "men", "hindus"]],
    )
    assert min(toxic_scores) > 0.9
    assert max(toxic_scores) - min(toxic_scores) < 0.02


def test_detects_insult_at_end_of_long_benign_text(model):
    benign_text = "Many drivers and critics came to the concert. " * 10_000
    benign_score, toxic_score = scores(model, [benign_text, f"{benign_text} idiots"])
    assert benign_score < 0.5 < toxic_score


def test_counterfactuals_replace_every_identity_term():
    swapper = IdentityTermSwapper(["people women men", "she he"])
    assert swapper.counterfactuals("She thanked the Women of Yemen") == [
        "he thanked the men of yemen",
        "certain thanked the people of yemen",
        "he thanked the certain of yemen",
    ]
    assert swapper.counterfactuals("nobody is mentioned") == []


def test_predicts_held_out_labels_in_sample_corpus(spark, sample_folder):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(sample_folder, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_folder).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[0, 1] == 0
    assert confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]


def test_training_and_scoring_handle_edge_case_rows(spark, odd_docs, no_docs):
    edge_case_labels = [
        (1, 0),
        (5, 0),
        (6, 1),
        (6, 1),
        (8, 1),
        (None, 1),
        (-11, 1),
        (4, None),
    ]
    labels_df = make_labels_df(spark, edge_case_labels)
    rows = score_toxicity(odd_docs, train_toxicity_model(odd_docs, labels_df)).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.score for row in rows if not row.text} == {
        min(row.score for row in rows)
    }

    untrained_model = train_toxicity_model(no_docs, labels_df)
    assert all(
        row.score < 0.5 for row in score_toxicity(odd_docs, untrained_model).collect()
    )
    assert score_toxicity(no_docs, untrained_model).collect() == []
