import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.expressions import binomial_lower_tail
from rollcall.llm.quality_rules import (
    calibrate_cutoffs,
    drop_low_quality,
    evaluate_quality_rules,
    compute_quality_metrics,
)
from tests.llm.brute_force import quality_counts
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    make_labels_df,
    random_text,
    uses_python_udf,
)
from tests.support import create_df, read_table

# Language -> (number of labelled documents, typical symbols per 100 words in a good document).
STRATA = {"prose": (900, 2), "code": (900, 40), None: (900, 2), "rare": (30, 2)}


def generate_labelled_strata(seed: int) -> list[tuple]:
    """Generate (id, text, lang, label) rows. Bad texts have more symbols, but the classes overlap."""
    rng, rows = random.Random(seed), []
    for lang, (count, typical_symbols) in STRATA.items():
        for i in range(count):
            label = int(i % 3 > 0)
            num_symbols = round(
                typical_symbols * (1 if label else 6) * rng.lognormvariate(0, 0.4)
            )
            rows.append(
                (
                    len(rows),
                    random_text(rng.random(), 100) + "#" * num_symbols,
                    lang,
                    label,
                )
            )
    return rows


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "c\n",
        "\n",
        "\r\n",
        " \t",
        "#",
        "<é>",
        "\u00a0",
        "🙂 ",
        "\x0b",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(250)]
    rows += [
        (300, "a a a"),
        (301, "a a a a"),
        (302, "same " * 100_000),
        *EDGE_CASE_ROWS,
    ]
    metrics_df = compute_quality_metrics(make_documents_df(spark, rows))
    assert not uses_python_udf(metrics_df)
    actual_rows = metrics_df.collect()
    assert len(actual_rows) == len(rows)
    for row in actual_rows:
        assert quality_counts(row.text).items() <= row.asDict().items()


def test_binomial_tails_are_exact(spark):
    cases = [
        (0, 1),
        (0, 150),
        (1, 21),
        (3, 400),
        (30, 1000),
        (420, 9000),
        (5, 100),
        (0, 0),
    ]
    tails_df = create_df(spark, "k bigint, n bigint", cases).select(
        "k", "n", binomial_lower_tail(F.col("k"), F.col("n"), F.lit(0.05))
    )
    for k, n, tail in tails_df.collect():
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(exact) if 20 * k < n else 1, rel=1e-9)


def test_cutoffs_differ_by_stratum_and_bound_false_rejections_on_unseen_data(spark):
    schema = "doc_id bigint, text string, lang string, label bigint"
    calibration_df, test_df = (
        create_df(spark, schema, generate_labelled_strata(seed)) for seed in (1, 2)
    )
    cutoffs_df = calibrate_cutoffs(
        compute_quality_metrics(calibration_df), calibration_df
    )
    symbol_cutoffs = {
        row.stratum: row for row in cutoffs_df.filter("rule = 'symbols'").collect()
    }
    assert symbol_cutoffs.keys() == {"prose", "code", ""}
    assert symbol_cutoffs["code"].cutoff > 10 * symbol_cutoffs["prose"].cutoff
    assert all(row.p_value <= 0.05 / (4 * 7 * 7) for row in symbol_cutoffs.values())

    evaluated_df = evaluate_quality_rules(compute_quality_metrics(test_df), cutoffs_df)
    assert not uses_python_udf(evaluated_df)
    rates_df = evaluated_df.groupBy("lang", "label").agg(
        F.avg((~F.col("kept")).cast("int"))
    )
    for lang, label, reject_rate in rates_df.collect():
        assert (
            reject_rate == 0
            if lang == "rare"
            else reject_rate <= 0.05 if label else reject_rate > 0.8
        )


def test_calibration_deduplicates_labelled_texts(spark):
    rows = [(n, random_text(1, 100) + "#" * (n % 2 * 90)) for n in range(2000)]
    labels_df = make_labels_df(spark, [(n, 1 - n % 2) for n in range(2000)])
    assert calibrate_cutoffs(
        compute_quality_metrics(make_documents_df(spark, rows)), labels_df
    ).isEmpty()


def test_drops_low_quality_and_keeps_good_texts_in_sample_corpus(spark, sample_folder):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(sample_folder, "labels")
    }
    rows = queries.quality_verdicts(spark, sample_folder).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_falls_back_to_base_rules_without_enough_labels(spark, odd_docs, no_docs):
    labels_df = make_labels_df(spark, [(6, 1), (6, 0), (None, 1), (8, None), (99, 0)])
    filtered_df = drop_low_quality(odd_docs, labels_df)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_ids_and_texts(filtered_df) == Counter(
        row for row in EDGE_CASE_ROWS if not quality_counts(row[1])["base_failed"]
    )
    assert drop_low_quality(no_docs, make_labels_df(spark, [])).isEmpty()
