import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries, words
from rollcall.llm.alignment import align
from rollcall.llm.batches import Ragged
from rollcall.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import longest_common_run, smith_waterman
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import bag, create_df, read_table

ITEM_SCHEMA = "item_id bigint, text string"
sequences = st.lists(st.integers(0, 3), max_size=12)


def apply_random_edits(
    item: list[str], edit_rate: float, rng: random.Random
) -> list[str]:
    """Substitute, delete or insert after each word with probability ``edit_rate``."""
    edits = (
        (
            rng.choice([["other"], [], [word, "extra"]])
            if rng.random() < edit_rate
            else [word]
        )
        for word in item
    )
    return [word for replacement in edits for word in replacement]


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=5))
def test_alignments_match_brute_force(pairs):
    alignments = align(*(Ragged.from_lists(side) for side in zip(*pairs)))
    for (item, passage), score, start, stop, run_length in zip(pairs, *alignments):
        assert run_length == longest_common_run(item, passage)
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage[start:stop])
        )


@given(st.lists(st.text("aAbéÉ1 .,’\n東", max_size=20), max_size=5))
def test_word_hashes_are_consistent_and_collision_free(texts):
    tokenized = [re.findall("東|[abé1]+", text.lower()) for text in texts]
    hashes = words.hash_words(texts)
    assert hashes.lengths().tolist() == [len(tokens) for tokens in tokenized]
    pairs = set(zip((word for tokens in tokenized for word in tokens), hashes.values))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_word_hashes_are_position_independent_in_long_text():
    text = random_text(1, 1000)
    single = words.hash_words([text])
    repeated = words.hash_words([f"{text} " * 80])
    assert (repeated.values == np.tile(single.values, 80)).all()


def test_rare_seed_search_matches_exhaustive_alignment(spark):
    rng = random.Random(1)
    vocabulary = random_text(0, 12).split()
    items = {
        n: rng.choices(vocabulary, k=length)
        for n, length in enumerate([9, 14, 20, 35, 64])
    }
    texts = {}
    for doc_id in range(150):
        edited_item = apply_random_edits(items[doc_id % 5], rng.uniform(0, 0.5), rng)
        filler = rng.choices(vocabulary, k=rng.randrange(200))
        offset = rng.randint(0, len(filler))
        texts[doc_id] = filler[:offset] + edited_item + filler[offset:]
    scores = {(d, i): smith_waterman(items[i], texts[d]) for d in texts for i in items}
    expected = {
        (d, i, score)
        for (d, i), score in scores.items()
        if score >= max(16, math.ceil(6 * len(items[i]) / 5))
        or longest_common_run(items[i], texts[d]) >= 13
    }

    docs_df = make_documents_df(
        spark, [(n, " ".join(text)) for n, text in texts.items()]
    )
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(n, " ".join(item)) for n, item in items.items()]
    )
    assert 40 < len(expected) < 140
    assert (
        set(
            bag(find_contamination(docs_df, benchmark_df)["doc_id", "item_id", "score"])
        )
        == expected
    )


def test_locates_matches_regardless_of_frequency(spark):
    item = random_text(1, 30)
    boilerplate = random_text(2, 7)
    reformatted_item = ", ".join(item.upper().split())
    rows = [
        (n, f"{random_text(n + 9, 300)} {reformatted_item}! {random_text(n + 999, 5)}")
        for n in range(100)
    ]
    rows += [(n, f"{boilerplate} {random_text(n, 50)}") for n in range(100, 150)]
    benchmark_df = create_df(spark, ITEM_SCHEMA, [(1, f"{item} {boilerplate}")])
    matches_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert bag(matches_df) == Counter((n, 1, 60, 30 / 37, 300, 330) for n in range(100))


def test_finds_all_excerpts_even_with_frequent_ngrams(spark):
    items = {1: random_text(1, 150).split(), 2: random_text(2, 64).split()}
    excerpts = [(1, start, size) for start in range(138) for size in (12, 13)] + [
        (2, 20, 13)
    ] * 30
    rows = [
        (n, " ".join(["0", *items[item_id][start : start + size], "0"]))
        for n, (item_id, start, size) in enumerate(excerpts)
    ]
    benchmark_df = create_df(
        spark, ITEM_SCHEMA, [(n, " ".join(item)) for n, item in items.items()]
    )
    matches_df = find_contamination(make_documents_df(spark, rows), benchmark_df)
    assert bag(matches_df["doc_id", "item_id", "start_word", "end_word"]) == Counter(
        (n, item_id, 1, 14)
        for n, (item_id, _, size) in enumerate(excerpts)
        if size == 13
    )


@pytest.mark.parametrize("length", [2, 33])
def test_rejects_excerpt_length_that_seeds_could_miss(length):
    with pytest.raises(ValueError, match="excerpt_words"):
        ContaminationRule(excerpt_words=length)


def test_sample_corpus_has_no_false_positives_or_negatives(spark, sample_folder):
    def normalize_texts(rows: list[dict], id_column: str) -> dict[int, str]:
        return {
            row[id_column]: " ".join(re.findall(r"\w+", row["text"].lower()))
            for row in rows
        }

    texts = normalize_texts(read_table(sample_folder, "documents"), "doc_id")
    items = normalize_texts(read_table(sample_folder, "benchmark"), "item_id")
    expected = {(d, i) for d in texts for i in items if items[i] in texts[d]}
    assert expected
    assert (
        set(bag(queries.benchmark_copies(spark, sample_folder)["doc_id", "item_id"]))
        == expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    tail_excerpt = " ".join(random_text(11, 60_000).split()[59_000:59_040])
    long_item = f"{random_text(20, 500)} {random_text(9, 90)} {random_text(21, 500)}"
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, tail_excerpt),
        (4, tail_excerpt),
        (None, long_item),
    ]
    benchmark_df = create_df(spark, ITEM_SCHEMA, [*items, (5, random_text(10, 20))])

    matches_df = find_contamination(odd_docs, benchmark_df)["doc_id", "item_id"]
    assert bag(matches_df) == Counter([(-11, 4), (8, None), (None, 5)])
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    dropped_rows = [
        (-11, random_text(11, 60_000)),
        (8, random_text(9, 90)),
        (None, random_text(10, 80)),
    ]
    assert clean_df.dtypes == odd_docs.dtypes
    assert collect_ids_and_texts(clean_df) == Counter(EDGE_CASE_ROWS) - Counter(
        dropped_rows
    )


def test_empty_inputs_return_no_matches(spark, odd_docs, no_docs):
    assert find_contamination(odd_docs, create_df(spark, ITEM_SCHEMA, [])).isEmpty()
    assert find_contamination(
        no_docs, create_df(spark, ITEM_SCHEMA, [(1, random_text(1, 20))])
    ).isEmpty()
