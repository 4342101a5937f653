"""Test similarity joins against brute-force comparison and estimates against exact counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.operators import estimates, group_patterns, similarity
from rollcall.operators.memberships import access_sets
from rollcall.queries import patterns
from tests.by_hand import edit_distance
from tests.support import bag, create_df, run_reference_sql


def test_edit_distance_join_matches_brute_force_across_lengths(spark):
    rng = random.Random(7)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    limit = similarity.SHORT_TEXT_MAX_LENGTH
    lengths = [1, 2, 3, 9, *range(limit - 2, limit + 4), 90]
    originals = ["".join(rng.choices("ab é😀", k=length)) for length in lengths]
    left, right = (
        [apply_random_edits(text) for text in originals for _ in range(7)]
        for _ in range(2)
    )
    pairs_df = similarity.join_by_edit_distance(
        create_df(spark, "a string", [(text,) for text in [*left, None]]),
        create_df(spark, "b string", [(text,) for text in right]),
    )
    candidate_pairs = ((a, b) for a in left for b in right if abs(len(a) - len(b)) <= 2)
    scored_pairs = ((a, b, edit_distance(a, b)) for a, b in candidate_pairs)
    assert bag(pairs_df) == Counter({pair for pair in scored_pairs if pair[2] <= 2})


@pytest.fixture(scope="module")
def sets() -> dict[str, frozenset[str]]:
    """Generate clusters of similar sets around each size at which the signatures change."""
    rng, unique_sets = random.Random(11), set()
    for size in (4, 5, 6, 9, 10, 24, 26, 30, 140, 155, 190):
        base_elements = rng.sample(range(3 * size), size)
        for _ in range(9):
            retained = rng.sample(base_elements, size - rng.randint(0, size // 5))
            added = rng.sample(range(600), rng.randint(0, 1 + size // 9))
            unique_sets.add(frozenset(retained + added))
    all_sets = sorted(unique_sets, key=sorted)
    rng.shuffle(all_sets)
    return {
        f"s{n}": frozenset(map(str, elements)) for n, elements in enumerate(all_sets)
    }


def brute_force_similar_pairs(
    sets: dict, threshold: Fraction, min_size: int
) -> Counter:
    eligible_sets = sorted((name, s) for name, s in sets.items() if len(s) >= min_size)
    return Counter(
        (name_a, name_b, len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(eligible_sets, 2)
        if len(a & b) >= threshold * len(a | b)
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(Fraction(4, 5), 5), (Fraction(2, 3), 2)]
)
def test_set_similarity_joins_match_brute_force(spark, sets, threshold, min_size):
    rows = [(name, element) for name in sets for element in sets[name]]
    members_df = create_df(spark, "id string, element string", rows + rows[:50])
    sets_df = members_df.groupBy("id").agg(F.collect_set("element").alias("elements"))
    expected = brute_force_similar_pairs(sets, threshold, min_size)
    assert any(jaccard == float(threshold) for *_, jaccard in expected)
    assert (
        bag(similarity.find_similar_small_sets(sets_df, threshold, min_size))
        == expected
    )
    inverted_index_df = members_df.groupBy("element").agg(
        F.collect_set("id").alias("ids")
    )
    pairs_df = similarity.find_similar_large_sets(
        inverted_index_df, threshold, min_size
    )
    assert bag(pairs_df.drop("size_a", "size_b")) == expected


def test_frequent_group_sets_are_capped_at_four_groups(spark):
    groups = [f"g{i:02}" for i in range(30)]
    rows = [(f"u{login}", group) for login in range(5) for group in groups] + [
        ("other", "rare")
    ]
    access_sets_df = access_sets(
        create_df(spark, "login string, member_of string", rows)
    )
    assert bag(group_patterns.find_frequent_group_sets(access_sets_df)) == Counter(
        (",".join(itemset), size, 5, 5 / 6)
        for size in (2, 3, 4)
        for itemset in combinations(groups, size)
    )


@pytest.mark.parametrize("tables", ["sample_folder", "dirty_folder"])
def test_estimated_group_sizes_are_within_tolerance(request, spark, tables):
    folder = request.getfixturevalue(tables)
    query = """
        SELECT group_name, count(*) AS holders
        FROM (SELECT * FROM login_groups UNION SELECT login, group_name FROM update_groups)
        GROUP BY group_name
    """
    exact = dict(bag(run_reference_sql(folder, query)).keys())
    estimated = dict(bag(patterns.approx_group_sizes(spark, folder)).keys())
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)


def test_large_group_estimates_ignore_row_order_and_duplicates(spark):
    members_df = spark.range(200_000).selectExpr(
        "string(id) AS login", "string(int(log2(id + 1))) AS group_name"
    )
    estimated = bag(estimates.estimate_group_sizes(members_df.coalesce(1)))
    assert (
        bag(estimates.estimate_group_sizes(members_df.union(members_df).repartition(5)))
        == estimated
    )
    assert dict(estimated.keys())["16"] == pytest.approx(2**16, rel=0.03)
