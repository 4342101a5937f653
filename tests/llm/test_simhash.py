import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollcall.llm import queries
from rollcall.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
    compute_fingerprint,
    cluster_near_duplicates,
)
from rollcall.llm.vantage_trees import Search, ShardTree, label_connected_components
from tests.llm import brute_force
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    random_text,
)
from tests.support import bag, create_df, read_table


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, each with a neighbor within six bits, and one dense cluster."""
    rng = random.Random(seed)

    def flip_random_bits(fingerprint: int, bit_positions: range) -> int:
        return fingerprint ^ sum(
            1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6))
        )

    fingerprints = [rng.getrandbits(64) for _ in range(1500)]
    fingerprints += [
        flip_random_bits(fingerprint, range(64)) for fingerprint in fingerprints
    ]
    fingerprints += [flip_random_bits(0, range(0, 64, 3)) for _ in range(1500)]
    return np.array(list(set(fingerprints)), np.uint64)


@given(st.text("abAB É\t\n\x0b\x1c\x85\u00a0", max_size=40), st.integers(1, 5))
def test_fingerprints_match_brute_force(text, shingle_words):
    assert compute_fingerprint(text.encode(), shingle_words) == brute_force.simhash(
        text, shingle_words
    )


@pytest.mark.parametrize(
    ("max_distance", "trees"), [(4, None), (4, 1), (3, None), (6, 2), (1, 2)]
)
def test_sharded_search_finds_exactly_the_pairs_within_max_distance(
    max_distance, trees
):
    fingerprints = generate_clustered_fingerprints(max_distance)
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for search in Search.forest(max_distance, trees):
        shards = dict(
            ShardTree.fit(search, fingerprints[:100], per_shard=32, first=0).route(
                fingerprints
            )
        )
        assert len(shards) > 3
        assert sum(len(members.residents) for members in shards.values()) == len(
            fingerprints
        )
        for members in shards.values():
            for left, right in search.pairs(fingerprints, members):
                adjacency[left, right] = adjacency[right, left] = True
    assert (
        adjacency
        == (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance)
    ).all()


def test_triangle_inequality_prunes_most_shards():
    fingerprints = np.random.default_rng(0).integers(
        1 << 64, size=20_000, dtype=np.uint64
    )
    tree = ShardTree.fit(
        Search.forest(4)[0], fingerprints[:6400], per_shard=32, first=0
    )
    shards = dict(tree.route(fingerprints))
    assert len(shards) > 200
    assert sum(len(members.visitors) for members in shards.values()) < 8 * len(
        fingerprints
    )


def test_long_chain_forms_one_connected_component():
    chain = np.random.default_rng(0).permutation(5000)
    assert not label_connected_components(
        5000, iter([np.stack([chain[1:], chain[:-1]])])
    ).any()


def test_dense_cluster_produces_linear_edge_count(spark):
    rows = [
        (1 << high_bit | 1 << low_bit,)
        for high_bit in range(63)
        for low_bit in range(high_bit)
    ]
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", rows), len(rows), SimHashConfig()
    )
    assert len(rows) - 1 <= edges_df.count() <= 3 * len(rows)


def test_sample_corpus_clusters_match_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    rows = read_table(folder, "documents")
    fingerprints = {row["doc_id"]: brute_force.simhash(row["text"]) for row in rows}
    expected_clusters = brute_force.label_simhash_clusters(fingerprints, 4)
    assert bag(queries.simhash_classes(spark, folder)) == Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", expected_clusters[doc_id])
        for doc_id in fingerprints
    )


def test_near_duplicates_cluster_transitively_across_shards(spark):
    words = random_text(1, 500).split()
    rows = [(900 - n, " ".join(words[n : n + 200])) for n in range(300)]
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in rows}
    expected_clusters = brute_force.label_simhash_clusters(fingerprints, 4)
    assert 1 < len(set(expected_clusters.values())) < 100
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), SimHashConfig(shard_size=20)
    )
    assert set(bag(clusters_df.drop("fingerprint"))) == expected_clusters.items()


def test_clusters_edge_case_rows(odd_docs):
    assert bag(cluster_near_duplicates(odd_docs).drop("fingerprint")) == Counter(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (None, 1),
            (4, 4),
            (5, 5),
            (6, 6),
            (6, 6),
            (7, 6),
            (8, 8),
            (8, 8),
        ]
        + [(None, None), (-11, -11), (2**62, 2**62)]
    )


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    dropped_rows = {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (7, random_text(6, 120)),
        (None, None),
    }
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_ids_and_texts(deduplicated_df) == Counter(
        set(EDGE_CASE_ROWS) - dropped_rows
    )


def test_empty_input_produces_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()
