import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from rollcall.llm import queries
from rollcall.llm.ordering import add_prefix_sums
from rollcall.llm.sharding import (
    GroupOffsetIndex,
    assign_shards,
    compute_shard_boundaries,
    find_min_shard_capacity,
)
from rollcall.session import settings
from tests.llm.brute_force import min_max_shard_size
from tests.llm.documents import EDGE_CASE_ROWS, make_documents_df
from tests.support import bag, create_df, read_table


def get_shard_sizes(rows: list) -> list[int]:
    """Return each non-empty shard's size in bytes, asserting contiguous shard IDs and slots."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(len(rows_by_shard)))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in rows_by_shard[shard]) for shard in sorted(rows_by_shard)
    ]


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        ([1, 1, 1, 100], 4),
        ([100, 1, 1, 1, 1, 1, 1], 3),
        ([5] * 12, 5),
        ([7, 3], 4),
        ([9], 1),
        (random.Random(1).choices([1, 2, 30, 31, 200], k=60), 7),
    ],
)
def test_shard_boundaries_minimize_max_shard_size(spark, sizes, shards):
    offsets = list(accumulate(sizes, initial=0))
    offset_index = GroupOffsetIndex(
        create_df(spark, "start bigint, size bigint", zip(offsets, sizes)),
        page_bytes=64,
    )
    capacity = find_min_shard_capacity(offset_index, shards)
    boundaries = compute_shard_boundaries(offset_index, shards, capacity)
    shard_sizes = [
        stop - start for start, stop in pairwise([0, *boundaries, offsets[-1]])
    ]
    assert capacity == max(shard_sizes) == min_max_shard_size(sizes, shards)
    assert set(boundaries) <= set(offsets)
    assert len(shard_sizes) == min(shards, len(sizes))
    assert min(shard_sizes) > 0


def test_sample_corpus_is_sharded_optimally(spark, sample_folder):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table(sample_folder, "documents")
    }
    rows = queries.balanced_shards(spark, sample_folder).collect()
    group_sizes = Counter()
    for doc_id in sorted(texts):
        group_sizes[texts[doc_id]] += len(texts[doc_id]) + 1

    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(group_sizes)
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16
    assert max(shard_sizes) == min_max_shard_size(list(group_sizes.values()), 16)


def test_edge_case_rows_are_preserved_and_duplicates_share_a_shard(odd_docs):
    rows = assign_shards(odd_docs, 4, keep=["text", "size"]).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    assert len(get_shard_sizes(rows)) == 4


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark):
    docs_df = make_documents_df(spark, [(n, "text") for n in range(90)])
    group_key = F.when(F.col("doc_id") >= 30, F.col("doc_id"))
    assert (
        get_shard_sizes(assign_shards(docs_df, 7, group_key).collect())
        == [150] + [50] * 6
    )


def test_empty_input_produces_no_shards(no_docs):
    assert assign_shards(no_docs, 16).isEmpty()


def test_prefix_sums_carry_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        prefix_sums_df = add_prefix_sums(
            spark.range(500), ["id"], below=F.col("id"), place=F.lit(1)
        )
        assert set(bag(prefix_sums_df)) == {(n, sum(range(n)), n) for n in range(500)}
