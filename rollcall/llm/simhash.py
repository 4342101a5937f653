"""Near-duplicate clustering with SimHash fingerprints and exact vantage-point tree search.

Fingerprints are deduplicated before the search. The upper levels of each tree partition them into
shards that overlap at their boundaries, and each shard's task builds the lower levels. A task emits
at most one edge per fingerprint rather than all pairs of a dense cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.corpus import map_texts, row_key, with_row_key
from rollcall.llm.vantage_trees import (
    FINGERPRINT_BITS,
    Members,
    Search,
    ShardTree,
    label_connected_components,
)
from rollcall.operators.graph import find_connected_components
from rollcall.operators.relational import join_lookup
from rollcall.sources.scratch import materialize, materialize_and_measure

HASH_SEED = 42
TEXT_BATCH_BYTES = 1 << 20
SHINGLES_PER_BATCH = 1 << 15
SAMPLE_PER_SHARD = 32
SHARD_CHUNKS_PER_BATCH = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Documents match when their fingerprints are within Hamming distance ``max_distance``.

    ``shard_size`` is the target number of fingerprints per shard. Shard boundaries are fitted on a
    sample of at most ``max_sample`` fingerprints. Both affect only load balancing, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 100_000
    max_sample: int = 2_000_000


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text: the bitwise majority of its word shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. A text shorter than a shingle
    is treated as one shingle, and a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    The 64-bit fingerprint is stored as a signed long. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Null, empty and blank texts share
    the fingerprint 0 and therefore one cluster. Duplicate rows are preserved.
    """
    return _with_cluster_representatives(docs, config).select(
        "doc_id",
        "fingerprint",
        F.when(~F.col("leader.lacks_id"), F.col("leader.id")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all columns: that with the smallest id, nulls last."""
    representative_keys = (
        _with_cluster_representatives(docs, config)
        .filter("row_key = leader")
        .select("row_key")
    )
    candidates_df = with_row_key(docs).select("row_key", "document")
    candidates_df = candidates_df.join(
        representative_keys.hint("shuffle_hash"), "row_key", "left_semi"
    )
    # Break ties between rows with the same id and text using their other columns.
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.to_json(F.col("document").dropFields("text"))
    )
    return (
        candidates_df.withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
        .select("document.*")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, num_fingerprints: int, config: SimHashConfig
) -> DataFrame:
    """Return edges between distinct fingerprints as pairs in a ``nodes`` column.

    The edges yield the same connected components as the full set of near-duplicate pairs.
    """
    searches = Search.forest(config.max_distance)
    num_shards = max(math.ceil(num_fingerprints / config.shard_size), 1)
    hash_ordered_df = fingerprints_df.select("fingerprint").orderBy(
        F.xxhash64("fingerprint")
    )
    sample = _to_uint64(
        hash_ordered_df.limit(
            min(num_shards * SAMPLE_PER_SHARD, config.max_sample)
        ).toArrow()[0]
    )
    trees = [
        ShardTree.fit(search, sample, SAMPLE_PER_SHARD, first=0) for search in searches
    ]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the whole partition: fingerprints are small, and a deep tree is traversed only once.
        signed = pa.chunked_array(
            [batch[0] for batch in batches], pa.int64()
        ).to_numpy()
        shard_chunks = (
            (tree_index, shard, signed[members.residents], signed[members.visitors])
            for tree_index, tree in enumerate(trees)
            for shard, members in tree.route(signed.view(np.uint64))
        )
        while chunk_batch := list(islice(shard_chunks, SHARD_CHUNKS_PER_BATCH)):
            columns = [pa.array(column) for column in zip(*chunk_batch)]
            yield pa.record_batch(columns, ["tree", "shard", "residents", "visitors"])

    def find_shard_edges(shard_chunks: pa.Table) -> pa.Table:
        residents, visitors = (
            _to_uint64(shard_chunks[field].combine_chunks().flatten())
            for field in Members._fields
        )
        fingerprints = np.concatenate([residents, visitors])
        members = Members(*np.split(np.arange(len(fingerprints)), [len(residents)]))
        search = searches[shard_chunks["tree"][0].as_py()]
        roots = fingerprints[
            label_connected_components(
                len(fingerprints), search.pairs(fingerprints, members)
            )
        ]
        edges = np.stack([fingerprints, roots])[:, fingerprints != roots].view(np.int64)
        return pa.table({"one": edges[0], "other": edges[1]})

    return (
        fingerprints_df.select("fingerprint")
        .mapInArrow(
            route_to_shards,
            "tree long, shard long, residents array<long>, visitors array<long>",
        )
        .repartition(len(trees) * num_shards, "tree", "shard")
        .groupBy("tree", "shard")
        .applyInArrow(find_shard_edges, "one long, other long")
        .select(F.array("one", "other").alias("nodes"))
    )


def _to_uint64(fingerprints: pa.Array) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)


def _with_cluster_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each document's id, row key, fingerprint and ``leader`` (its cluster's minimum key)."""
    shingle_words = config.shingle_words

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    fingerprinted_docs = materialize(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            map_texts(docs, fingerprint_batch, "long", TEXT_BATCH_BYTES).alias(
                "fingerprint"
            ),
        )
    )
    fingerprints_df, stats = materialize_and_measure(
        fingerprinted_docs.groupBy("fingerprint").agg(F.min("row_key").alias("first")),
        count=F.count("*"),
    )
    components_df = find_connected_components(
        find_near_duplicate_edges(fingerprints_df, stats["count"], config)
    )
    clusters_df = materialize(
        fingerprints_df.join(
            components_df, F.col("fingerprint") == F.col("node"), "left"
        )
    )
    min_keys_df = (
        clusters_df.filter(F.isnotnull("component"))
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    representatives_df = join_lookup(
        clusters_df.filter(F.isnotnull("component")), min_keys_df, "component"
    ).select("fingerprint", "leader")
    singletons_df = clusters_df.filter(F.isnull("component")).select(
        "fingerprint", "first"
    )
    return join_lookup(
        fingerprinted_docs, representatives_df.union(singletons_df), "fingerprint"
    )
