"""Size-balanced sharding: the minimax contiguous partition of ordered, unsplittable groups.

Each group gets a byte range from a prefix sum of sizes. A binary search finds the smallest capacity
at which greedy packing needs no more than the given number of shards, and boundaries are chosen so
that no shard exceeds it. This minimizes the largest shard over all contiguous partitions.
"""

from bisect import bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.corpus import configure_for_text, sanitized_text
from rollcall.llm.ordering import add_prefix_sums
from rollcall.operators.relational import join_lookup
from rollcall.sources.scratch import materialize, materialize_and_measure

PAGE_BYTES = 1 << 20
PAGES_PER_FETCH = 256


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    group_key: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep`` columns, ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Documents with the same
    ``group_key`` (the text by default) share a shard; null text is grouped with empty text. Groups
    are ordered by their smallest id, nulls first, and ``slot`` is the zero-based position within
    the shard in that order. Duplicate rows get distinct slots. A shard is empty only if there are
    fewer groups than shards.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    configure_for_text(docs.sparkSession)
    keep = [name for name in keep if name not in ("doc_id", "size", "shard", "slot")]
    key = sanitized_text() if group_key is None else F.to_json(F.struct(group_key))
    sizes_df = materialize(
        docs.select(
            "doc_id",
            F.struct("doc_id", *keep).alias("kept"),
            (F.octet_length(sanitized_text()).cast("long") + 1).alias("size"),
            F.unhex(F.sha2(key, 256)).alias("digest"),
        )
    )
    min_ids_df = sizes_df.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    offsets_df = materialize(
        add_prefix_sums(
            join_lookup(sizes_df, min_ids_df, "digest"),
            ["first_id", "digest", "doc_id"],
            start=F.col("size"),
            rank=F.lit(1),
        )
    )
    index = GroupOffsetIndex(
        offsets_df.groupBy("digest").agg(
            F.min("start").alias("start"), F.sum("size").alias("size")
        )
    )
    boundaries = compute_shard_boundaries(
        index, num_shards, find_min_shard_capacity(index, num_shards)
    )

    sharded_df = offsets_df.withColumn(
        "shard", _count_boundaries_up_to(boundaries, F.col("start"))
    )
    shard_counts = dict(sharded_df.groupBy("shard").count().collect())
    first_ranks = list(
        accumulate(
            (shard_counts.get(shard, 0) for shard in range(num_shards)), initial=0
        )
    )
    slot = F.col("rank") - F.lit(first_ranks)[F.col("shard")]
    return sharded_df.select("kept.*", "size", "shard", slot.alias("slot"))


class GroupOffsetIndex:
    """Looks up the group that contains a byte offset, fetching pages on demand.

    A page is a fixed-size byte range, so the number of groups collected to the driver depends on
    the number of shards and search steps, not on the size of the corpus.
    """

    def __init__(self, groups: DataFrame, page_bytes: int = PAGE_BYTES):
        self._groups, stats = materialize_and_measure(
            groups.selectExpr("start", "start + size AS stop"),
            total=F.max("stop"),
            largest=F.max(F.col("stop") - F.col("start")),
        )
        self.total = stats["total"] or 0
        self.largest = stats["largest"] or 0
        self._page_bytes = page_bytes
        self._pages: set[int] = set()
        self._edges = np.zeros(0, np.int64)

    def around(self, offset: int, stride: int) -> tuple[int, int]:
        """Return the start and stop of the group at ``offset``, prefetching ``stride`` apart."""
        if not 0 <= offset < self.total:
            clamped = min(max(offset, 0), self.total)
            return clamped, clamped
        if offset // self._page_bytes not in self._pages:
            prefetch_offsets = range(offset, self.total if stride > 0 else -1, stride)[
                :PAGES_PER_FETCH
            ]
            self._fetch(
                {pos // self._page_bytes for pos in prefetch_offsets} - self._pages
            )
        stop_index = bisect_right(self._edges, offset)
        return int(self._edges[stop_index - 1]), int(self._edges[stop_index])

    def last_starts(self, count: int) -> list[int]:
        """Return the start offsets of the last ``count`` groups, in descending order."""
        return [row.start for row in self._groups.orderBy(F.desc("start")).take(count)]

    def _fetch(self, pages: set[int]) -> None:
        page_bytes = self._page_bytes
        overlaps_pages = " OR ".join(
            f"stop > {page * page_bytes} AND start < {(page + 1) * page_bytes}"
            for page in pages
        )
        ranges = self._groups.filter(overlaps_pages).toArrow()
        self._edges = reduce(
            np.union1d, (edges.to_numpy() for edges in ranges.columns), self._edges
        )
        self._pages |= pages


def find_min_shard_capacity(index: GroupOffsetIndex, num_shards: int) -> int:
    """Binary search for the smallest shard capacity, in bytes, that fits all groups in order."""

    def is_feasible(capacity: int) -> bool:
        packed_bytes = 0
        for _ in range(num_shards):
            packed_bytes, _ = index.around(packed_bytes + capacity, capacity)
        return packed_bytes == index.total

    mean_size = -(-index.total // num_shards)
    low = max(mean_size, index.largest)
    high = mean_size + index.largest
    while low < high:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid + 1, high)
    return low


def compute_shard_boundaries(
    index: GroupOffsetIndex, num_shards: int, capacity: int
) -> list[int]:
    """Return the start offset of each shard after the first, given a feasible ``capacity``.

    Packing every shard to capacity would leave the last ones undersized. Greedy forward and
    backward passes give the valid range of each boundary, and the most balanced offset in that
    range is chosen. No shard exceeds ``capacity``.
    """
    last_starts = index.last_starts(num_shards)
    lower_bounds = [index.total]
    for _ in last_starts[1:]:
        lower_bounds.append(index.around(lower_bounds[-1] - capacity - 1, -capacity)[1])

    boundaries = [0]
    for remaining_shards in range(len(last_starts) - 1, 0, -1):
        start = boundaries[-1]
        target_size = max((index.total - start) // (remaining_shards + 1), 1)
        edges = index.around(start + target_size, target_size)
        nearest_edge = min(
            (e for e in edges if e > start), key=lambda e: abs(e - start - target_size)
        )
        upper_bound = min(
            index.around(start + capacity, target_size)[0],
            last_starts[remaining_shards - 1],
        )
        boundaries.append(
            min(max(nearest_edge, lower_bounds[remaining_shards]), upper_bound)
        )
    return boundaries[1:]


def _count_boundaries_up_to(
    boundaries: Sequence[int], offset: Column, base_count: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted boundaries at or below ``offset``."""
    if not boundaries:
        return F.lit(base_count)
    mid = len(boundaries) // 2
    return F.when(
        offset < boundaries[mid],
        _count_boundaries_up_to(boundaries[:mid], offset, base_count),
    ).otherwise(
        _count_boundaries_up_to(boundaries[mid + 1 :], offset, base_count + mid + 1)
    )
