"""Exact similarity joins that find every qualifying pair without a cross join.

Both sides generate signatures such that similar items always share at least one. Only candidate
pairs that share a signature are compared.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.relational import fan_out, join_lookup, drop_nulls, with_match
from rollcall.session import repartition_for_fanout
from rollcall.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2
# Strings up to this length use deletion variants as signatures, which are few and very selective.
SHORT_TEXT_MAX_LENGTH = 40
# (max set size, elements per signature): wide signatures yield too many combinations in large sets.
SIGNATURE_WIDTHS = ((25, 5), (150, 2))


def join_by_edit_distance(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs of strings within ``MAX_EDIT_DISTANCE``, with their ``distance``.

    Both inputs must have a single column. Two matching strings become equal after at most that many
    deletions from each. Long strings are instead split into ``MAX_EDIT_DISTANCE + 1`` segments, at
    least one of which must be unchanged by the pigeonhole principle.
    """
    (left_column,), (right_column,) = left.columns, right.columns
    left, right = (
        repartition_for_fanout(drop_nulls(df).distinct()) for df in (left, right)
    )
    left_signatures = _build_deletion_signatures(
        left, left_column, SHORT_TEXT_MAX_LENGTH
    ).union(_parts(left, left_column, tolerance=0))
    right_signatures = _build_deletion_signatures(
        right, right_column, SHORT_TEXT_MAX_LENGTH + MAX_EDIT_DISTANCE
    ).union(_parts(right, right_column, MAX_EDIT_DISTANCE))
    return (
        _join_on_signature(left_signatures, right_signatures)
        .select(left_column, right_column)
        .distinct()
        .withColumn(
            "distance",
            F.levenshtein(left_column, right_column, MAX_EDIT_DISTANCE).cast("long"),
        )
        .filter("distance >= 0")
    )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Force a sort-merge join: Spark's broadcast size estimates ignore the exploded signatures."""
    return left.hint("merge").join(right, "signature")


def _build_deletion_signatures(
    df: DataFrame, column: str, max_length: int
) -> DataFrame:
    short_texts = df.filter(F.length(column) <= max_length)
    variants = short_texts.selectExpr(column, f"{column} AS rest", "1 AS at")
    for _ in range(MAX_EDIT_DISTANCE):
        # Deleting at the position just past the end is a no-op, which covers fewer deletions.
        variants = variants.withColumn(
            "at", F.explode(F.sequence("at", F.length("rest") + 1))
        )
        variants = variants.withColumn("rest", F.overlay("rest", F.lit(""), "at", 1))
    return variants.select(column, F.xxhash64("rest").alias("signature"))


def _parts(df: DataFrame, column: str, tolerance: int) -> DataFrame:
    """Build segment signatures for long strings, varying length and offset by up to ``tolerance``."""
    num_segments = MAX_EDIT_DISTANCE + 1
    start = f"part * length DIV {num_segments}"
    end = f"(part + 1) * length DIV {num_segments}"
    offsets = F.explode(F.sequence(F.lit(-tolerance), F.lit(tolerance)))
    segment = F.expr(f"substr({column}, {start} + shift + 1, {end} - {start})")
    return (
        df.withColumn("length", offsets)
        .withColumn("length", F.length(column) + F.col("length"))
        .filter(F.col("length") > SHORT_TEXT_MAX_LENGTH)
        .withColumn("part", F.explode(F.lit(list(range(num_segments)))))
        .withColumn("shift", offsets)
        .select(column, F.xxhash64("length", "part", segment).alias("signature"))
    )


def find_similar_small_sets(
    sets: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of sets (``id``, array ``elements``) with Jaccard similarity >= ``threshold``.

    Uses prefix filtering: with elements sorted by ascending frequency, the first few elements that
    two similar sets share fall within a short prefix, so combinations of that prefix serve as
    signatures. Elements present in nearly every set sort last and generate no candidate pairs.
    Returns ``id_a``, ``id_b``, ``shared`` and ``similarity``.
    """
    sets = materialize(sets.filter(F.size("elements") >= min_size))
    members = sets.select("id", F.explode("elements").alias("element"))
    elements_by_frequency = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ]
    sorted_sets = repartition_for_fanout(
        join_lookup(members, members.groupBy("element").count(), "element")
        .groupBy("id")
        .agg(
            elements_by_frequency.alias("elements"),
            F.count("*").cast("int").alias("size"),
        )
    )

    smaller_overlap_ratio = 2 * threshold / (1 + threshold)
    min_overlap = math.ceil(smaller_overlap_ratio * min_size)

    def get_signature_width(size: Column) -> Column:
        tiers = [
            F.when(size <= max_size, min(width, min_overlap))
            for max_size, width in SIGNATURE_WIDTHS
        ]
        return F.coalesce(*tiers, F.lit(1))

    size = F.col("size")
    candidate_sizes = F.sequence(size - _allowed_misses(size, threshold), size)
    candidate_widths = F.explode(
        F.array_distinct(F.transform(candidate_sizes, get_signature_width))
    )
    smaller_signatures = _build_combination_signatures(
        sorted_sets.withColumn("width", get_signature_width(size)),
        smaller_overlap_ratio,
    )
    larger_signatures = _build_combination_signatures(
        sorted_sets.withColumn("width", candidate_widths), threshold
    )
    candidates = (
        _join_on_signature(
            smaller_signatures,
            larger_signatures.toDF("other_id", "other_size", "signature"),
        )
        .filter("size < other_size OR (size = other_size AND id < other_id)")
        .filter(_meets_threshold(size, threshold, F.col("other_size")))
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
        )
        .distinct()
    )
    overlaps = (
        candidates.join(sets.toDF("id_a", "a"), "id_a")
        .join(sets.toDF("id_b", "b"), "id_b")
        .selectExpr(
            "id_a",
            "id_b",
            "size(a) AS size_a",
            "size(b) AS size_b",
            "bigint(size(array_intersect(a, b))) AS shared",
        )
    )
    return _filter_by_similarity(overlaps, threshold).drop("size_a", "size_b")


def _build_combination_signatures(
    sorted_sets: DataFrame, min_overlap_ratio: Fraction
) -> DataFrame:
    """Hash each combination of ``width`` elements that skips at most the allowed number of misses."""
    combinations = sorted_sets.withColumns(
        {"skipped": F.lit(0), "signature": F.xxhash64("width")}
    )
    for position in range(max(width for _, width in SIGNATURE_WIDTHS)):
        is_within_width = F.col("width") > position
        max_skips = F.when(
            is_within_width, _allowed_misses(F.col("size"), min_overlap_ratio)
        )
        element = F.when(
            is_within_width, F.get("elements", F.col("skipped") + position)
        )
        combinations = combinations.withColumn(
            "skipped",
            F.explode(F.sequence("skipped", F.coalesce(max_skips, "skipped"))),
        ).withColumn("signature", F.xxhash64("signature", element))
    return combinations.select("id", "size", "signature")


def find_similar_large_sets(
    inverted_index: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find pairs of sets with Jaccard similarity >= ``threshold`` from an inverted index.

    The index maps each ``element`` to an array of set ``ids``; no set is ever collected into one
    row. Each set probes for candidates of a compatible size with the least frequent half of its
    elements, so very frequent elements generate no candidate pairs. The remaining elements are
    counted only for pairs that can still reach the threshold.
    Returns ``id_a``, ``id_b``, ``size_a``, ``size_b``, ``shared`` and ``similarity``.
    """
    members = materialize(inverted_index).selectExpr(
        "element", "int(log2(size(ids))) AS reach", "explode(ids) AS id"
    )
    size = F.col("size")
    set_window = Window.partitionBy("id")
    set_stats = materialize(
        members.groupBy("id", "reach")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("probes", F.sum("count").over(set_window.orderBy("reach")))
        .filter(size >= min_size)
        .filter(
            F.col("probes") > F.greatest(size / 2, _allowed_misses(size, threshold))
        )
        .groupBy("id", "size")
        .agg(F.min("reach").alias("cutoff"), F.min("probes").alias("probes"))
    )
    members = join_lookup(members, set_stats, "id", how="inner")
    side_a = members.withColumnsRenamed({"id": "id_a", "size": "size_a"})
    side_b = members.selectExpr("id AS id_b", "size AS size_b", "element").hint("merge")

    pair_columns = ["id_a", "id_b", "size_a", "size_b"]
    max_overlap = F.col("shared") + F.col("size_a") - F.col("probes")
    candidates = materialize(
        side_a.filter("reach <= cutoff")
        .join(side_b, "element")
        .filter("id_a < id_b")
        .filter(
            _meets_threshold(
                F.least("size_a", "size_b"), threshold, F.greatest("size_a", "size_b")
            )
        )
        .groupBy(*pair_columns, "probes")
        .agg(F.count("*").alias("shared"))
        .filter(
            _meets_threshold(
                max_overlap, threshold, F.col("size_a") + F.col("size_b") - max_overlap
            )
        )
        .drop("probes")
    )
    suffix_matches = (
        fan_out(
            candidates,
            side_a.filter("reach > cutoff").select("id_a", "element"),
            "id_a",
        )
        .join(with_match(side_b, candidates, "id_b"), ["id_b", "element"], "left_semi")
        .select(*pair_columns, F.lit(1).alias("shared"))
    )
    overlaps = (
        candidates.unionByName(suffix_matches)
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
    )
    return _filter_by_similarity(overlaps, threshold)


def _filter_by_similarity(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    intersection_size = F.col("shared")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return pairs.filter(
        _meets_threshold(intersection_size, threshold, union_size)
    ).withColumn("similarity", intersection_size / union_size)


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check ``count / total >= threshold`` in integers, so rounding never drops a boundary pair."""
    return count * threshold.denominator >= total * threshold.numerator


def _allowed_misses(size: Column, min_overlap_ratio: Fraction) -> Column:
    max_miss_ratio = 1 - min_overlap_ratio
    return F.call_function(
        "div", size * max_miss_ratio.numerator, F.lit(max_miss_ratio.denominator)
    )
