"""Skew-tolerant join and reshaping helpers.

Adaptive query execution splits a hot key on either side of an inner join, but only on the left
side of a left, semi or anti join. These helpers therefore either reduce the right side to one row
per key, which happens before the shuffle, or rewrite the join as an inner join. A table is
broadcast only if it is within the session's threshold; Bloom filters have a bounded size and are
always broadcast. Null keys never match.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.schemas import InputError
from rollcall.session import is_broadcastable

# Maximum Bloom filter size in 64-bit words. A million keys give a 3% false positive rate.
SIEVE_WORDS = 1 << 19


def conform_schema(
    rows: DataFrame,
    table: str,
    required: Iterable[str],
    optional: Iterable[str] = (),
    keep: Iterable[str] = (),
) -> DataFrame:
    """Select ``keep``, then the declared columns as strings. Missing optional columns are null."""
    required, available = list(required), set(rows.columns)
    missing = [column for column in required if column not in available]
    if missing:
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")
    source_exprs = {
        name: name if name in available else "null" for name in (*required, *optional)
    }
    return rows.selectExpr(
        *keep, *(f"string({expr}) AS {name}" for name, expr in source_exprs.items())
    )


def drop_nulls(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all), allowing predicate pushdown."""
    return rows.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns or rows.columns)
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table that has one or few rows per key, such as the result of an aggregation.

    Spark splits a hot key only if both sides come directly from a shuffle, and it would skip the
    shuffle of a side that was just grouped by that key. ``greatest(key, key)`` equals the key, but
    the optimizer does not recognize that, which forces the shuffle and keeps skew handling possible.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} = greatest({alias}, {alias})" for key, alias in key_aliases.items()
    )
    right = lookup.withColumnsRenamed(key_aliases)
    # In an inner join Spark might broadcast ``rows`` instead, and one task would get the hot key.
    if how == "inner" and is_broadcastable(right):
        right = F.broadcast(right)
    return rows.join(right, F.expr(join_condition), how).drop(*key_aliases.values())


def with_match(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is in ``other`` (left semi join)."""
    return join_lookup(rows, _select_join_keys(other, keys), *keys, how="left_semi")


def without_match(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is null or not in ``other`` (left anti join)."""
    return join_lookup(rows, _select_join_keys(other, keys), *keys, how="left_anti")


def _select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select and deduplicate the keys. Duplicates are harmless, and kept, in a broadcastable side."""
    key_rows = rows.selectExpr(*keys)
    return key_rows if is_broadcastable(key_rows) else key_rows.distinct()


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those whose key may be in ``lookup`` and those whose key definitely is not.

    A bitmap of the hashed ``lookup`` keys is broadcast, so the rows are not shuffled. Rows with the
    same key go to the same output. The first output can contain false positives, and contains every
    row of a small table, so it must be followed by an exact match.
    """
    if (
        is_broadcastable(rows)
        or rows.select(*keys).dtypes != lookup.select(*keys).dtypes
    ):
        return rows, rows.limit(0)
    bit_index = f"pmod(xxhash64({', '.join(keys)}), {64 * SIEVE_WORDS})"
    word_index = f"{bit_index} DIV 64"
    bit_mask = f"shiftleft(1L, int({bit_index} % 64))"
    bloom_filter = lookup.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} = _word"), "left"
    )
    might_match = F.expr(f"coalesce(_bits, 0) & {bit_mask} != 0")
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def prefilter_matches(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Prefilter rows to shuffle less in a join with ``lookup``. Keeps all matches and some others."""
    return (
        rows
        if is_broadcastable(lookup)
        else split_by_bloom_filter(rows, lookup, *keys)[0]
    )


def anti_join_sparse(rows: DataFrame, lookup: DataFrame, *keys: str) -> DataFrame:
    """Anti join like ``without_match``, for when most rows have no match and can skip the shuffle."""
    if is_broadcastable(lookup.select(*keys)):
        return without_match(rows, lookup, *keys)
    candidates, unmatched = split_by_bloom_filter(rows, lookup, *keys)
    return without_match(candidates, lookup, *keys).union(unmatched)


def prefilter_unmatched(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Keep all rows whose key is not in ``other``, plus false positives, shuffling only the keys."""
    if is_broadcastable(other.select(*keys)):
        return rows
    return split_by_bloom_filter(
        rows, without_match(rows.select(*keys), other, *keys), *keys
    )[0]


def find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``count``."""
    return rows.groupBy(*keys).count().filter("count > 1")


def flag_matches(rows: DataFrame, *keys: str, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per table indicating whether it has the row's key, using a single join."""
    tagged_keys = union_all(
        table.selectExpr(*keys, f"{index} AS _table")
        for index, table in enumerate(tables.values())
    )
    flags = tagged_keys.groupBy(*keys).agg(
        *(
            F.expr(f"bool_or(_table = {index}) AS {flag}")
            for index, flag in enumerate(tables)
        )
    )
    return join_lookup(rows, flags, *keys).fillna(False, list(tables))


def fan_out(rows: DataFrame, many: DataFrame, *keys: str) -> DataFrame:
    """Perform a one-to-many inner join in which one row may match a large part of ``many``."""
    value_columns = [column for column in many.columns if column not in keys]
    return join_lookup(many, rows, *keys, how="inner").selectExpr(
        *rows.columns, *value_columns
    )


def attach_all(rows: DataFrame, many: DataFrame, *keys: str) -> DataFrame:
    """Perform a left join that tolerates key skew on either side."""
    return union_all([fan_out(rows, many, *keys), without_match(rows, many, *keys)])


def upsert_by_key(rows: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Return ``updates`` plus the existing rows whose key is not in ``updates``."""
    return anti_join_sparse(rows, updates, *keys).unionByName(updates)


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Unlike a window, this reduces before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``. Unlike a window, this reduces before the shuffle."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in (*keys, *order)]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order, *value_columns)).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in rows.columns]
    )
