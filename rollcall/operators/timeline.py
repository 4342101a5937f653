"""Ordered window functions for skewed keys that are too large for a single task.

A hot key's rows are split into consecutive slices. Window functions run within each slice, and
state is carried across slice boundaries through an aggregate with one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rollcall.operators.relational import join_lookup
from rollcall.sources.scratch import materialize, materialize_and_measure

SLICE_COLUMN = "_slice"
HOT_KEY_ROW_THRESHOLD = 10_000


@dataclass(frozen=True)
class SlicedWindow:
    """Window operations for rows whose ``SLICE_COLUMN`` is non-decreasing in each key's sort order.

    Keys must not be null. If ``is_sliced`` is false, each key is assumed to have a single slice.
    """

    order: Sequence[Column | str]
    is_sliced: bool = True

    def with_previous(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value_col`` from the key's preceding rows."""
        df = df.withColumn(
            output_col,
            F.last(value_col, True).over(_preceding_rows_window(self._in_slice(keys))),
        )
        return self._carry(
            df,
            keys,
            output_col,
            summary=F.max(
                F.when(F.isnotnull(value_col), F.struct(*self.order, value_col))
            )[value_col],
            carried=F.last("_summary", True).over(
                _preceding_rows_window(_cross_slice_window(keys))
            ),
            result=F.coalesce(output_col, "_carried"),
        )

    def with_next(
        self, df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
    ) -> DataFrame:
        """Add ``value_col`` from the key's next row. ``value_col`` must not contain nulls."""
        df = df.withColumn(output_col, F.lead(value_col).over(self._in_slice(keys)))
        return self._carry(
            df,
            keys,
            output_col,
            summary=F.min_by(value_col, F.struct(*self.order)),
            carried=F.lead("_summary").over(_cross_slice_window(keys)),
            result=F.coalesce(output_col, "_carried"),
        )

    def with_position(
        self, df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each key."""
        df = df.withColumn(
            output_col, F.row_number().over(self._in_slice(keys)).cast("long")
        )
        return self._carry(
            df,
            keys,
            output_col,
            summary=F.count("*"),
            carried=F.sum("_summary").over(
                _preceding_rows_window(_cross_slice_window(keys))
            ),
            result=F.col(output_col) + F.coalesce("_carried", F.lit(0)),
        )

    def _in_slice(self, keys: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*self.order)

    def _carry(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_col: str,
        summary: Column,
        carried: Column,
        result: Column,
    ) -> DataFrame:
        if not self.is_sliced:
            return df
        carried_values = (
            df.groupBy(*keys, SLICE_COLUMN)
            .agg(summary.alias("_summary"))
            .select(*keys, SLICE_COLUMN, carried.alias("_carried"))
            .filter(F.isnotnull("_carried"))
        )
        joined = df.join(carried_values, [*keys, SLICE_COLUMN], "left")
        return joined.withColumn(output_col, result).select(df.columns)


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(SLICE_COLUMN)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def apply_ordered_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    transform: Callable[[DataFrame, SlicedWindow], DataFrame],
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Apply ``transform`` to each key's ordered rows, slicing keys over ``hot_key_threshold`` rows.

    The only overhead for non-skewed keys is one count. Hot keys are range partitioned, which
    balances the slices for any distribution of the sort columns, and then materialized, because
    the sampled range boundaries would differ between evaluations. Rows that tie on ``order_by``
    must be exact duplicates, and ``transform`` must give the same result with or without them.
    """
    hot_keys, metrics = materialize_and_measure(
        df.groupBy(key).count().filter(F.col("count") > hot_key_threshold).select(key),
        keys=F.count("*"),
    )
    non_skewed_df = (
        join_lookup(df, hot_keys, key, how="left_anti") if metrics["keys"] else df
    )
    result = transform(
        non_skewed_df.withColumn(SLICE_COLUMN, F.lit(0)),
        SlicedWindow(order_by, is_sliced=False),
    )
    if metrics["keys"]:
        skewed_df = join_lookup(df, hot_keys, key, how="left_semi").distinct()
        result = result.unionByName(
            transform(
                _range_partition(skewed_df, [key, *order_by]), SlicedWindow(order_by)
            )
        )
    return result.drop(SLICE_COLUMN)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number without shuffling all rows to a single partition."""
    sliced = _range_partition(df.withColumn("_table", F.lit(0)), order_by)
    return (
        SlicedWindow(order_by)
        .with_position(sliced, ["_table"], output_col)
        .drop("_table", SLICE_COLUMN)
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )
