"""Global prefix sums that avoid moving the whole table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.scratch import materialize


def add_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Add a column with the exclusive prefix sum of each measure, ordered by ``order_cols``.

    Rows are range-partitioned and materialized so that a retried task sees the same partition.
    Only one row of totals per partition is processed in a single task and broadcast.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id())
    )

    def sum_preceding(window, measure: Column) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(measure).over(frame), F.lit(0))

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(m).alias(name) for name, m in measures.items())
    )
    global_window = Window.orderBy("_range")
    offsets = totals.select(
        "_range",
        *(
            sum_preceding(global_window, F.col(name)).alias(f"_{name}")
            for name in measures
        ),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_cols)
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(
            {
                name: F.col(f"_{name}") + sum_preceding(partition_window, m)
                for name, m in measures.items()
            }
        )
        .drop(*offsets.columns)
    )
