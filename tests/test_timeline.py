"""Test that splitting a hot key into slices does not change results."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import history
from rollcall.operators.timeline import (
    SLICE_COLUMN,
    apply_ordered_by_key,
    with_global_row_number,
)
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.session import settings
from tests.support import bag, get_expected_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}


@pytest.mark.parametrize(
    "operator", [history.account_history, history.transient_memberships]
)
def test_sliced_history_matches_unsliced_window(spark, dirty_folder, operator):
    updates_df = open_review(spark, dirty_folder, EXAMPLE_POLICY).updates
    with settings(spark, MANY_PARTITIONS_CONF):
        assert bag(operator(updates_df, hot_key_rows=5)) == get_expected_rows(
            dirty_folder, operator.__name__
        )


def test_hot_key_is_split_even_with_identical_timestamps(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS time", "id"
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        slice_sizes_df = apply_ordered_by_key(
            skewed_df,
            "key",
            ["time", "id"],
            lambda df, _: df.groupBy("key", SLICE_COLUMN).count(),
            100,
        )
        max_slice_size, total_rows = slice_sizes_df.agg(
            F.max("count"), F.sum("count")
        ).first()
    assert total_rows == 9000
    assert max_slice_size < 400


def test_global_row_numbers_are_consecutive_across_slices(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        ranked_rows = bag(
            with_global_row_number(spark.range(500), [F.desc("id")], "rank")
        )
    assert set(ranked_rows) == {(n, 500 - n) for n in range(500)}
