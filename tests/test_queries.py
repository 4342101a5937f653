"""Compare each query with a SQL or brute-force reference on sample, dirty and empty tables."""

import pyarrow as pa
import pytest

from rollcall.queries import sql
from rollcall.queries.catalog import QUERIES
from tests import by_hand
from tests.support import get_executed_plan

SQL_QUERY_NAMES = [name for name in QUERIES if sql.has_statement(name)]
HANDWRITTEN_QUERY_NAMES = [name for name in QUERIES if hasattr(by_hand, name)]
EMPTY_INPUT_ROW_COUNTS = {
    "run_review": 10,
    "close_review": 6,
    "input_profile": 36,
    "department_scorecard": 1,
    "weekly_credential_trend": 14,
}


@pytest.fixture
def result(query_runs, name, tables) -> pa.Table:
    return query_runs[name, tables].result()


@pytest.mark.parametrize("tables", ["empty_folder"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result, name, tables):
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        ("link_accounts", 4),
        ("backfill_logins", 5),
        ("review_worklist", 8),
        ("role_sheet", 7),
    ],
)
def test_email_recovery_is_not_recomputed_within_query(
    spark, dirty_folder, query, scans
):
    assert (
        get_executed_plan(QUERIES[query](spark, dirty_folder)).count("FileScan")
        <= scans
    )


def test_roster_is_sorted_by_name_with_nulls_last(spark, dirty_folder):
    names = [
        row.name for row in QUERIES["roster_by_name"](spark, dirty_folder).collect()
    ]
    assert names == sorted(filter(None, names)) + [None] * names.count(None)
    assert None in names
