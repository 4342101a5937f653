"""Helpers for writing small test tables and comparing query results."""

import csv
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.queries import sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLE_SCHEMAS = {
    **{
        sheet.table: ", ".join(f"{column} string" for column in sheet.columns)
        for sheet in schemas.SHEETS
    },
    schemas.TOKENS_TABLE: "token string, applies_to string",
    schemas.DELIVERIES_TABLE: schemas.DELIVERY_SCHEMA,
    schemas.FEED_TABLE: schemas.FEED_SCHEMA,
    schemas.NESTING_TABLE: "group_name string, member_of string",
    schemas.LABELS_TABLE: "login string, account_kind string",
}
# Disable broadcast joins and lower the skew thresholds so tiny tables get large-table plans.
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
}


def create_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in schema.split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame(
        create_arrow_table(schema, [dict(zip(column_names, r)) for r in rows]), schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for table_name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_table(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def format_rows(rows: DataFrame, columns: str) -> list[str]:
    """Select the slash-delimited ``columns`` and return sorted, slash-delimited row strings."""
    row_counts = bag(rows.select(columns.split("/")))
    return sorted("/".join(map(str, row)) for row in row_counts.elements())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Collect shuffled rows, shuffled bytes and written rows for the jobs run in the block.

    The yielded counter is populated only after the block exits.
    """
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty(120_000)
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {job_stage_id for job in jobs for job_stage_id in job.stageIds}:
        # Skipped stages are evicted from the status store first, so they may be missing.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = scala_sc.statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
            metrics["written_rows"] += stage.outputRecords()


def run_reference_sql(folder: str, query: str) -> pa.Table:
    """Run a SELECT in DuckDB with the reference SQL queries available as CTEs."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql.prepend_ctes(query)).to_arrow_table()


def get_expected_rows(folder: str, query_name: str, columns: str = "*") -> Counter:
    return bag(run_reference_sql(folder, f"SELECT {columns} FROM {query_name}"))


def read_report_records(report_dir: Path) -> list[dict]:
    """Read a report's records in file order with the standard library CSV reader."""
    records = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time in nanoseconds of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
