"""Read and write spreadsheet-compatible CSV reports: folders of UTF-8 files, each with a header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.storage import get_safe_overwrite_path

# Keeps each file below the spreadsheet row limit and lets files be read back in parallel.
RECORDS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def sort_with_tiebreakers(rows: DataFrame, column: str) -> DataFrame:
    """Sort by ``column`` in ascending order, with nulls last.

    Ties are broken by the other columns and then by source partition ID, so that neither a
    frequent value nor duplicate rows skew the sort into a single task.
    """
    tiebreakers = [name for name in rows.columns if name != column]
    with_partition_id = rows.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(
        F.asc_nulls_last(column), *tiebreakers, "_origin"
    ).drop("_origin")


def format_as_strings(rows: DataFrame) -> DataFrame:
    """All columns as a report shows them: ``True``, ``2024-01-31 21:05:09``. Nulls stay null."""
    return rows.selectExpr(
        [
            (
                f"initcap(string(`{name}`)) AS `{name}`"
                if dtype == "boolean"
                else f"string(`{name}`)"
            )
            for name, dtype in rows.dtypes
        ]
    )


def write_report(
    rows: DataFrame, folder: str, name: str, order_by: str | None = None
) -> None:
    """Write the report ``name`` to a folder, overwriting any existing report of that name.

    With ``order_by``, rows are globally sorted across files read in file name order. Nulls are
    written as empty fields and text is written verbatim. Other folder contents are not modified.
    """
    if not name.isidentifier():
        raise ValueError(f"a report's name must be one word, not {name!r}")
    format_as_strings(
        sort_with_tiebreakers(rows, order_by) if order_by else rows
    ).write.options(
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_CSV_OPTIONS,
    ).csv(
        get_safe_overwrite_path(rows.sparkSession, folder, name), mode="overwrite"
    )


def read_report(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str]
) -> DataFrame:
    """Read a report with all columns as strings."""
    schema = ", ".join(f"`{column}` string" for column in columns)
    return spark.read.csv(f"{folder}/{name}", schema, multiLine=True, **_CSV_OPTIONS)
