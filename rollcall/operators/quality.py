"""Data quality checks on the inputs. Inspect their results before relying on a review."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.text import (
    strip_and_lowercase,
    parse_flag,
    strip_whitespace,
    nullify_placeholder,
)
from rollcall.functions.times import TIME_FORMATS, TimeForm, parse_time
from rollcall.operators.prepare import conform_sheet
from rollcall.operators.relational import union_all
from rollcall.session import repartition_if_small


def input_profile(
    raw_tables: Mapping[str, DataFrame], time_forms: Sequence[TimeForm] = TIME_FORMATS
) -> DataFrame:
    """Count missing, padded, unparseable and distinct values per column of the five raw sheets.

    Each sheet is scanned once, unpivoted, and pre-aggregated by value before the only large shuffle.
    """
    cells = union_all(
        repartition_if_small(conform_sheet(raw_tables[sheet.table], sheet))
        .unpivot([], sheet.columns, "column_name", "text")
        .select(F.lit(sheet.table).alias("table_name"), "column_name", "text")
        for sheet in schemas.SHEETS
    ).withColumn("text", nullify_placeholder("text"))
    value_stats = cells.groupBy(
        "table_name", "column_name", strip_and_lowercase("text").alias("value")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("text")).alias("missing_count"),
        F.count_if(F.col("text") != strip_whitespace("text")).alias("padded_count"),
        F.count_if(_is_unparseable(time_forms)).alias("unreadable_count"),
        F.max(F.length("text")).alias("max_length"),
    )
    declared_columns = [
        [sheet.table, column] for sheet in schemas.SHEETS for column in sheet.columns
    ]
    all_columns = (
        cells.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(declared_columns)).alias("declared"))
        .selectExpr("declared[0] AS table_name", "declared[1] AS column_name")
    )
    metrics = ("row_count", "missing_count", "padded_count", "unreadable_count")
    return (
        union_all([value_stats, all_columns])
        .groupBy("table_name", "column_name")
        .agg(
            *(F.coalesce(F.sum(metric), F.lit(0)).alias(metric) for metric in metrics),
            F.count("value").alias("distinct_count"),
            F.max("max_length").cast("long").alias("max_length"),
        )
    )


def _is_unparseable(time_forms: Sequence[TimeForm]) -> Column:
    column_name = F.col("column_name")
    parse_failed = F.when(
        column_name.isin(*schemas.ACCOUNT_FLAG_COLUMNS), F.isnull(parse_flag("text"))
    ).when(
        column_name.isin(*schemas.ACCOUNT_TIMESTAMP_COLUMNS),
        F.isnull(parse_time("text", time_forms)),
    )
    return F.isnotnull("text") & parse_failed


def email_coverage(
    hr: DataFrame, accounts: DataFrame, baseline: DataFrame, contractors: DataFrame
) -> DataFrame:
    """Count each email's rows per source and report whether it has an owner and an account."""
    sources = {
        "hr_rows": hr,
        "account_rows": accounts,
        "baseline_rows": baseline,
        "contractor_rows": contractors,
    }
    counts = (
        union_all(
            df.select("email", F.lit(1).alias(name)) for name, df in sources.items()
        )
        .filter(F.isnotnull("email"))
        .groupBy("email")
        .agg(*(F.count(name).alias(name) for name in sources))
    )
    has_owner = F.col("hr_rows") + F.col("contractor_rows") > 0
    has_account = F.col("account_rows") > 0
    status = (
        F.when(has_owner & has_account, "linked")
        .when(has_owner, "person_only")
        .when(has_account, "account_only")
        .otherwise("baseline_only")
    )
    return counts.withColumn("status", status)


def ambiguous_keys(
    hr: DataFrame, accounts: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Find duplicate names, emails and logins within each source. Logins are case-insensitive."""
    sources = {"hr": hr, "accounts": accounts, "baseline": baseline}
    return (
        union_all(_unpivot_distinct_row_keys(name, df) for name, df in sources.items())
        .filter(F.isnotnull("key_value"))
        .groupBy("source", "key_kind", "key_value")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def _unpivot_distinct_row_keys(source: str, df: DataFrame) -> DataFrame:
    keys = [F.col("name"), F.col("email")]
    if "login" in df.columns:
        keys.append(strip_and_lowercase("login").alias("login"))
    distinct_rows = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.select(F.lit(source).alias("source"), "copies", *keys).unpivot(
        ["source", "copies"], None, "key_kind", "key_value"
    )
