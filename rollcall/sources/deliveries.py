"""Parse and validate delivered CSV files, each with its own encoding, header and errors.

Spark's CSV reader assumes one encoding and one column order for a whole folder. Here each file is
a row, decoded and mapped to its own header within a task, so no per-file job is needed. An invalid
file or record is quarantined with a reason instead of failing the job.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions import csv
from rollcall.functions.text import strip_whitespace
from rollcall.operators.relational import join_lookup
from rollcall.schemas import FILE_SCHEMA, SHEETS, Sheet
from rollcall.session import repartition_if_small

FILE_COLUMNS = ("file_id", "file_path", "file_kind", "delivered_at")
VALIDATION_COLUMNS = ("encoding", "status", "missing_headers")
LAYOUT_COLUMNS = ("positions", "width")
QUARANTINE_SCHEMA = f"{FILE_SCHEMA}, record_number bigint, reason string, missing_headers string, record string"


def parse_deliveries(files: DataFrame, sheets: Sequence[Sheet] = SHEETS) -> DataFrame:
    """Parse files into one row per record or header, each with its file's validation result.

    ``record_number`` is 0 for the header row, which exists even for an empty file. ``reason`` says
    why a file or record was rejected and is otherwise null. ``values`` holds an accepted record's
    fields in the sheet's column order, and ``record`` holds a rejected record's raw text. Each file
    is one row and is parsed by a single task; ``parse_folder`` parallelizes larger files.
    """
    content = F.col("content")
    split_files = (
        repartition_if_small(files)
        .withColumn("content", csv.strip_byte_order_mark(F.col("file_bytes")))
        .withColumn("is_utf8", csv.is_utf8(content))
        .withColumn("text", csv.decoded(content, F.col("is_utf8")))
        .withColumn("records", csv.records(strip_preamble(F.col("text"))))
    )
    records = _validate_header(split_files, F.get("records", 0), sheets).select(
        *FILE_COLUMNS,
        *VALIDATION_COLUMNS,
        *LAYOUT_COLUMNS,
        F.posexplode_outer("records").alias("record_number", "record"),
    )
    return _validate_records(records)


def parse_records(
    records: DataFrame, sheets: Sequence[Sheet], headers: DataFrame | None = None
) -> DataFrame:
    """Like ``parse_deliveries``, for files already split into one row per numbered ``record``.

    Pass the header rows (record 0) as ``headers``, if available, to avoid scanning for them.
    """
    headers = records.filter("record_number = 0") if headers is None else headers
    validated_headers = _validate_header(headers, F.col("record"), sheets)
    validation_results = validated_headers.select(
        "file_id", *VALIDATION_COLUMNS, *LAYOUT_COLUMNS
    )
    return _validate_records(join_lookup(records, validation_results, "file_id"))


def reparse_quarantined_files(
    quarantine: DataFrame, sheets: Sequence[Sheet]
) -> DataFrame:
    """Like ``parse_deliveries``, for fully quarantined files whose text is already decoded."""
    records = quarantine.selectExpr(
        *FILE_COLUMNS, "record_number", "record", "true AS is_utf8"
    )
    return parse_records(records, sheets)


def strip_preamble(text: Column) -> Column:
    """Drop the leading line of free text if the file's kind has a preamble."""
    has_preamble = F.col("file_kind").isin(
        [sheet.kind for sheet in SHEETS if sheet.has_preamble]
    )
    return F.when(has_preamble, csv.drop_first_line(text)).otherwise(text)


def _validate_header(
    files: DataFrame, header: Column, sheets: Sequence[Sheet]
) -> DataFrame:
    """Add each file's validation result, column ``positions`` and header ``width``."""

    def lookup_by_kind(get_value: Callable[[Sheet], list], value_type: str) -> Column:
        lookup_json = json.dumps({sheet.kind: get_value(sheet) for sheet in sheets})
        return F.from_json(F.lit(lookup_json), f"map<string, {value_type}>")[
            F.col("file_kind")
        ]

    def find_position(candidates: Column) -> Column:
        indexes = F.transform(
            candidates, lambda candidate: F.array_position("names", candidate) - 1
        )
        return F.coalesce(F.get(F.array_remove(indexes, -1), 0), F.lit(-1)).cast("int")

    header_names = F.transform(
        csv.split_fields(header),
        lambda field: strip_whitespace(csv.unquote_field(field)),
    )
    positions = F.transform(
        lookup_by_kind(lambda s: s.spellings, "array<array<string>>"), find_position
    )
    missing_headers = F.filter(
        lookup_by_kind(lambda s: list(s.required), "array<string>"),
        lambda _, i: F.get("positions", i) < 0,
    )
    status = (
        F.when(F.isnull("missing"), "unknown_kind")
        .when(F.size("names") == 0, "empty")
        .when(F.size("missing") > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("names", F.coalesce(header_names, F.array()))
        .withColumn("positions", positions)
        .withColumn("missing", F.sort_array(missing_headers))
        .withColumns(
            {
                "encoding": F.when(F.col("is_utf8"), "utf-8").otherwise("cp1252"),
                "status": status,
                "missing_headers": F.nullif(F.array_join("missing", ","), F.lit("")),
                "width": F.size("names"),
            }
        )
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Accept or reject numbered records using their file's validation and layout columns."""
    reason = F.when(F.col("status") != "ok", F.col("status")).when(
        F.size("fields") > F.col("width"), "too_many_fields"
    )
    values = F.transform(
        "positions", lambda position: csv.unquote_field(F.get("fields", position))
    )
    return (
        records.withColumn("fields", csv.split_fields(F.col("record")))
        .withColumn("reason", reason)
        .select(
            *FILE_COLUMNS,
            *VALIDATION_COLUMNS,
            F.coalesce("record_number", F.lit(0)).cast("long").alias("record_number"),
            "reason",
            F.when(F.isnotnull("reason"), F.col("record")).alias("record"),
            F.when(F.isnull("reason"), values).alias("values"),
        )
    )


def get_accepted_records(
    parsed: DataFrame, sheet: Sheet, *file_columns: str
) -> DataFrame:
    """Return a sheet's accepted records as its raw table, with any ``file_columns`` first."""
    is_accepted = (F.col("file_kind") == sheet.kind) & F.expr(
        "record_number > 0 AND reason IS NULL"
    )
    return project_sheet_columns(parsed.filter(is_accepted), sheet, *file_columns)


def project_sheet_columns(
    parsed: DataFrame, sheet: Sheet, *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, then expand ``values`` into the sheet's named columns."""
    value_exprs = (
        f"values[{position}] AS {column}"
        for position, column in enumerate(sheet.columns)
    )
    return parsed.selectExpr(*passthrough_columns, *value_exprs)


def get_quarantined_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected files (record 0) and records, with their path, reason and raw text."""
    return parsed.filter(F.isnotnull("reason")).select(
        *FILE_COLUMNS, "record_number", "reason", "missing_headers", "record"
    )


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Return each file's encoding, status, missing headers and accepted/rejected record counts."""
    is_data = F.col("record_number") > 0
    return parsed.groupBy(*FILE_COLUMNS, *VALIDATION_COLUMNS).agg(
        F.count_if(is_data & F.isnull("reason")).alias("accepted_records"),
        F.count_if(is_data & F.isnotnull("reason")).alias("rejected_records"),
    )
