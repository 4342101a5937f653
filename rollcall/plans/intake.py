"""Batch ingestion jobs for delivered CSV files.

Jobs accept ``files`` as a deliveries DataFrame or a folder path, and write rejected input and the
rejection reasons to ``quarantine`` in the output folder. ``sheets`` can supply site-specific
header names.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import nullify_placeholder
from rollcall.functions.times import TIME_FORMATS, TimeForm
from rollcall.operators.prepare import prepare_accounts
from rollcall.schemas import DIRECTORY, ROSTER, SHEETS, Sheet
from rollcall.sources import deliveries
from rollcall.sources.csv_folders import parse_folder
from rollcall.sources.landing import LandingZone
from rollcall.sources.reports import write_report
from rollcall.sources.scratch import materialize

FileSource = DataFrame | str


def check_files(
    spark: SparkSession,
    files: FileSource,
    output: str,
    sheets: Sequence[Sheet] = SHEETS,
) -> DataFrame:
    """Return each file's encoding, header errors and counts of valid and rejected records."""
    parsed = materialize(_parse_files(spark, files, sheets).drop("values"))
    write_report(deliveries.get_quarantined_records(parsed), output, "quarantine")
    return deliveries.file_verdicts(parsed)


def land_files(
    spark: SparkSession,
    files: FileSource,
    output: str,
    sheets: Sequence[Sheet] = SHEETS,
) -> LandingZone:
    """Write valid records to ``landed``, one table per file kind, and quarantine the rest."""
    landing_zone = LandingZone(spark, f"{output}/landed")
    landing_zone.take_in(_parse_files(spark, files, sheets))
    write_report(landing_zone.quarantine(), output, "quarantine")
    return landing_zone


def replay_quarantine(
    spark: SparkSession, output: str, sheets: Sequence[Sheet]
) -> LandingZone:
    """Reprocess files quarantined for header errors and land those that a header mapping fixes.

    The replay is idempotent and does not need the original files.
    """
    landing_zone = LandingZone(spark, f"{output}/landed")
    landing_zone.replay(sheets)
    write_report(landing_zone.quarantine(), output, "quarantine")
    return landing_zone


def load_rosters(
    spark: SparkSession,
    files: FileSource,
    output: str,
    sheets: Sequence[Sheet] = SHEETS,
) -> DataFrame:
    """Load records from all roster files as strings, with the source file path."""
    records = _load(spark, files, output, sheets, ROSTER.kind)
    return records.withColumns(
        {column: nullify_placeholder(column) for column in ROSTER.columns}
    )


def load_accounts(
    spark: SparkSession,
    files: FileSource,
    output: str,
    sheets: Sequence[Sheet] = SHEETS,
    time_forms: Sequence[TimeForm] = TIME_FORMATS,
) -> DataFrame:
    """Load records from all directory exports as typed accounts, with the source file path."""
    records = _load(spark, files, output, sheets, DIRECTORY.kind)
    return prepare_accounts(records, time_forms, keep=["file_path"])


def _load(
    spark: SparkSession,
    files: FileSource,
    output: str,
    sheets: Sequence[Sheet],
    kind: str,
) -> DataFrame:
    (sheet,) = (sheet for sheet in sheets if sheet.kind == kind)
    matching_files = (
        files if isinstance(files, str) else files.filter(F.col("file_kind") == kind)
    )
    landing_zone = land_files(spark, matching_files, output, [sheet])
    return landing_zone.records(sheet).select("file_path", *sheet.columns)


def _parse_files(
    spark: SparkSession, files: FileSource, sheets: Sequence[Sheet]
) -> DataFrame:
    if isinstance(files, str):
        return parse_folder(spark, files, sheets)
    return deliveries.parse_deliveries(files, sheets)
