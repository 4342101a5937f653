"""End-to-end review cycles: run from raw files to reports, or resume after an interruption."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.intake import FileSource, land_files
from rollcall.plans.progress import ProgressTracker
from rollcall.plans.stages import close_review, run_review
from rollcall.policy import Policy
from rollcall.schemas import SHEETS, TOKENS_TABLE, Sheet
from rollcall.sources.tables import Tables


def run_review_from_files(
    spark: SparkSession,
    files: FileSource,
    tokens: DataFrame | str,
    output: str,
    policy: Policy,
    sheets: Sequence[Sheet] = SHEETS,
) -> dict[str, DataFrame]:
    """Run both stages on the valid records in the delivered files and return all sixteen reports.

    ``files`` is a deliveries DataFrame, or a folder with one subfolder of CSV files per file kind.
    """
    landing_zone = land_files(spark, files, output, sheets)
    tables = Tables(
        spark,
        **{s.table: landing_zone.records(s) for s in sheets},
        **{TOKENS_TABLE: tokens},
    )
    return _run_both_stages(tables, output, policy, ProgressTracker(spark))


def resume_review(
    tables: Tables,
    output: str,
    policy: Policy,
    on_step: Callable[[str], None] | None = None,
) -> dict[str, DataFrame]:
    """Run both stages, skipping steps completed by a previous run with the same output folder.

    Rerunning a finished review is a no-op. A folder started with a different policy or different
    inputs is rejected, since its reports would be inconsistent; the worklist may change until
    stage 2 begins. Returns all sixteen reports.
    """
    progress = ProgressTracker(tables.spark, f"{output}/_progress", on_step)
    return _run_both_stages(tables, output, policy, progress)


def _run_both_stages(
    tables: Tables, output: str, policy: Policy, progress: ProgressTracker
) -> dict[str, DataFrame]:
    stage_one_reports = run_review(tables, output, policy, progress)
    return stage_one_reports | close_review(
        tables, f"{output}/master", output, policy, progress
    )
