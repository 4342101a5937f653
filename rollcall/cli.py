"""Command-line interface: ``python -m rollcall <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.functions.times import TIME_FORMATS, TimeForm
from rollcall.plans import cycles, follow_up, handover, intake, models, stages
from rollcall.plans.review import Review
from rollcall.policy import Policy
from rollcall.queries.catalog import QUERIES
from rollcall.sources.reports import write_report
from rollcall.sources.tables import Tables
from rollcall.streaming.catalog import MONITORS
from rollcall.streaming.intake import FolderIntake

# Maps each path option to its input table.
INPUT_OPTIONS = {
    "--roster": schemas.ROSTER.table,
    "--accounts": schemas.DIRECTORY.table,
    "--baseline": schemas.BASELINE.table,
    "--contractors": schemas.CONTRACTORS.table,
    "--reviewed": schemas.REVIEWED.table,
    "--tokens": schemas.TOKENS_TABLE,
    "--feed": schemas.FEED_TABLE,
    "--labels": schemas.LABELS_TABLE,
}
# Jobs that take a review and an output folder.
REVIEW_EXPORT_JOBS = {
    "next-baseline": handover.save_next_baseline,
    "packets": handover.save_packets,
    "merge-feed": handover.update_account_table,
    "train-account-kinds": models.train_account_kinds,
    "score-account-kinds": models.score_account_kinds,
    "train-owner-links": models.train_owner_links,
}
# Jobs that take a folder of CSV files, each paired with the name of its output report.
FILE_JOBS = {
    "check-files": (intake.check_files, "file_verdicts"),
    "load-rosters": (intake.load_rosters, "roster_records"),
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the active Spark session, creating a session if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"rollcall {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except schemas.InputError as error:
        raise SystemExit(f"rollcall: {error}") from error


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: reconcile the sheets, save the access master and write ten reports."""
    _print_counts(
        stages.run_review(_load_tables(spark, args), args.output, _build_policy(args))
    )


def _close_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: apply the corrected worklist to the saved master and write six reports."""
    master_path = args.master or f"{args.output}/master"
    _print_counts(
        stages.close_review(
            _load_tables(spark, args), master_path, args.output, _build_policy(args)
        )
    )


def _resume_review(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both stages, skipping work that a previous run completed in the same output folder."""
    _print_counts(
        cycles.resume_review(
            _load_tables(spark, args), args.output, _build_policy(args)
        )
    )


def _review_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run both stages on a folder of CSV files, quarantining invalid files and records."""
    site_config = _build_policy(args), _get_sheet_schemas(args)
    _print_counts(
        cycles.run_review_from_files(
            spark, args.files, args.tokens, args.output, *site_config
        )
    )


def _run_file_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, report_name = FILE_JOBS[args.command]
    write_report(
        job(spark, args.files, args.output, _get_sheet_schemas(args)),
        args.output,
        report_name,
    )


def _load_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all directory exports as typed account records, each with its source file path."""
    site_config = _get_sheet_schemas(args), _get_time_formats(args)
    accounts = intake.load_accounts(spark, args.files, args.output, *site_config)
    write_report(accounts, args.output, "account_records")


def _land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write valid CSV records to one table per file kind, and quarantine the rest."""
    intake.land_files(spark, args.files, args.output, _get_sheet_schemas(args))


def _replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the quarantined files that pass validation with the --header mappings."""
    intake.replay_quarantine(spark, args.output, _get_sheet_schemas(args))


def _report_repeat_findings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rerun the review for a later date and report which findings are new, repeated or resolved."""
    review = Review(_load_tables(spark, args), _build_policy(args))
    findings = follow_up.repeat_findings(review, args.next_date, args.output)
    write_report(findings, args.output, "repeat_findings", order_by="login")


def _report_access_as_of(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report each login's group memberships at a point in time after the export."""
    memberships = follow_up.access_as_of(
        Review(_load_tables(spark, args), _build_policy(args)), args.moment
    )
    write_report(memberships, args.output, "access_as_of", order_by="login")


def _report_new_names(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report everyone on the roster whose name is not in the previous role sheet."""
    stages.check_names(_load_tables(spark, args), args.output)


def _run_review_export_job(spark: SparkSession, args: argparse.Namespace) -> None:
    REVIEW_EXPORT_JOBS[args.command](
        Review(_load_tables(spark, args), _build_policy(args)), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query on a folder of Parquet tables and write its result as a report."""
    write_report(
        QUERIES[args.name](spark, args.tables, _build_policy(args)),
        args.output,
        args.name,
    )


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process new data since a monitor's last run, then write its result as a report."""
    review = Review(_load_tables(spark, args), _build_policy(args))
    if args.inbox:
        monitor = MONITORS[args.name](review, args.output)
        stream = monitor.read_inbox(args.inbox)
    elif args.name == "file_intake":
        monitor = FolderIntake(review, args.output, args.files)
        stream = monitor.read_arrivals()
    else:
        raise schemas.InputError(
            f"{args.name} reads the change feed, so it needs --inbox"
        )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    monitor.start(stream, **trigger).awaitTermination()
    write_report(monitor.result(), f"{args.output}/reports", args.name)


def _print_counts(reports: dict[str, DataFrame]) -> None:
    stages.count_report_rows(reports).show(len(reports), truncate=False)


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    table_paths = {
        table: vars(args)[table]
        for table in INPUT_OPTIONS.values()
        if vars(args)[table]
    }
    if args.tables:
        return Tables.in_folder(
            spark, args.tables, _get_sheet_schemas(args), **table_paths
        )
    return Tables(spark, _get_sheet_schemas(args), **table_paths)


def _get_sheet_schemas(args: argparse.Namespace) -> Sequence[schemas.Sheet]:
    header_map = {}
    for kind, source_header, standard_header in args.header:
        header_map.setdefault(kind, {})[source_header] = standard_header
    return schemas.apply_header_map(header_map)


def _get_time_formats(args: argparse.Namespace) -> tuple[TimeForm, ...]:
    return tuple(args.time_form) or TIME_FORMATS


def _build_policy(args: argparse.Namespace) -> Policy:
    return Policy(
        as_of=args.as_of,
        domain=args.domain,
        admin_marker=args.admin_marker,
        group_separator=args.group_separator,
        logon_days=args.logon_days,
        password_days=args.password_days,
        forbidden_pairs=tuple(map(tuple, args.forbid)),
        time_forms=_get_time_formats(args),
    )


def _build_input_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    inputs = parser.add_argument_group("inputs")
    inputs.add_argument(
        "--tables", help="folder of <table>.parquet, for inputs not given singly"
    )
    for option, table in INPUT_OPTIONS.items():
        inputs.add_argument(
            option, dest=table, metavar="PATH", help=f"location of {table}"
        )
    return parser


def _build_format_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = partial(
        parser.add_argument_group("formats").add_argument, action="append", default=[]
    )
    add(
        "--header",
        nargs=3,
        metavar=("KIND", "OWN", "STANDARD"),
        help="another name for a header",
    )
    add(
        "--time-form",
        type=TimeForm.of,
        metavar="PATTERN",
        help="such as 'dd/MM/yyyy HH:mm:ss'",
    )
    return parser


def _build_policy_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    add = parser.add_argument_group("policy").add_argument
    add(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="review date, as 2024-02-01",
    )
    add("--domain", required=True, help="company mail domain")
    add(
        "--admin-marker",
        default=Policy.admin_marker,
        help="regular expression for admin logins",
    )
    add(
        "--group-separator",
        default=Policy.group_separator,
        help="character between groups",
    )
    add(
        "--logon-days",
        type=int,
        default=Policy.logon_days,
        help="limit for idle accounts",
    )
    add(
        "--password-days",
        type=int,
        default=Policy.password_days,
        help="limit for password age",
    )
    add(
        "--forbid",
        nargs=2,
        action="append",
        default=[],
        metavar="GROUP",
        help="a forbidden pair",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollcall", description="User-access reviews on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    inputs = _build_input_parser()
    formats = _build_format_parser()
    policy = _build_policy_parser()

    def add_command(
        name: str,
        handler: Command,
        *option_parsers: argparse.ArgumentParser,
        doc: str | None = None,
    ) -> argparse.ArgumentParser:
        summary = (doc or handler.__doc__).splitlines()[0]
        parents = [*option_parsers, formats]
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
        subparser.set_defaults(run=handler)
        return subparser

    add_command("run-review", _run_review, inputs, policy)
    close_parser = add_command("close-review", _close_review, inputs, policy)
    close_parser.add_argument(
        "--master", help="stage 1's master, or CSV of it (default: OUTPUT/master)"
    )
    add_command("resume-review", _resume_review, inputs, policy)
    add_command("new-names", _report_new_names, inputs)
    repeat_parser = add_command(
        "repeat-findings", _report_repeat_findings, inputs, policy
    )
    repeat_parser.add_argument(
        "--next-date", required=True, type=date.fromisoformat, help="as 2024-05-01"
    )
    access_parser = add_command("access-as-of", _report_access_as_of, inputs, policy)
    access_parser.add_argument(
        "--moment", required=True, type=datetime.fromisoformat, help="without zone"
    )
    for name, job in REVIEW_EXPORT_JOBS.items():
        add_command(name, _run_review_export_job, inputs, policy, doc=job.__doc__)

    files_help = "folder with one subfolder of CSV files per kind"
    review_files_parser = add_command("review-files", _review_files, policy)
    review_files_parser.add_argument("--files", required=True, help=files_help)
    review_files_parser.add_argument(
        "--tokens", required=True, help=f"location of {schemas.TOKENS_TABLE}"
    )
    file_parsers = [
        add_command(name, _run_file_job, doc=job.__doc__)
        for name, (job, _) in FILE_JOBS.items()
    ]
    file_parsers += [
        add_command("load-accounts", _load_accounts),
        add_command("land-files", _land_files),
    ]
    for file_parser in file_parsers:
        file_parser.add_argument("--files", required=True, help="folder of CSV files")
    add_command("replay-quarantine", _replay_quarantine)

    query_parser = add_command("query", _run_query, policy)
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet"
    )

    monitor_parser = add_command("monitor", _run_monitor, inputs, policy)
    monitor_parser.add_argument("name", choices=list(MONITORS))
    monitor_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    source_group = monitor_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--inbox", help="folder in which Parquet files arrive")
    source_group.add_argument("--files", help=f"for file_intake: {files_help}")
    return parser
