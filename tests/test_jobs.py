"""Test the jobs that write output: both review stages, full cycles, reruns and the CLI."""

from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollcall import InputError, Review, Tables, cli, schemas
from rollcall.plans import cycles, handover, stages
from rollcall.queries import jobs
from rollcall.queries.common import EXAMPLE_POLICY as POLICY
from rollcall.sources.landing import LandingZone
from tests.small_company import write_company_files
from tests.support import (
    bag,
    get_expected_rows,
    get_file_mtimes,
    read_table,
    read_report_records,
)

REPORTS = stages.OPENING_REPORTS | stages.CLOSING_REPORTS
POLICY_OPTIONS = ["--as-of", "2024-02-01", "--domain", "example.com"]


@pytest.fixture
def tables(spark, dirty_folder) -> Tables:
    return Tables.in_folder(spark, dirty_folder)


def make_failing_callback(failing_step: str):
    def on_step(step: str) -> None:
        if step == failing_step:
            raise InterruptedError(step)

    return on_step


def read_column_values(report_path: Path, column: str = "login") -> list[str]:
    return sorted(record[column] for record in read_report_records(report_path))


def test_writes_nothing_when_required_column_is_missing(
    spark, tables, dirty_folder, tmp_path
):
    contractors_df = tables[schemas.CONTRACTORS.table].drop("email")
    invalid_tables = Tables.in_folder(
        spark, dirty_folder, contractor_list=contractors_df
    )
    with pytest.raises(InputError, match="contractor_list.*email"):
        stages.run_review(invalid_tables, str(tmp_path), POLICY)
    assert not get_file_mtimes(tmp_path)


def test_saved_packets_are_sorted_by_supervisor(tables, tmp_path):
    handover.save_packets(Review(tables, POLICY), str(tmp_path))
    files = sorted(tmp_path.glob("*/part-*"))
    supervisors = [
        name for file in files for name in pq.read_table(file)["supervisor"].to_pylist()
    ]
    assert len(set(supervisors)) > 1
    assert supervisors == sorted(supervisors)


def test_merging_account_updates_is_idempotent(tables, dirty_folder, tmp_path):
    for _ in range(2):
        merged_df = handover.update_account_table(Review(tables, POLICY), str(tmp_path))
        assert bag(merged_df) == get_expected_rows(
            dirty_folder, "merge_account_updates"
        )


def test_cli_runs_both_stages_with_edited_worklist(spark, tmp_path, capsys):
    input_paths = write_company_files(tmp_path)
    output_dir = tmp_path / "out"
    input_paths["reviewed_worklist"] = str(tmp_path / "edited.csv")
    options = ["--output", str(output_dir)]
    for option, table in cli.INPUT_OPTIONS.items():
        options += [option, input_paths[table]] if table in input_paths else []

    cli.main(["run-review", *options, *POLICY_OPTIONS])
    assert "orphan_accounts" in capsys.readouterr().out
    assert read_column_values(output_dir / "reports/orphan_accounts") == [
        "ffox",
        "lleft",
    ]

    (worklist_path,) = (output_dir / "reports/review_worklist").glob("*.csv")
    edited_csv = worklist_path.read_text().replace(
        "flo@home.test,,", "flo@home.test,,ffox"
    )
    (tmp_path / "edited.csv").write_text(edited_csv)
    cli.main(["close-review", *options, *POLICY_OPTIONS, "--logon-days", "100"])
    assert "ffox" in read_column_values(output_dir / "reports/role_sheet")
    assert read_column_values(output_dir / "reports/stale_logons") == ["ddunn"]

    cli.main(["new-names", *options])
    assert read_column_values(output_dir / "new_names", "name") == [
        "cy cole",
        "hal hart",
    ]


def test_cli_processes_input_directory(spark, tmp_path):
    tokens_path = write_company_files(tmp_path)["exclusion_tokens"]
    output_dir = tmp_path / "out"
    (tmp_path / "files/hr/broken.csv").write_text("First Name\nEve\n")
    options = ["--files", str(tmp_path / "files"), "--output", str(output_dir)]

    cli.main(["check-files", *options])
    status_counts = Counter(
        record["status"] for record in read_report_records(output_dir / "file_verdicts")
    )
    assert status_counts == {"ok": 5, "missing_columns": 1}

    cli.main(
        [
            "load-rosters",
            "--files",
            str(tmp_path / "files/hr"),
            "--output",
            str(output_dir),
        ]
    )
    assert "O’Neil" in read_column_values(output_dir / "roster_records", "last_name")

    cli.main(["review-files", *options, "--tokens", tokens_path, *POLICY_OPTIONS])
    assert {path.name for path in (output_dir / "reports").iterdir()} == set(REPORTS)
    assert read_column_values(output_dir / "reports/stale_logons") == [
        "bbaker",
        "ddunn",
    ]
    assert len(read_report_records(output_dir / "quarantine")) == 2

    cli.main(["monitor", "file_intake", *options, *POLICY_OPTIONS])
    daily_stats = read_report_records(output_dir / "reports/file_intake")
    assert sum(int(day["landed_records"]) for day in daily_stats) == 9 + 14 + 8 + 3 + 3


def test_cli_close_review_reads_custom_file_formats(spark, tmp_path):
    input_paths = write_company_files(tmp_path)
    output_dir = tmp_path / "out"
    master_csv = (
        "login,name,email,title,member_of\nzb,Zoë B ,NA,,staff\nyc,y c,y@x,Clerk,\n"
    )
    (tmp_path / "master.csv").write_bytes(master_csv.encode("cp1252"))
    headers = ",".join(schemas.DIRECTORY.required).replace("LastLogonDate", "Seen")
    (tmp_path / "export.csv").write_text(
        f"export\n{headers}\nzb,,,,,,,,01.11.2023 08:00,\nyc,,,,,,,,2023-11-01 08:00:00,\n"
    )
    cli.main(
        [
            "close-review",
            "--output",
            str(output_dir),
            "--master",
            f"{tmp_path}/master.csv",
        ]
        + [
            "--roster",
            input_paths["hr_roster"],
            "--reviewed",
            input_paths["reviewed_worklist"],
        ]
        + ["--accounts", f"{tmp_path}/export.csv", "--time-form", "dd.MM.yyyy HH:mm"]
        + ["--header", "accounts", "Seen", "LastLogonDate", *POLICY_OPTIONS]
    )
    (stale_logon,) = read_report_records(output_dir / "reports/stale_logons")
    assert list(stale_logon.values()) == [
        "Zoë B ",
        "zb",
        "NA",
        "",
        "2023-11-01 08:00:00",
        "92",
    ]
    counts = [
        list(record.values())
        for record in read_report_records(output_dir / "unreadable_times")
    ]
    assert ["last_logon", "2", "1"] in counts
    assert (tmp_path / "master.csv").read_bytes() == master_csv.encode("cp1252")


def test_rejects_master_csv_with_missing_columns(spark, tables, tmp_path):
    (tmp_path / "master.csv").write_text("name,login\nann,a\n")
    with pytest.raises(InputError, match="missing_columns: email,member_of,title"):
        stages.close_review(tables, f"{tmp_path}/master.csv", f"{tmp_path}/out", POLICY)


def test_quarantine_replay_with_header_mapping_is_idempotent(spark, tmp_path):
    files = {
        "plain.csv": "TITLE,NAME,EMAIL\nt,plain,e\nt,wide,e,x\n",
        "own.csv": "Who ,Job,EMAIL,TITLE\nown,ignored,e,t\nown wide,j,e,t,x\n",
        "hopeless.csv": "Who\nlost\n",
    }
    (tmp_path / "contractors").mkdir()
    for name, content in files.items():
        (tmp_path / "contractors" / name).write_text(content)
    output_args = ["--output", f"{tmp_path}/out"]
    cli.main(["land-files", "--files", f"{tmp_path}/contractors", *output_args])
    header_args = [
        "--header",
        "contractors",
        "Who",
        "NAME",
        "--header",
        "contractors",
        "Job",
        "TITLE",
    ]
    for _ in range(2):
        cli.main(["replay-quarantine", *output_args, *header_args])
        landed_df = LandingZone(spark, f"{tmp_path}/out/landed").records(
            schemas.CONTRACTORS
        )
        assert bag(landed_df["full_name", "title", "replayed"]) == Counter(
            [("plain", "t", False), ("own", "t", True)]
        )
        quarantined = read_report_records(tmp_path / "out/quarantine")
        assert sorted(
            (r["record"], r["reason"], r["missing_headers"]) for r in quarantined
        ) == [
            ("Who", "missing_columns", "EMAIL,TITLE"),
            ("lost", "missing_columns", "EMAIL,TITLE"),
            ("own wide,j,e,t,x", "too_many_fields", ""),
            ("t,wide,e,x", "too_many_fields", ""),
        ]
    with pytest.raises(SystemExit, match="no header 'Name'"):
        cli.main(
            [
                "replay-quarantine",
                *output_args,
                "--header",
                "contractors",
                "Who",
                "Name",
            ]
        )


def test_cli_reports_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="hr_roster"):
        cli.main(["new-names", "--output", str(tmp_path)])


def test_cli_runs_query_by_name(spark, dirty_folder, tmp_path):
    options = ["--tables", dirty_folder, "--output", str(tmp_path), *POLICY_OPTIONS]
    cli.main(["query", "conflicting_groups", *options, "--forbid", "vpn", "ops"])
    assert set(read_column_values(tmp_path / "conflicting_groups", "group_b")) == {
        "ops"
    }
