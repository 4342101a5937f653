"""Test post-review tracking on a small synthetic dataset with hand-computed expected results."""

from datetime import datetime
from itertools import count

import pytest

from rollcall import InputError, cli
from rollcall.queries import history
from tests.support import bag, read_report_records, write_tables

OPTIONS = ["--as-of", "2024-02-01", "--domain", "example.com"]
NEW_YEAR_TIMESTAMP = "2024-01-01 00:00:00"
_update_ids = count()


def account(login: str, **overrides) -> dict:
    identity = {"login": login, "given_name": login, "email": f"{login}@example.com"}
    return {**identity, "title": "Clerk", "member_of": "Staff", **overrides}


def update(login: str, modified: datetime, **overrides) -> dict:
    change_metadata = {
        "update_id": next(_update_ids),
        "modified": modified,
        "is_deleted": False,
    }
    return {**account(login), **change_metadata, **overrides}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    people = [
        account(login, first_name=login, full_name=login)
        for login in ("ann", "bo", "cy")
    ]
    accounts = [
        account(
            "ann",
            member_of="Staff,VPN,Payments",
            enabled="False",
            modified=NEW_YEAR_TIMESTAMP,
        ),
        account("ann", enabled="True"),
        account("bo", last_logon="2023-12-17 23:59:59"),
        account("cy", last_logon="2024-01-31 09:00:00", password_not_required="True"),
        account("gone"),
        account("a-nobody", email=None),
    ]
    updates = [
        update("gone", datetime(2024, 1, 31, 23, 59), is_deleted=True),
        update("gone", datetime(2024, 2, 2)),
        update("gone", datetime(2024, 5, 1), enabled=False),
        update("bo", datetime(2024, 2, 1), last_logon=datetime(2023, 12, 18)),
        update("a-nobody", datetime(2024, 3, 15, 12), is_deleted=True),
        update("ann", datetime(2024, 4, 3, 8), member_of=None),
        update("ann", datetime(2024, 4, 3, 8), member_of="staff, vpn ,Ops"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("quarter"),
        hr_roster=people,
        role_baseline=people,
        directory_accounts=accounts,
        account_updates=updates[::-1] * 2,
    )


def test_classifies_findings_as_open_fixed_or_reopened(spark, folder):
    assert sorted(history.revocation_follow_up(spark, folder).collect()) == [
        ("group_additions", "ann", "payments", "fixed", datetime(2024, 4, 3, 8), 62),
        ("group_additions", "ann", "vpn", "reopened", datetime(2024, 4, 3, 8), 62),
        ("orphan_accounts", "gone", "(none)", "fixed", datetime(2024, 5, 1), 90),
        (
            "ownerless_admins",
            "a-nobody",
            "(none)",
            "fixed",
            datetime(2024, 3, 15, 12),
            43,
        ),
        ("password_not_required", "cy", "(none)", "open", None, None),
        ("stale_logons", "bo", "(none)", "fixed", datetime(2024, 2, 1), 0),
    ]


def test_access_as_of_includes_updates_at_exact_timestamp(spark, folder):
    assert set(bag(history.access_as_of(spark, folder))) == {
        ("ann", "staff", True, "export", datetime(2024, 1, 1)),
        ("ann", "vpn", False, "export", datetime(2024, 1, 1)),
        ("ann", "payments", False, "export", datetime(2024, 1, 1)),
        ("bo", "staff", None, "feed", datetime(2024, 2, 1)),
        ("cy", "staff", None, "export", None),
        ("gone", "staff", None, "feed", datetime(2024, 2, 2)),
    }
    with pytest.raises(InputError, match="not lie before"):
        history.access_as_of(spark, folder, moment=datetime(2024, 1, 31))


def test_cli_access_as_of_accepts_custom_timestamp(spark, folder, tmp_path):
    moment_args = ["--moment", "2024-03-15 11:59:59"]
    cli.main(
        [
            "access-as-of",
            "--tables",
            folder,
            "--output",
            str(tmp_path),
            *OPTIONS,
            *moment_args,
        ]
    )
    assert read_report_records(tmp_path / "access_as_of")[0]["login"] == "a-nobody"


def test_next_review_classifies_findings_as_new_repeated_or_gone(
    spark, folder, tmp_path
):
    options = [
        "--tables",
        folder,
        "--output",
        str(tmp_path),
        "--next-date",
        "2024-05-01",
    ]
    cli.main(["repeat-findings", *options, *OPTIONS])
    assert sorted(
        tuple(r.values()) for r in read_report_records(tmp_path / "repeat_findings")
    ) == [
        ("group_additions", "ann", "ops", "new"),
        ("group_additions", "ann", "payments", "gone"),
        ("group_additions", "ann", "vpn", "gone"),
        ("orphan_accounts", "gone", "(none)", "repeated"),
        ("ownerless_admins", "a-nobody", "(none)", "gone"),
        ("password_not_required", "cy", "(none)", "repeated"),
        ("stale_logons", "bo", "(none)", "repeated"),
        ("stale_logons", "cy", "(none)", "new"),
    ]
    partitions = sorted(path.name for path in (tmp_path / "findings").iterdir())
    assert partitions == ["review_date=2024-02-01", "review_date=2024-05-01"]
