"""Test the analysis queries on a second small company against manually computed results.

All people and accounts are synthetic test data.
"""

from dataclasses import replace
from datetime import datetime

import pytest

from rollcall import Review, Tables
from rollcall.operators.access_risk import unused_groups
from rollcall.queries.catalog import QUERIES
from rollcall.queries.common import EXAMPLE_POLICY
from tests.support import format_rows, write_tables

POLICY = replace(EXAMPLE_POLICY, domain="x")
PAYER_GROUPS = "staff,ledger,payments request,payments approve"
LATELY = "2024-01-31 09:00:00"
EARLIER = "2024-01-22 09:00:00"
IDLE = "2023-12-17 23:59:59"

SHEETS = {
    "hr_roster": """
        first_name | email   | title    | department | office | supervisor
        Ann        | ann@x   | Manager  | Finance    | Oslo   | Ann
        Bo         | bo@x    | Clerk    | Finance    | Oslo   | Ann
        Bo         | bo@x    | Clerk    | Finance    | Oslo   | Ann
        Cy         | cy@x    | Clerk    | Finance    | Rome   | Ann
        Di         | di@home | Clerk    | Finance    | Rome   | Ann
        Ed         | ed@x    | Engineer | Platform   | Oslo   | Ann
        Flo        | flo@x   | Engineer | Platform   | Oslo   | Ann
        Gus        | gus@x   | Engineer | Platform   | Oslo   | Ed
        Hal        |         |          |            |        | Ivy
        Ivy        |         |          |            |        | Hal
        Jo         |         |          |            |        | Lee
    """,
    "role_baseline": f"""
        full_name | email | login | title    | department | member_of        | admin_member_of
        Ann       | ann@x | ann   | Manager  | Finance    | {PAYER_GROUPS}          | admins
        Bo        | bo@x  | bo    | Clerk    | Finance    | staff,ledger,fax |
        Cy        | cy@x  | cy    | Clerk    | Finance    | staff,ledger     |
        Di        | di@x  | di    | Clerk    | Finance    | staff,ledger     |
        Ed        | ed@x  | ed    | Clerk    | Finance    | staff,ledger     |
        Gus       | gus@x | gus   | Engineer | Platform   | staff,code       |
        Lee       | lee@x | lee   | Clerk    | Finance    | staff            |
        Old       | old@x | old   |          |            |                  |
    """,
    "directory_accounts": f"""
        login   | given_name | email      | title  | member_of               | enabled | last_logon
        ann     | Ann        | ann@x      | Clerk  | {PAYER_GROUPS}                 | True    | {LATELY}
        bo      | Bo         | bo@x       | Clerk  | staff,ledger,payee edit | True    | {IDLE}
        bo2     | Bo         | bo@x       | Clerk  | payments approve        | True    |
        cy      | Cy         | cy@x       | Clerk  | staff,ledger,chess      | unknown | {LATELY}
        di      | Di         | di@x       | Clerk  | staff,ledger,golf       | False   | {LATELY}
        ed      | Ed         | ed@x       | Wizard | staff,ledger,code       | True    | {LATELY}
        flo     | Flo        | flo@x      | Clerk  | staff,code              | True    | {LATELY}
        a-ann   | Ann        |            |        | admins,root             | True    | {LATELY}
        lee     | Lee        | lee@x      |        | staff                   | True    | {EARLIER}
        svc-lee | Lee        | svc@x      |        |                         | True    | {IDLE}
        kim     | Kim        | kim@vendor |        | vendors                 | True    | {LATELY}
        KIM     |            |            |        |                         | False   |
    """,
    "contractor_list": "full_name | email \n Kim | kim@vendor",
    "reviewed_worklist": "full_name | login \n gus | lee \n Jo | lee \n hal | di",
    "group_nesting": "group_name | member_of \n Code | builders \n builders | code,admins",
}
TOKENS = [
    {"token": token, "applies_to": "service_login"} for token in ("svc", "-lee", "zzz")
]
# Flo's group memberships by day of February. None marks the account's deletion.
FLO_GROUP_LISTS = {2: "staff", 3: "Staff , vpn", 4: "VPN,staff", 8: None}

# Each case is (query, filter, columns, expected rows). Rows are delimited by ", ", columns by "/".
EXPECTED_RESULTS = [
    (
        "input_profile",
        "column_name = 'enabled'",
        "row_count/missing_count/unreadable_count/distinct_count/max_length",
        "12/0/1/3/7",
    ),
    (
        "email_coverage",
        "status != 'linked' OR hr_rows != 1",
        "email/hr_rows/status",
        "bo@x/2/linked, kim@vendor/0/linked, di@home/1/person_only, gus@x/1/person_only, "
        "di@x/0/account_only, lee@x/0/account_only, svc@x/0/account_only, old@x/0/baseline_only",
    ),
    (
        "ambiguous_keys",
        "true",
        "source/key_value/distinct_rows",
        "hr/bo/1, hr/bo@x/1, accounts/bo/2, accounts/bo@x/2, accounts/ann/2, accounts/lee/2, "
        "accounts/kim/2",
    ),
    (
        "questionable_corrections",
        "true",
        "name/doubt",
        "gus/entered_for_several_names, Jo/entered_for_several_names, Jo/not_on_roster, "
        "hal/belongs_to_another, hal/disabled",
    ),
    ("replaced_emails", "true", "name/hr_email/lost_login", "di/di@home/None"),
    (
        "unaudited_credentials",
        "true",
        "login/rule/reason",
        "bo2/never_logged_on/no_logon, svc-lee/stale_logon/not_in_master",
    ),
    (
        "account_ownership",
        "category != 'employee'",
        "login/category/in_baseline",
        "a-ann/admin/False, kim/contractor/False, svc-lee/service/False, KIM/no_email/False, "
        "lee/orphan/True",
    ),
    (
        "exclusion_token_impact",
        "true",
        "token/hidden_accounts/hidden_alone/known_people",
        "svc/1/0/1, -lee/1/0/1, zzz/0/0/0",
    ),
    (
        "membership_drift",
        "true",
        "name/group_name/change",
        "ann/root/added, bo/fax/removed, bo/payee edit/added, bo/payments approve/added, "
        "cy/chess/added, di/golf/added, ed/code/added",
    ),
    (
        "joiners_movers_leavers",
        "true",
        "name/movement/department_changed",
        "flo/joiner/False, hal/joiner/False, ivy/joiner/False, jo/joiner/False, "
        "lee/leaver/False, old/leaver/False, ed/mover/True",
    ),
    ("leavers_with_access", "true", "name/login/days_since_logon", "lee/lee/10"),
    (
        "mover_retained_access",
        "true",
        "name/group_name/former_department",
        "ed/ledger/finance",
    ),
    (
        "peer_group_outliers",
        "true",
        "name/group_name/team_size/company_holders",
        "bo/payee edit/5/1, bo/payments approve/5/2, cy/chess/5/1, di/golf/5/1",
    ),
    ("unused_groups", "true", "group_name/members", "payee edit/1, golf/1"),
    (
        "conflicting_groups",
        "true",
        "name/group_a/same_login/is_new",
        "ann/payments request/True/False, bo/payee edit/False/True",
    ),
    (
        "findings_per_login",
        "true",
        "login/findings/priority",
        "bo/group_additions,stale_logons/1, ed/group_additions,title_changes/1, "
        "bo2/group_additions/2, cy/group_additions/2, flo/new_hires/2, lee/orphan_accounts/2",
    ),
    (
        "department_scorecard",
        "level != 'office'",
        "department/people/with_account/on_worklist/newly_hired/with_added_groups/with_admin"
        "/with_credential_finding",
        "finance/4/4/1/0/2/1/1, platform/3/2/1/1/1/0/0, (none)/3/0/3/0/0/0/0, (all)/10/6/5/1/3/1/1",
    ),
    (
        "supervisor_packets",
        "true",
        "supervisor/people/logins/line_count/new_lines",
        "(none)/1/1/4/0, ann/5/6/15/7, ed/1/1/1/0, ivy/1/1/3/3",
    ),
    (
        "supervisor_chains",
        "supervisor IS DISTINCT FROM 'ann'",
        "name/outcome/top_name/depth",
        "ann/top/ann/0, gus/top/ann/2, hal/loop/None/None, ivy/loop/None/None, jo/missing/jo/0",
    ),
    (
        "supervisor_rollup",
        "true",
        "name/direct_reports/all_reports/on_worklist/with_stale_logon",
        "ann/5/6/2/1, ed/1/1/1/0, hal/1/1/1/0, ivy/1/1/1/0",
    ),
    (
        "effective_memberships",
        "login = 'flo'",
        "group_name/hops",
        "staff/0, code/0, builders/1, admins/2",
    ),
    (
        "hidden_admin_access",
        "true",
        "login/route",
        "ed/code,builders,admins, flo/code,builders,admins",
    ),
    (
        "account_history",
        "true",
        "version/valid_to/group_set",
        "1/2024-02-03 00:00:00/staff, 2/2024-02-08 00:00:00/staff,vpn, 3/None/None",
    ),
    (
        "transient_memberships",
        "true",
        "grant_update_id/group_name/held_seconds",
        "3/vpn/432000",
    ),
    (
        "weekly_credential_trend",
        "review_date IN (DATE '2024-02-08', DATE '2024-03-14', DATE '2024-03-21')",
        "enabled_accounts/never_logged_on/stale_logon_count",
        "9/1/2, 8/1/3, 8/1/7",
    ),
]


def records(table_text: str) -> list[dict]:
    lines = table_text.strip().split("\n")
    header, *rows = ([cell.strip() for cell in line.split("|")] for line in lines)
    return [dict(zip(header, row)) for row in rows]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    updates = [
        {
            "update_id": day,
            "login": "flo",
            "modified": datetime(2024, 2, day),
            "enabled": True,
        }
        | {
            "member_of": groups,
            "is_deleted": groups is None,
            "last_logon": datetime(2024, 2, 1),
        }
        for day, groups in FLO_GROUP_LISTS.items()
    ]
    sheets = {name: records(table_text) for name, table_text in SHEETS.items()}
    path = tmp_path_factory.mktemp("company")
    return write_tables(
        path, **sheets, exclusion_tokens=TOKENS, account_updates=updates
    )


@pytest.mark.parametrize(
    ("query", "where", "columns", "rows"),
    EXPECTED_RESULTS,
    ids=[case[0] for case in EXPECTED_RESULTS],
)
def test_query_returns_expected_rows(spark, folder, query, where, columns, rows):
    result_df = QUERIES[query](spark, folder, POLICY).filter(where)
    assert format_rows(result_df, columns) == sorted(rows.split(", "))


def test_accounts_are_not_treated_as_disabled_when_enabled_column_is_missing(
    spark, folder
):
    export_df = Tables.in_folder(spark, folder)["directory_accounts"].drop("enabled")
    accounts_df = Review(Tables(spark, directory_accounts=export_df), POLICY).accounts
    assert format_rows(unused_groups(accounts_df, POLICY), "group_name") == [
        "payee edit"
    ]
