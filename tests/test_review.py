"""Test the access review of a small company against hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest

from rollcall import InputError, Policy, Review, Tables
from rollcall.operators import prepare, reconcile
from tests.small_company import write_company_files
from tests.support import bag, create_df, format_rows

POLICY = Policy(as_of=date(2024, 2, 1), domain="example.com")

# Each case is (table, columns, expected rows). Commas separate rows and slashes separate columns.
EXPECTED_RESULTS = [
    ("unmatched_people", "name", "di dunn, ed eng, flo fox, hal hart"),
    ("recovered_emails", "name/email", "di dunn/di@example.com, ed eng/ed@example.com"),
    ("unresolved_people", "name", "flo fox, hal hart"),
    ("people_without_account", "name", "ed eng, flo fox, hal hart"),
    ("backfilled_logins", "name/login", "ed eng/eeng, flo fox/None"),
    ("access_master", "login", "aabel, bbaker, ccole, ddunn, ggray, zoneil"),
    (
        "review_worklist",
        "name/login",
        "di dunn/ddunn, ed eng/None, flo fox/None, hal hart/None",
    ),
    ("review_population", "login", "aabel, bbaker, ccole, ggray, zoneil"),
    ("new_hires", "login/title", "ccole/intern"),
    (
        "title_changes",
        "login/former_title/new_title",
        "bbaker/engineer/principal engineer",
    ),
    ("membership_edges", "group_name", "finance, staff, staff, staff, staff, vpn"),
    ("group_additions", "login/group_name", "bbaker/finance"),
    ("new_names", "name", "cy cole, hal hart"),
    ("active_contractors", "login", "kvendor"),
    ("missing_contractors", "name", "pat pending, no mail"),
    ("unclaimed_accounts", "login", "ffox, a-gone, SVC-mail, kvendor, lleft, maria-r"),
    ("orphan_accounts", "login", "ffox, lleft"),
    ("admin_accounts", "login", "a-aabel, a-gone, maria-r"),
    ("admin_owners", "login/admin_login", "aabel/a-aabel"),
    ("ownerless_admins", "admin_login", "a-gone, maria-r"),
    (
        "resolved_reviewed",
        "login/email",
        "ddunn/di@example.com, ffox/flo.fox@example.com",
    ),
    ("unresolved_reviewed", "name/login", "ed eng/eeng"),
    ("upsert_master", "login", "aabel, bbaker, ccole, ddunn, ffox, ggray, zoneil"),
    ("role_sheet", "last_name", "Abel, Baker, Cole, Dunn, Fox, Gray, O’Neil"),
    ("password_not_required", "login", "ccole, ggray"),
    ("stale_logons", "login/days_since_logon", "bbaker/46, ddunn/123"),
    ("stale_passwords", "login/days_since_password_change", "bbaker/226"),
    ("password_never_expires", "login/days_since_password_change", "bbaker/226"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> Tables:
    return Tables(spark, **write_company_files(tmp_path_factory.mktemp("company")))


@pytest.mark.parametrize(
    ("table", "columns", "rows"),
    EXPECTED_RESULTS,
    ids=[case[0] for case in EXPECTED_RESULTS],
)
def test_table_matches_expected_rows(tables, table, columns, rows):
    assert format_rows(getattr(Review(tables, POLICY), table), columns) == sorted(
        rows.split(", ")
    )


@pytest.mark.parametrize(
    ("change", "table", "logins"),
    [
        ({"admin_marker": "^a-"}, "admin_accounts", ["a-aabel", "a-gone"]),
        ({"logon_days": 100}, "stale_logons", ["ddunn"]),
        ({"as_of": date(2024, 2, 2)}, "stale_passwords", ["bbaker", "zoneil"]),
        ({"domain": "other.test"}, "stale_logons", ["bbaker"]),
        ({"group_separator": ";"}, "group_additions", ["aabel", "bbaker"]),
    ],
)
def test_policy_overrides_change_results(tables, change, table, logins):
    assert (
        format_rows(getattr(Review(tables, replace(POLICY, **change)), table), "login")
        == logins
    )


@pytest.mark.parametrize(
    "change",
    [
        {"domain": "@a.test"},
        {"admin_marker": ""},
        {"group_separator": ", "},
        {"logon_days": 0},
    ],
)
def test_rejects_invalid_policy(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(POLICY, **change)


def test_email_recovery_replaces_all_roster_rows_with_same_name(spark):
    people_schema = "name string, email string"
    hr_df = create_df(
        spark,
        people_schema,
        [("di dunn", "di@home.test"), ("di dunn", "di2@example.com")],
    )
    recovered_df = create_df(spark, people_schema, [("di dunn", "di@example.com")])
    accounts_df = create_df(
        spark, "email string, login string", [("di2@example.com", "ddunn2")]
    )
    assert bag(reconcile.corrected_roster(hr_df, recovered_df)) == bag(recovered_df)
    assert set(bag(reconcile.replaced_emails(hr_df, recovered_df, accounts_df))) == {
        ("di dunn", "di@home.test", None),
        ("di dunn", "di2@example.com", "ddunn2"),
    }


def test_fails_fast_on_missing_required_columns(spark):
    with pytest.raises(
        InputError, match="hr_roster lacks required columns: email, title"
    ):
        prepare.prepare_hr(create_df(spark, "first_name string, last_name string", []))


def test_missing_optional_column_defaults_to_null(spark):
    raw_df = create_df(
        spark,
        "title string, email string, last_name string, first_name string",
        [("T",)],
    )
    assert list(bag(prepare.prepare_hr(raw_df).select("title", "office"))) == [
        ("T", None)
    ]
