"""Test that the models beat simple baselines on held-out data, are deterministic and do not leak labels."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from uuid import uuid4

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.learning import account_kinds, owner_links
from rollcall.plans.models import (
    score_account_kinds,
    train_account_kinds,
    train_owner_links,
)
from rollcall.queries import models
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.session import settings
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    bag,
    get_expected_rows,
    read_table,
    read_report_records,
    write_tables,
)


@pytest.fixture(scope="module", autouse=True)
def session_that_cannot_be_serialized(spark):
    """Make the session non-serializable, as happens once any of its jobs uses an Observation."""
    spark.range(1).observe(Observation(), F.count("*")).collect()


def write_shuffled_copy(source_dir: str, target_dir, **overrides: list[dict]) -> str:
    tables = {
        name: read_table(source_dir, name) for name in schemas.INPUT_TABLES
    } | overrides
    for rows in tables.values():
        random.Random(4).shuffle(rows)
    return write_tables(target_dir, **tables)


def group_pairs_by_key(pairs) -> dict[str, set[str]]:
    values_by_key = defaultdict(set)
    for key, value in pairs:
        values_by_key[key].add(value)
    return values_by_key


def get_majority_groups(group_sets: list[set[str]]) -> set[str]:
    member_counts = Counter(group for groups in group_sets for group in groups)
    return {
        group for group, count in member_counts.items() if 2 * count > len(group_sets)
    }


@pytest.mark.parametrize(
    "query",
    [
        models.role_mining,
        models.account_kind_classifier,
        models.owner_link_model,
        models.new_hire_access_suggestions,
        models.account_anomaly_scores,
    ],
)
def test_results_are_independent_of_row_order(spark, dirty_folder, tmp_path, query):
    result = bag(query(spark, dirty_folder))
    assert result
    assert bag(query(spark, write_shuffled_copy(dirty_folder, tmp_path))) == result


def test_role_mining_beats_single_role_baseline(spark, sample_folder):
    groups_by_login = group_pairs_by_key(
        get_expected_rows(sample_folder, "login_groups")
    )
    rows = models.role_mining(spark, sample_folder).collect()
    members = group_pairs_by_key((row.role_id, row.login) for row in rows)
    groups_by_role = {
        role: get_majority_groups([groups_by_login[login] for login in members[role]])
        for role in members
    }

    assert sorted(row.login for row in rows) == sorted(groups_by_login)
    assert set(members) <= set(range(30))
    for row in rows:
        login_groups = groups_by_login[row.login]
        role_groups = groups_by_role[row.role_id]
        assert row[2:] == (
            ",".join(sorted(role_groups)) or None,
            len(login_groups - role_groups),
            len(role_groups - login_groups),
        )
    baseline_groups = get_majority_groups(list(groups_by_login.values()))
    baseline_error = sum(
        len(groups ^ baseline_groups) for groups in groups_by_login.values()
    )
    assert (
        sum(row.extra_groups + row.lacking_groups for row in rows)
        <= 0.8 * baseline_error
    )


def test_role_mining_finds_roles_despite_many_common_groups(spark, tmp_path):
    def build_group_list(user_index: int) -> str:
        common_groups = [f"all{n}" for n in range(256) if n != user_index]
        return ",".join(common_groups + [f"job{user_index % 4}-{n}" for n in range(10)])

    accounts = [
        {"login": f"u{n}", "member_of": build_group_list(n)} for n in range(160)
    ]
    rows = models.role_mining(
        spark, write_tables(tmp_path, directory_accounts=accounts)
    ).collect()
    assert sum(row.extra_groups + row.lacking_groups for row in rows) <= 160


@pytest.mark.parametrize("lists", [["staff,vpn"], ["staff,vpn", "staff"]])
def test_few_distinct_group_sets_yield_one_role_each(spark, tmp_path, lists):
    accounts = [
        {"login": f"u{n}", "member_of": groups} for n, groups in enumerate(lists * 5)
    ]
    roles_df = models.role_mining(
        spark, write_tables(tmp_path, directory_accounts=accounts)
    )
    assert bag(roles_df.drop("login", "role_id")) == {
        (groups, 0, 0): 5 for groups in lists
    }


def test_account_kind_model_accuracy_persistence_and_no_label_leakage(
    spark, sample_folder, tmp_path
):
    review = open_review(spark, sample_folder, EXAMPLE_POLICY)
    rows = train_account_kinds(review, str(tmp_path)).collect()
    labelled_rows = [row for row in rows if row.label]
    error_count = sum(row.predicted_kind != row.label for row in labelled_rows)
    assert (
        0 < error_count <= 0.25 * sum(row.label != "employee" for row in labelled_rows)
    )
    accuracy_report = read_report_records(tmp_path / "account_kind_accuracy")
    assert (
        sum(int(record["agreeing"]) for record in accuracy_report)
        == len(labelled_rows) - error_count
    )

    _, model = account_kinds.train_account_kind_model(
        review.accounts, review.tables[schemas.LABELS_TABLE]
    )
    saved_model_predictions = bag(score_account_kinds(review, str(tmp_path)))
    assert saved_model_predictions == bag(
        account_kinds.predict_account_kinds(model, review.accounts)
    )

    employee_row = min(row for row in labelled_rows if row.label == "employee")
    modified_labels = [
        (
            {**row, "account_kind": "service"}
            if row["login"] == employee_row.login
            else row
        )
        for row in read_table(sample_folder, schemas.LABELS_TABLE)
    ]
    relabelled_folder = write_shuffled_copy(
        sample_folder, tmp_path / "tables", account_labels=modified_labels
    )
    relabelled_predictions = bag(
        models.account_kind_classifier(spark, relabelled_folder)
    )
    assert (employee_row.login, "service", *employee_row[2:]) in relabelled_predictions


def get_scored_logins(spark, folder: str) -> dict[str, set[str]]:
    review = open_review(spark, folder, EXAMPLE_POLICY)
    input_dfs = review.hr, review.accounts, review.baseline, review.reviewed
    scored_df = owner_links.score_candidates(
        review.unmatched_people, *input_dfs, admin_marker="a-"
    )
    return group_pairs_by_key(bag(scored_df.select("name", "login")))


def test_scores_all_exact_name_matches_without_cross_joining_large_blocks(
    spark, tmp_path
):
    def make_person(first: str, last: str) -> dict:
        return {
            "first_name": first,
            "last_name": last,
            "given_name": first,
            "surname": last,
        }

    similar_people = [make_person("J" + "o" * n, "Kim") for n in range(1, 31)]
    accounts = [{**make_person("Jo", "Lee"), "login": f"jlee{n}"} for n in range(50)]
    accounts += [
        {**person, "login": f"jkim{n}"}
        for n, person in enumerate(similar_people, start=1)
    ]
    roster = [make_person("Jo", "Lee"), *similar_people]
    folder = write_tables(tmp_path, hr_roster=roster, directory_accounts=accounts)
    logins_by_name = get_scored_logins(spark, folder)
    assert logins_by_name.pop("jo lee") == {f"jlee{n}" for n in range(50)}
    assert logins_by_name == {f"j{'o' * n} kim": {f"jkim{n}"} for n in range(1, 31)}


def test_new_hires_in_same_peer_group_trigger_skew_join(spark, tmp_path):
    roster = [{"first_name": uuid4().hex, "title": "Clerk"} for _ in range(6000)]
    roster.append({"first_name": "Ann", "title": "Clerk", "email": "a@x"})
    folder = write_tables(
        tmp_path,
        hr_roster=roster,
        role_baseline=[{"full_name": "ann"}],
        directory_accounts=[{"login": "ann", "email": "a@x", "member_of": "staff"}],
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, FORCE_SKEW_JOIN_CONF | no_coalesce_conf):
        suggestions_df = models.new_hire_access_suggestions(spark, folder)
        assert len(suggestions_df.collect()) == 6000
    assert (
        "(skew=true) [circle"
        in suggestions_df._jdf.queryExecution().executedPlan().toString()
    )


def test_outliers_within_job_title_rank_first(spark, tmp_path):
    # Synthetic clerk and treasurer accounts; two of the clerks are outliers.
    def make_account(login: str, title: str, groups: str) -> dict:
        return {"login": login, "title": title, "member_of": groups, "enabled": "True"}

    accounts = [make_account(f"clerk{n}", "Clerk", "staff,post") for n in range(40)]
    accounts += [
        make_account(f"treasurer{n}", "Treasurer", "staff,payments") for n in range(40)
    ]
    accounts += [make_account("paying clerk", "Clerk", "staff,post,payments"), {}]
    night_time = datetime(2024, 2, 3, 3)
    logon = {
        "update_id": 1,
        "login": "clerk7",
        "modified": night_time,
        "last_logon": night_time,
    }
    folder = write_tables(
        tmp_path, directory_accounts=accounts, account_updates=[logon, logon]
    )

    rows = (
        models.account_anomaly_scores(spark, folder).orderBy("anomaly_rank").collect()
    )
    assert [row.anomaly_rank for row in rows] == list(range(1, 82))
    assert [(row.login, row.main_reason) for row in rows[:2]] == [
        ("clerk7", "1+ night_logons"),
        ("paying clerk", "holds payments"),
    ]


@pytest.mark.parametrize("clerks", [100, 10_000])
def test_rare_group_ranks_first_and_team_groups_score_low(spark, tmp_path, clerks):
    roster = [
        {"first_name": f"c{n}", "title": "Clerk", "supervisor": f"s{n // 5}"}
        for n in range(clerks)
    ]
    accounts = [
        {"login": f"c{n}", "given_name": f"c{n}", "member_of": f"staff,team{n // 5}"}
        for n in range(clerks)
    ]
    accounts[7]["modified"] = "2024-01-31 00:00:00"
    accounts.append({"login": "c7", "member_of": "Domain Admins"})
    folder = write_tables(tmp_path, hr_roster=roster, directory_accounts=accounts)

    first, second = (
        models.account_anomaly_scores(spark, folder).orderBy("anomaly_rank").take(2)
    )
    assert (first.login, first.main_reason) == ("c7", "holds domain admins")
    assert second.anomaly_score < 1
