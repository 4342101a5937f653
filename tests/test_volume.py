"""Test that large tables are not shuffled or rewritten unnecessarily. All person data is synthetic."""

import random
from collections import Counter
from datetime import datetime

import pytest

from rollcall.learning import anomalies
from rollcall.operators import history, relational
from rollcall.plans import cycles
from rollcall.queries import models
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.queries.history import EXAMPLE_MOMENT
from rollcall.session import settings
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    bag,
    get_expected_rows,
    create_df,
    traffic,
    write_tables,
)

PEOPLE, GROUPS, GROUP_LENGTH = 300, 40, 200
# Random group names do not compress, so this is the size of one shuffle of all group lists.
GROUP_LIST_BYTES = PEOPLE * GROUPS * GROUP_LENGTH


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        yield


def person(person_id: int, member_of: str) -> dict:
    name_fields = dict.fromkeys(
        ("login", "given_name", "first_name", "full_name"), f"p{person_id}"
    )
    return {
        **name_fields,
        "email": f"p{person_id}@example.com",
        "title": "Clerk",
        "member_of": member_of,
    }


@pytest.fixture(scope="module")
def people() -> list[dict]:
    rng = random.Random(0)
    return [
        person(
            n, ",".join(rng.randbytes(GROUP_LENGTH // 2).hex() for _ in range(GROUPS))
        )
        for n in range(PEOPLE)
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, people) -> str:
    return write_tables(
        tmp_path_factory.mktemp("long_lists"),
        hr_roster=people[:-3] + [{**people[-3], "email": None}],
        directory_accounts=people
        + people[:2]
        + [{"login": "a-p5", "member_of": "admins"}],
        role_baseline=people[3:] + [person(0, "staff"), person(3, "vpn")],
        contractor_list=people[-1:],
        account_updates=[
            {
                **row,
                "update_id": n,
                "modified": datetime(2024, 2, 2 + n),
                "is_deleted": n == 5,
            }
            for n, row in enumerate(people[1:4] * 2)
        ],
        reviewed_worklist=people[:3],
    )


@pytest.mark.parametrize("words", [1, relational.SIEVE_WORDS])
def test_bloom_filter_split_loses_no_rows_at_any_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(relational, "SIEVE_WORDS", words)
    keys = [(f"k{n % 200}",) for n in range(300)] + [(None,)]
    df = create_df(spark, "key string", keys)
    lookup_df = create_df(spark, "key string", keys[:40] + [(None,)])
    candidates, non_candidates = map(
        bag, relational.split_by_bloom_filter(df, lookup_df, "key")
    )
    assert candidates + non_candidates == Counter(keys)
    assert (
        non_candidates
        and set(keys[:40]) <= set(candidates)
        and not set(candidates) & set(non_candidates)
    )
    expected_unmatched = Counter(key for key in keys if key not in keys[:40])
    assert bag(relational.anti_join_sparse(df, lookup_df, "key")) == expected_unmatched


def test_resumed_review_does_not_rewrite_prepared_tables(spark, folder, tmp_path):
    def interrupt_at_orphan_accounts(step: str) -> None:
        if step == "orphan_accounts":
            raise InterruptedError(step)

    tables = open_review(spark, folder, EXAMPLE_POLICY).tables
    written_row_counts = []
    for _ in range(2):
        with traffic(spark) as metrics, pytest.raises(InterruptedError):
            cycles.resume_review(
                tables, str(tmp_path), EXAMPLE_POLICY, interrupt_at_orphan_accounts
            )
        written_row_counts.append(metrics["written_rows"])
    assert written_row_counts[0] > PEOPLE and written_row_counts[1] == 0


def test_accounts_without_updates_are_not_shuffled(spark, folder):
    review = open_review(spark, folder, EXAMPLE_POLICY)
    columns = ["login", "member_of", "modified"]
    with traffic(spark) as metrics:
        updated_rows = bag(
            history.apply_account_updates(review.accounts, review.updates).select(
                columns
            )
        )
    assert updated_rows == get_expected_rows(
        folder, "merge_account_updates", ", ".join(columns)
    )
    assert 0 < metrics["shuffled_bytes"] < GROUP_LIST_BYTES / 4


def test_anomaly_scoring_avoids_shuffling_a_row_per_common_trait(
    spark, people, tmp_path
):
    people_with_same_groups = [person(n, people[0]["member_of"]) for n in range(PEOPLE)]
    folder = write_tables(
        tmp_path,
        hr_roster=people_with_same_groups,
        directory_accounts=people_with_same_groups,
    )
    with traffic(spark) as metrics:
        assert len(models.account_anomaly_scores(spark, folder).collect()) == PEOPLE
    assert 0 < metrics["shuffled_rows"] < PEOPLE * GROUPS


def test_anomaly_scores_are_independent_of_common_trait_limit(
    spark, dirty_folder, monkeypatch
):
    baseline_scores = bag(models.account_anomaly_scores(spark, dirty_folder))
    monkeypatch.setattr(anomalies, "COMMON_TRAITS", 3)
    assert bag(models.account_anomaly_scores(spark, dirty_folder)) == baseline_scores


def test_access_as_of_aggregates_only_logins_with_multiple_rows(spark, folder):
    review = open_review(spark, folder, EXAMPLE_POLICY)
    with traffic(spark) as metrics:
        access_rows = bag(
            history.access_as_of(review.accounts, review.updates, EXAMPLE_MOMENT)
        )
    assert access_rows == get_expected_rows(folder, "access_as_of")
    assert 0 < metrics["shuffled_rows"] < len(access_rows) / 4
