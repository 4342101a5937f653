"""Test that the join helpers match Spark's native joins and allow skew join optimization."""

import pytest
from pyspark.sql import functions as F

from rollcall.operators import reconcile, relational
from rollcall.operators.tokens import TokenList
from rollcall.session import configure, settings
from tests.support import FORCE_SKEW_JOIN_CONF, bag, create_df

JOINS = {
    "left_semi": relational.with_match,
    "left_anti": relational.without_match,
    "inner": relational.fan_out,
    "left": relational.attach_all,
}


@pytest.mark.parametrize(
    "session_settings", [{}, FORCE_SKEW_JOIN_CONF], ids=["small", "large"]
)
@pytest.mark.parametrize("how", JOINS)
def test_join_helper_matches_native_join(spark, how, session_settings):
    left_df = create_df(
        spark, "key string, a bigint", [("x", 1), ("x", 1), ("y", 2), (None, 3)]
    )
    right_df = create_df(
        spark, "key string, b bigint", [("x", 4), ("x", 5), ("z", 6), (None, 7)]
    )
    with settings(spark, session_settings):
        assert bag(JOINS[how](left_df, right_df, "key")) == bag(
            left_df.join(right_df, "key", how)
        )


@pytest.mark.parametrize(
    "join",
    [
        reconcile.access_master,
        reconcile.link_accounts,
        lambda people_df, accounts_df: relational.fan_out(
            people_df.groupBy("email").count(), accounts_df, "email"
        ),
        lambda people_df, accounts_df: relational.without_match(
            accounts_df, people_df, "email"
        ),
        lambda people_df, accounts_df: relational.flag_matches(
            accounts_df, "email", is_owned=people_df
        ),
    ],
    ids=["inner", "left", "after grouping", "anti", "mark"],
)
def test_skewed_email_key_triggers_skew_join(spark, join):
    people_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS name", "string(id) AS email"
    )
    accounts_df = spark.range(30_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS email",
        "md5(string(id)) AS login",
        "'clerk' AS title",
        "'staff' AS member_of",
    )
    with settings(configure(spark), FORCE_SKEW_JOIN_CONF):
        joined_df = join(people_df, accounts_df)
        joined_df.toArrow()
        assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_first_and_last_per_key_follow_sort_order(spark):
    first = ("b", "x", 1)
    last = ("a", "x", 2)
    null_key_row = ("c", None, 0)
    df = create_df(
        spark, "value string, key string, n bigint", [last, first, null_key_row]
    )
    assert set(bag(relational.get_first_per_key(df, ["key"], ["n"]))) == {
        first,
        null_key_row,
    }
    assert set(bag(relational.get_last_per_key(df, ["key"], ["n"]))) == {
        last,
        null_key_row,
    }


@pytest.mark.parametrize("inline_limit", [1000, 2], ids=["inline", "joined"])
@pytest.mark.parametrize(
    "tokens", [["a.c", "$", "(x)", "ab", "ab", "", "\\E", "é b"], []]
)
def test_tokens_match_as_literal_substrings(spark, tokens, inline_limit):
    texts = ["abc", "xa.cx", "a-c", "ab$", "ab$", "(x)", "x", "\\E", "né bé", "", None]
    tokens_df = create_df(
        spark, "token string, applies_to string", [(token, "use") for token in tokens]
    )
    token_list = TokenList(tokens_df, "use", inline_limit)
    logins_df = create_df(spark, "login string", [(text,) for text in texts])

    def get_expected_tokens(text):
        return sorted({token for token in tokens if token and token in (text or "")})

    result_rows = token_list.find(logins_df, F.col("login")).collect()
    assert len(result_rows) == len(texts)
    assert all(
        sorted(row.tokens) == get_expected_tokens(row.login) for row in result_rows
    )
    remaining_rows = bag(token_list.exclude(logins_df, F.col("login")))
    assert remaining_rows == {
        (text,): texts.count(text) for text in texts if not get_expected_tokens(text)
    }
