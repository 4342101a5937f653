"""Link unmatched employees to accounts with a model trained on past corrections.

Blocking rules, such as a matching name or a former login, generate candidate accounts. The model
scores each candidate on its matching rules and account attributes, so admin accounts and accounts
that belong to someone else rarely rank first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.learning.training import SCORE_DIGITS, cross_fit
from rollcall.operators.relational import (
    fan_out,
    get_first_per_key,
    join_lookup,
    flag_matches,
    drop_nulls,
    union_all,
    with_match,
)
from rollcall.session import repartition_if_small
from rollcall.sources.scratch import materialize

# Blocks that exceed this size in both people and accounts are split on a secondary key.
MAX_BLOCK_SIZE = 20


def score_candidates(
    unmatched: DataFrame,
    hr: DataFrame,
    accounts: DataFrame,
    baseline: DataFrame,
    resolved: DataFrame,
    admin_marker: str,
    seed: int = 0,
) -> DataFrame:
    """Score every candidate ``login`` for each unmatched ``name``; ``clues`` is the feature count.

    Scores are out-of-fold, so they never depend on that name's own corrections.
    """
    person_keys = _build_person_blocking_keys(
        *(with_match(sheet, unmatched, "name") for sheet in (hr, baseline))
    )
    candidates = _generate_candidates(
        person_keys, _build_account_blocking_keys(accounts, hr, admin_marker)
    )
    labelled = flag_matches(
        flag_matches(candidates, "name", is_corrected=resolved),
        "name",
        "login",
        is_owner=resolved,
    )
    target = F.when(F.col("is_corrected"), F.col("is_owner").cast("int"))
    return cross_fit(
        labelled.withColumn("target", target), "name", 2, seed
    ).scored.select(
        "name",
        "login",
        F.round(F.get("probabilities", 1), SCORE_DIGITS).alias("score"),
        F.size("traits").alias("clues"),
    )


def suggest_owners(unmatched: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each unmatched name's top candidate, if any. Ties go to most clues, then lowest login."""
    sort_key = F.struct(-F.col("score"), -F.col("clues"))
    top_candidates = get_first_per_key(
        scored.withColumn("doubt", sort_key), ["name"], ["doubt", "login"]
    )
    names = drop_nulls(unmatched.select("name")).distinct()
    return names.join(top_candidates, "name", "left").select("name", "login", "score")


def compute_hit_rate(suggestions: DataFrame, resolved: DataFrame) -> DataFrame:
    """Compute the fraction of corrected names whose held-out suggestion matches a correction."""
    corrected = with_match(suggestions, resolved, "name")
    return (
        flag_matches(corrected, "name", "login", is_hit=resolved)
        .agg(F.count("*").alias("names"), F.count_if("is_hit").alias("hits"))
        .withColumn("hit_rate", F.try_divide("hits", "names"))
    )


def _build_person_blocking_keys(hr: DataFrame, baseline: DataFrame) -> DataFrame:
    initial_and_surname = F.regexp_replace("name", r"(?s)^(.).*[\s'’-]", "$1")
    roster_keys = _explode_blocking_keys(
        same_name=_keep_letters("name"),
        same_name_and_title=F.concat(
            _keep_letters("name"), F.lit(" "), strip_and_lowercase("title")
        ),
        same_mailbox=_extract_email_local_part("email"),
        name_as_mailbox=_keep_letters("name"),
        name_as_login=_keep_letters("name"),
        initial_and_surname_as_login=_keep_letters(initial_and_surname),
    )
    baseline_keys = _explode_blocking_keys(
        former_login=F.col("login"), former_email=F.col("email")
    )
    return union_all(
        [hr.select("name", roster_keys), baseline.select("name", baseline_keys)]
    )


def _build_account_blocking_keys(
    accounts: DataFrame, hr: DataFrame, admin_marker: str
) -> DataFrame:
    """Return one row per account and blocking key, with the holder's name and status features."""
    login = _keep_letters(strip_and_lowercase("login"))
    blocking_keys = _explode_blocking_keys(
        same_name=_keep_letters("name"),
        same_name_and_title=F.concat(
            _keep_letters("name"), F.lit(" "), strip_and_lowercase("title")
        ),
        same_mailbox=_extract_email_local_part("email"),
        name_as_mailbox=_extract_email_local_part("email"),
        name_as_login=login,
        initial_and_surname_as_login=login,
        former_login=F.col("login"),
        former_email=F.col("email"),
    )
    status_features = F.array(
        F.when(F.col("login").rlike(admin_marker), "admin").otherwise("ordinary"),
        F.when(~F.col("enabled"), "disabled").otherwise("enabled"),
        F.when(F.isnull("email"), "no email")
        .when(F.col("is_taken"), "taken")
        .otherwise("free"),
    )
    selected_df = accounts.select("login", "name", "email", "title", "enabled")
    return (
        flag_matches(
            repartition_if_small(drop_nulls(selected_df, "login")), "email", is_taken=hr
        )
        .select(
            "login",
            F.col("name").alias("holder"),
            status_features.alias("standing"),
            blocking_keys,
        )
        .filter("key != ''")
    )


def _generate_candidates(person_keys: DataFrame, account_keys: DataFrame) -> DataFrame:
    """Return the ``name`` and ``login`` pairs that share a blocking key, with features in ``traits``.

    Features describe the account's status and the selectivity of each shared key. In blocks that
    are oversized on both sides the names must also match, which keeps the number of pairs linear
    in the number of rows.
    """
    person_keys = materialize(person_keys.distinct())
    matched_keys = materialize(
        with_match(account_keys, person_keys, "clue", "key").distinct()
    )

    def find_large_blocks(df: DataFrame) -> DataFrame:
        return df.groupBy("clue", "key").count().filter(F.col("count") > MAX_BLOCK_SIZE)

    large_blocks = materialize(
        find_large_blocks(person_keys).join(
            find_large_blocks(matched_keys), ["clue", "key"], "left_semi"
        )
    )

    def split_large_blocks(df: DataFrame, name_column: str) -> DataFrame:
        has_surname = F.col("clue") == "initial_and_surname_as_login"
        name_part = F.when(
            has_surname, F.substring_index(name_column, " ", 1)
        ).otherwise(F.col(name_column))
        secondary_key = F.when(F.isnotnull("count"), _keep_letters(name_part))
        joined_df = join_lookup(df, large_blocks, "clue", "key")
        return joined_df.withColumn("key", F.concat_ws(" ", "key", secondary_key)).drop(
            "count"
        )

    matched_keys = split_large_blocks(matched_keys, "holder")
    block_sizes = matched_keys.groupBy("clue", "key").agg(
        F.count_distinct("login").alias("sharers")
    )
    size_bucket = F.least(F.ceil(F.log(4.0, "sharers")), F.lit(3))
    selectivity = F.lit(["alone", "among few", "among several", "among many"])[
        size_bucket
    ]
    features = F.array_append("standing", F.concat_ws(" ", "clue", selectivity))
    account_features = join_lookup(matched_keys, block_sizes, "clue", "key").withColumn(
        "traits", features
    )
    return (
        fan_out(
            split_large_blocks(person_keys, "name"), account_features, "clue", "key"
        )
        .groupBy("name", "login")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("traits")))).alias(
                "traits"
            )
        )
    )


def _explode_blocking_keys(**keys: Column) -> Column:
    map_args = [part for rule, key in keys.items() for part in (F.lit(rule), key)]
    return F.explode(F.create_map(*map_args)).alias("clue", "key")


def _keep_letters(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\P{L}+", "")


def _extract_email_local_part(email: str) -> Column:
    return _keep_letters(F.substring_index(email, "@", 1))
