"""Explode and aggregate group membership lists.

A list holds about ten groups, and nearly every person or login has one list. These operators
therefore shuffle whole lists where possible, and exploded rows only for the few duplicate keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import parse_group_list, has_groups
from rollcall.operators.relational import (
    join_lookup,
    drop_nulls,
    find_duplicate_keys,
    split_by_bloom_filter,
    without_match,
)
from rollcall.session import repartition_if_small


def explode_memberships(
    df: DataFrame, *columns: str, listed_in: str = "member_of", separator: str = ","
) -> DataFrame:
    """Explode each row's list into one row per distinct ``group_name``, keeping ``columns``."""
    return df.select(
        *columns, F.explode(parse_group_list(listed_in, separator)).alias("group_name")
    )


def explode_memberships_by_key(
    df: DataFrame, *keys: str, separator: str = ","
) -> DataFrame:
    """Return one row per distinct key and ``group_name``. Keys must not be null."""
    unique_key_rows, duplicate_key_rows = _split_by_list_count(df, keys)
    return explode_memberships(unique_key_rows, *keys, separator=separator).union(
        explode_memberships(duplicate_key_rows, *keys, separator=separator).distinct()
    )


def access_sets(
    accounts: DataFrame, *owner_columns: str, separator: str = ","
) -> DataFrame:
    """Collect each login's groups into a sorted ``groups`` array, omitting logins with none.

    Rows that differ in ``owner_columns`` are aggregated separately. The array size is bounded by
    the number of groups in the directory, regardless of how many rows a login has.
    """
    keys = (*owner_columns, "login")
    unique_key_rows, duplicate_key_rows = _split_by_list_count(accounts, keys)
    grouped = explode_memberships(
        duplicate_key_rows, *keys, separator=separator
    ).groupBy(*keys)
    return (
        unique_key_rows.filter(has_groups("member_of", separator))
        .select(*keys, parse_group_list("member_of", separator).alias("groups"))
        .union(grouped.agg(F.collect_set("group_name")))
        .withColumn("groups", F.sort_array("groups"))
    )


def _split_by_list_count(
    df: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    group_lists = drop_nulls(df.select(*keys, "member_of"))
    duplicate_keys = find_duplicate_keys(group_lists, *keys)
    maybe_duplicate, known_unique = split_by_bloom_filter(
        group_lists, duplicate_keys, *keys
    )
    unique_key_rows = join_lookup(
        repartition_if_small(maybe_duplicate), duplicate_keys, *keys, how="left_anti"
    ).union(known_unique)
    return unique_key_rows, join_lookup(
        maybe_duplicate, duplicate_keys, *keys, how="left_semi"
    )


def find_added_groups(
    current: DataFrame, previous: DataFrame, key: str, separator: str = ","
) -> DataFrame:
    """Return each current row once per ``group_name`` that its key did not have in ``previous``.

    Rows whose key is absent from ``previous`` are dropped.
    """
    previous_lists = previous.select(
        key, F.coalesce("member_of", F.lit("")).alias("member_of")
    )
    maybe_duplicate, known_unique = split_by_bloom_filter(
        previous_lists, find_duplicate_keys(previous, key), key
    )
    max_lists = maybe_duplicate.groupBy(key).agg(F.max("member_of").alias("former"))
    deduplicated_lists = max_lists.union(known_unique)
    remaining_lists = join_lookup(maybe_duplicate, max_lists, key, how="inner").filter(
        "member_of != former"
    )

    added_groups = F.array_except(
        parse_group_list("member_of", separator), parse_group_list("former", separator)
    )
    candidates = (
        join_lookup(current, deduplicated_lists, key, how="inner")
        .filter("member_of != former")
        .withColumn("group_name", F.explode(added_groups))
        .drop("member_of", "former")
    )
    remaining_memberships = explode_memberships(
        remaining_lists, key, separator=separator
    )
    return without_match(candidates, remaining_memberships, key, "group_name")
