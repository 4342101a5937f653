"""Group membership patterns: copied access, redundant groups and frequent group combinations."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import join_lookup, union_all
from rollcall.operators.similarity import (
    find_similar_large_sets,
    find_similar_small_sets,
)
from rollcall.session import repartition_for_fanout
from rollcall.sources.scratch import materialize, materialize_and_measure

DEFAULT_SIMILARITY_THRESHOLD = Fraction(4, 5)


def find_similar_access_sets(
    access_sets: DataFrame,
    threshold: Fraction = DEFAULT_SIMILARITY_THRESHOLD,
    min_groups: int = 5,
) -> DataFrame:
    """Find login pairs with similar groups, deduplicating identical sets to the minimum login."""
    distinct_sets = access_sets.groupBy("groups").agg(F.min("login").alias("id"))
    pairs = find_similar_small_sets(
        distinct_sets.selectExpr("id", "groups AS elements"), threshold, min_groups
    )
    return pairs.toDF("login_a", "login_b", "shared_groups", "similarity")


def find_redundant_groups(
    access_sets: DataFrame,
    threshold: Fraction = DEFAULT_SIMILARITY_THRESHOLD,
    min_members: int = 5,
) -> DataFrame:
    """Find pairs of groups with nearly the same members."""
    elements = access_sets.selectExpr("login AS element", "groups AS ids")
    return find_similar_large_sets(elements, threshold, min_members).toDF(
        "group_a", "group_b", "members_a", "members_b", "shared_members", "similarity"
    )


def find_frequent_group_sets(
    access_sets: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_holders: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` groups across logins.

    Infrequent groups are dropped and identical baskets are deduplicated with a weight. Itemsets
    then grow one group at a time, and infrequent ones are pruned. MLlib's FP-growth has no size
    limit, so a few logins sharing a long group list would make it enumerate every subset.
    """
    materialized_sets, metrics = materialize_and_measure(
        access_sets, logins=F.count("*")
    )
    is_frequent = F.col("holders") >= max(
        min_holders, math.ceil(min_support * metrics["logins"])
    )

    memberships = materialized_sets.select(
        "login", F.explode("groups").alias("group_name")
    )
    frequent_groups = (
        memberships.groupBy("group_name")
        .agg(F.count("*").alias("holders"))
        .filter(is_frequent)
    )
    baskets = materialize(
        join_lookup(memberships, frequent_groups, "group_name", how="left_semi")
        .groupBy("login")
        .agg(F.sort_array(F.collect_list("group_name")).alias("groups"))
        .groupBy("groups")
        .agg(F.count("*").alias("weight"))
    )

    candidates = _extend_itemsets(
        repartition_for_fanout(baskets).selectExpr(
            "*", "array() AS bundle", "0 AS used"
        )
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(candidates)
        support_counts = candidates.groupBy("bundle").agg(
            F.sum("weight").alias("holders")
        )
        levels.append(materialize(support_counts.filter(is_frequent)))
        candidates = candidates.join(levels[-1], "bundle", "left_semi")
    return union_all(levels).select(
        F.array_join("bundle", ",").alias("bundle"),
        F.size("bundle").cast("long").alias("bundle_size"),
        "holders",
        F.try_divide("holders", F.lit(metrics["logins"])).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one group, emitting a row per basket position after ``used``."""
    return (
        itemsets.filter("used < size(groups)")
        .withColumn("used", F.explode(F.sequence(F.col("used") + 1, F.size("groups"))))
        .withColumn(
            "bundle", F.concat("bundle", F.array(F.element_at("groups", F.col("used"))))
        )
    )
