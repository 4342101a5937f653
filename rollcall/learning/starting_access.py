"""Recommend groups for new hires based on the memberships of their peers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.operators.memberships import explode_memberships_by_key
from rollcall.operators.relational import fan_out, join_lookup, flag_matches, drop_nulls
from rollcall.sources.scratch import materialize

ALL_STAFF = "staff=all"


def suggest_access(
    hr_df: DataFrame,
    master_df: DataFrame,
    new_hires_df: DataFrame,
    separator: str = ",",
    top_k: int = 10,
) -> DataFrame:
    """Return the ``top_k`` groups each new hire most likely needs, ignoring new hires' own accounts.

    A cohort (the ``circle`` column) is the staff who share a title, line of work, department,
    office or supervisor with the new hire. All staff together form one more cohort. A group's score
    is its highest membership rate in any cohort, smoothed by adding one to the cohort size to
    down-weight small cohorts. The overall top groups are therefore among the per-cohort top groups,
    so only those need to be joined.
    """
    title = F.min(strip_and_lowercase("title"))
    cohort_exprs = {
        "staff": F.lit("all"),
        "title": title,
        "line of work": F.substring_index(title, " ", -2),
        **{
            column: F.min(strip_and_lowercase(column))
            for column in ("department", "office", "supervisor")
        },
    }
    cohort_keys = F.array(
        *(
            F.concat(F.lit(f"{attribute}="), value)
            for attribute, value in cohort_exprs.items()
        )
    )
    employees_df = (
        drop_nulls(hr_df, "name")
        .groupBy("name")
        .agg(F.array_compact(cohort_keys).alias("circles"))
    )
    employees_df = materialize(
        flag_matches(employees_df, "name", is_newcomer=new_hires_df)
    )

    memberships_df = master_df.select("name", "member_of")
    staff_df = materialize(
        join_lookup(
            memberships_df, employees_df.filter("NOT is_newcomer"), "name", how="inner"
        )
    )
    cohort = F.explode("circles").alias("circle")
    cohort_sizes_df = (
        staff_df.select("name", "circles")
        .distinct()
        .select(cohort)
        .groupBy("circle")
        .agg(F.count("*").alias("members"))
    )
    holder_counts_df = (
        explode_memberships_by_key(staff_df, "name", "circles", separator=separator)
        .select(cohort, "group_name")
        .groupBy("circle", "group_name")
        .agg(F.count("*").alias("holders"))
    )
    top_groups_df = join_lookup(
        _top_groups_per_key(holder_counts_df, "circle", "holders", top_k),
        cohort_sizes_df,
        "circle",
    )
    cohort_scores_df = materialize(
        top_groups_df.selectExpr(
            "circle", "group_name", "holders / (members + 1) AS score"
        )
    )

    # The all-staff cohort (at most ``top_k`` rows) applies to every new hire; inline it to avoid a join.
    all_staff_rows = cohort_scores_df.filter(F.col("circle") == ALL_STAFF).collect()
    all_staff_groups = F.lit([row.group_name for row in all_staff_rows]).cast(
        "array<string>"
    )
    all_staff_scores = F.lit([row.score for row in all_staff_rows]).cast(
        "array<double>"
    )
    new_hire_profiles_df = employees_df.filter("is_newcomer")
    new_hire_cohorts_df = new_hire_profiles_df.select("name", cohort).filter(
        F.col("circle") != ALL_STAFF
    )
    scores_df = (
        fan_out(cohort_scores_df, new_hire_cohorts_df, "circle")
        .select("name", "group_name", "score")
        .union(
            new_hire_profiles_df.select(
                "name", F.inline(F.arrays_zip(all_staff_groups, all_staff_scores))
            )
        )
        .groupBy("name", "group_name")
        .agg(F.max("score").alias("score"))
    )
    return _top_groups_per_key(scores_df, "name", "score", top_k).select(
        "name",
        F.col("rank").cast("long").alias("suggestion_rank"),
        "group_name",
        "score",
    )


def _top_groups_per_key(
    groups_df: DataFrame, key_col: str, order_col: str, top_k: int
) -> DataFrame:
    """Return the top groups per key. Spark applies the limit in each task before the shuffle."""
    window = Window.partitionBy(key_col).orderBy(F.desc(order_col), "group_name")
    return groups_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= top_k
    )
