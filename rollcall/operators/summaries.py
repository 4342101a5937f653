"""Review findings aggregated by login, department and supervisor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.operators.memberships import access_sets, find_added_groups
from rollcall.operators.relational import (
    join_lookup,
    flag_matches,
    drop_nulls,
    union_all,
)
from rollcall.sources.scratch import materialize, materialize_and_measure

NONE_LABEL = "(none)"
ALL_LABEL = "(all)"


def findings_per_login(findings: DataFrame) -> DataFrame:
    """Return the reports that list each ``login`` and its count of distinct added groups.

    Logins with the most findings get priority 1. The number of distinct finding counts is bounded
    by the number of reports, so they are ranked in a small array to avoid a global window.
    """
    login_summary, metrics = materialize_and_measure(
        drop_nulls(findings, "login")
        .select("login", "report", "group_name")
        .distinct()
        .groupBy("login")
        .agg(
            F.sort_array(F.collect_set("report")).alias("reports"),
            F.count("group_name").alias("added_groups"),
        ),
        finding_counts=F.collect_set(F.size("reports")),
    )
    counts_desc = F.lit(sorted(metrics["finding_counts"], reverse=True)).cast(
        "array<int>"
    )
    return login_summary.select(
        "login",
        F.array_join("reports", ",").alias("findings"),
        F.size("reports").cast("long").alias("finding_count"),
        "added_groups",
        F.array_position(counts_desc, F.size("reports")).alias("priority"),
    )


def department_scorecard(hr: DataFrame, **measures: DataFrame) -> DataFrame:
    """Count the people in each ``measures`` DataFrame by office, by department and in total.

    ``measures`` must include ``with_account`` and ``with_credential_finding``, which are used to
    compute the finding rate.
    """
    dimensions = ("department", "office")
    people = (
        hr.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(
            *(
                F.coalesce(F.min(strip_and_lowercase(dim)), F.lit(NONE_LABEL)).alias(
                    dim
                )
                for dim in dimensions
            )
        )
    )
    level = F.get(
        F.lit(["office", "department", "total"]), F.bit_count(F.grouping_id())
    )
    # A rollup of empty input has no grand total, so add an all-null row that affects no counts.
    placeholder_row = hr.sparkSession.range(1, numPartitions=1).select()
    return (
        union_all([flag_matches(people, "name", **measures), placeholder_row])
        .rollup(*dimensions)
        .agg(
            level.alias("level"),
            F.count("name").alias("people"),
            *(F.count_if(measure).alias(measure) for measure in measures),
        )
        .filter("people > 0 OR level = 'total'")
        .select("level", *dimensions, "people", *measures)
        .fillna(ALL_LABEL, list(dimensions))
        .withColumn(
            "finding_rate", F.try_divide("with_credential_finding", "with_account")
        )
    )


def build_certification_lines(
    master: DataFrame, supervisors: DataFrame, baseline: DataFrame, separator: str = ","
) -> DataFrame:
    """Return the logins and groups each supervisor must certify, with new access flagged.

    Lines are sorted by supervisor and person, so a very large team is spread across many tasks.
    The sort runs before the explode, which expands each account into about ten lines.
    """
    accounts = join_lookup(
        master, supervisors.fillna(NONE_LABEL, "supervisor"), "name", how="inner"
    )
    accounts = materialize(
        flag_matches(accounts.drop("email", "title"), "name", is_known=baseline)
    )
    current_access = access_sets(
        accounts, "supervisor", "name", "is_known", separator=separator
    )
    added_groups = (
        find_added_groups(accounts, baseline, "name", separator)
        .groupBy("name", "login")
        .agg(F.collect_set("group_name").alias("gained"))
    )
    is_added = F.array_contains("gained", F.col("group_name")).eqNullSafe(True)
    return (
        join_lookup(current_access, added_groups, "name", "login")
        .orderBy("supervisor", "name", "login")
        .withColumn("group_name", F.explode_outer("groups"))
        .withColumn("is_new", is_added | ~F.col("is_known"))
        .select("supervisor", "name", "login", "group_name", "is_new")
    )


def compute_packet_sizes(lines: DataFrame) -> DataFrame:
    """Count the people, logins, lines and new lines that each supervisor must certify."""
    account_counts = lines.groupBy("supervisor", "name", "login").agg(
        F.count("*").alias("line_count"), F.count_if("is_new").alias("new_lines")
    )
    return account_counts.groupBy("supervisor").agg(
        F.count_distinct("name").alias("people"),
        F.count_distinct("login").alias("logins"),
        F.sum("line_count").alias("line_count"),
        F.sum("new_lines").alias("new_lines"),
    )
