"""Track review findings over time, keyed by ``report``, ``login`` and ``group_name``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import parse_group_list
from rollcall.functions.text import label_conditions
from rollcall.functions.times import days_since, is_older_than, time_literal
from rollcall.operators.history import UPDATE_ORDER
from rollcall.operators.relational import fan_out, union_all
from rollcall.policy import Policy

FINDING_KEY_COLUMNS = ["report", "login", "group_name"]


def compare_findings(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Label each finding of either review with a ``status``: ``repeated``, ``new`` or ``gone``."""
    all_findings = union_all(
        [
            previous.withColumn("status", F.lit("gone")),
            current.withColumn("status", F.lit("new")),
        ]
    )
    status = F.when(F.min("status") != F.max("status"), "repeated").otherwise(
        F.min("status")
    )
    return all_findings.groupBy(FINDING_KEY_COLUMNS).agg(status.alias("status"))


def track_finding_remediation(
    findings: DataFrame, updates: DataFrame, policy: Policy
) -> DataFrame:
    """Return when the change feed first resolved each finding, on or after the review date.

    ``status`` is ``open`` if no update resolved the finding, ``fixed`` if the login's latest update
    still resolves it, and ``reopened`` otherwise. Deleting or disabling an account resolves all its
    findings. Updates that resolve the same findings are aggregated before the join, to avoid a row
    explosion for frequently updated logins.
    """

    def is_recent(column: str, days: int):
        return ~is_older_than(column, days, policy.as_of)

    remediation_conditions = {
        "stale_logons": is_recent("last_logon", policy.logon_days),
        "stale_passwords": is_recent("password_last_set", policy.password_days),
        "password_never_expires": ~F.col("password_never_expires"),
        "password_not_required": ~F.col("password_not_required"),
    }
    account_states = (
        updates.filter(F.col("modified") >= time_literal(policy.as_of))
        .groupBy(
            "login",
            F.coalesce("member_of", F.lit("")).alias("member_of"),
            F.array_compact(label_conditions(remediation_conditions)).alias("remedied"),
            (F.col("is_deleted") | ~F.col("enabled"))
            .eqNullSafe(True)
            .alias("is_closed"),
        )
        .agg(
            F.min("modified").alias("first"),
            F.max(F.struct(*UPDATE_ORDER)).alias("last"),
        )
        .withColumn("member_of", parse_group_list("member_of", policy.group_separator))
    )
    is_resolved = F.expr("""is_closed OR array_contains(remedied, report)
        OR report = 'group_additions' AND NOT array_contains(member_of, group_name)""")
    outcomes = (
        fan_out(findings, account_states, "login")
        .groupBy(FINDING_KEY_COLUMNS)
        .agg(
            F.min(F.when(is_resolved, F.col("first"))).alias("fixed_at"),
            F.max_by(is_resolved, "last").alias("stays_clear"),
        )
    )
    status = F.when(F.isnull("fixed_at"), "open").when(F.col("stays_clear"), "fixed")
    return findings.join(outcomes, FINDING_KEY_COLUMNS, "left").select(
        *FINDING_KEY_COLUMNS,
        status.otherwise("reopened").alias("status"),
        "fixed_at",
        (-days_since("fixed_at", policy.as_of)).alias("days_to_fix"),
    )
