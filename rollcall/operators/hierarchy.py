"""Reporting chains, which can be any length, end at a former employee or contain a cycle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase
from rollcall.operators.graph import aggregate_subtrees, traverse_to_roots
from rollcall.operators.relational import join_lookup, flag_matches
from rollcall.sources.scratch import materialize


def supervisors(hr: DataFrame) -> DataFrame:
    """Return one supervisor per name: the minimum value excluding self-references, or null."""
    supervisor = F.nullif(strip_and_lowercase("supervisor"), F.col("name"))
    return (
        hr.filter(F.isnotnull("name"))
        .groupBy("name")
        .agg(F.min(supervisor).alias("supervisor"))
    )


def supervisor_chains(employees: DataFrame) -> DataFrame:
    """Classify each chain as ending at the ``top``, at a ``missing`` supervisor or in a ``loop``."""
    paths = traverse_to_roots(
        employees.selectExpr("name AS node", "supervisor AS parent")
    )
    has_ended = F.col("has_ended")
    outcome = (
        F.when(~has_ended, "loop").when(F.isnull("beyond"), "top").otherwise("missing")
    )
    return paths.select(
        F.col("node").alias("name"),
        F.col("parent").alias("supervisor"),
        outcome.alias("outcome"),
        F.when(has_ended, F.col("last")).alias("top_name"),
        F.when(has_ended, F.col("steps")).alias("depth"),
    )


def supervisor_rollup(employees: DataFrame, **findings: DataFrame) -> DataFrame:
    """Count each manager's direct and total reports, and how many appear in each findings table."""
    measures = ["all_reports", *findings]
    nodes = materialize(
        flag_matches(employees, "name", **findings).selectExpr(
            "name AS node",
            "supervisor AS parent",
            "1L AS all_reports",
            *(f"bigint({finding}) AS {finding}" for finding in findings),
        )
    )
    team_sizes = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("direct_reports")
    )
    managers = join_lookup(
        nodes.select("node", F.struct(*measures).alias("own")),
        team_sizes,
        "node",
        how="inner",
    )
    return managers.join(aggregate_subtrees(nodes, measures), "node").select(
        F.col("node").alias("name"),
        "direct_reports",
        *(
            (F.col(measure) - F.col(f"own.{measure}")).alias(measure)
            for measure in measures
        ),
    )
