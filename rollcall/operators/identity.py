"""Identity resolution: link records that refer to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.graph import find_connected_components
from rollcall.operators.relational import join_lookup, drop_nulls, union_all
from rollcall.operators.similarity import join_by_edit_distance
from rollcall.operators.timeline import SlicedWindow, apply_ordered_by_key
from rollcall.sources.scratch import materialize

IDENTIFIER_KINDS = ("name", "email", "login")


def cluster_identities(*sources: DataFrame) -> DataFrame:
    """Cluster names, emails and logins that are transitively linked by sharing a row."""
    identifiers = union_all(_extract_identifiers(source) for source in sources)
    components = materialize(find_connected_components(identifiers))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    kind_and_value = F.split("node", ":", 2)
    return join_lookup(components, clusters, "component").select(
        kind_and_value[0].alias("kind"),
        kind_and_value[1].alias("value"),
        "cluster_id",
        "cluster_size",
    )


def _extract_identifiers(source: DataFrame) -> DataFrame:
    kinds = [kind for kind in IDENTIFIER_KINDS if kind in source.columns]
    prefixed_ids = F.array(*(F.concat(F.lit(f"{kind}:"), kind) for kind in kinds))
    return source.select(F.array_compact(prefixed_ids).alias("nodes"))


def find_fuzzy_owner_candidates(
    employees: DataFrame, orphan_accounts: DataFrame
) -> DataFrame:
    """Rank the orphan accounts within edit distance 2 of each employee's name, closest first."""
    accounts = drop_nulls(
        orphan_accounts.selectExpr("login", "name AS account_name")
    ).distinct()
    name_matches = join_by_edit_distance(
        employees.select("name"), accounts.select("account_name")
    )
    candidates = materialize(name_matches.join(accounts, "account_name"))

    def rank_candidates(df: DataFrame, window: SlicedWindow) -> DataFrame:
        return window.with_position(df, ["name"], "candidate_rank")

    order_by = ["distance", "login", "account_name"]
    return apply_ordered_by_key(candidates, "name", order_by, rank_candidates).select(
        "name", "login", "account_name", "distance", "candidate_rank"
    )
