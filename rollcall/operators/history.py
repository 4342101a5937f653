"""Directory history built from the change feed. Updates are ordered by timestamp, then by id."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.groups import format_group_list, parse_group_list
from rollcall.functions.text import strip_and_lowercase
from rollcall.functions.times import days_since, seconds_between, time_literal
from rollcall.operators.credentials import build_credential_rules
from rollcall.operators.memberships import explode_memberships
from rollcall.operators.relational import (
    get_last_per_key,
    join_lookup,
    drop_nulls,
    find_duplicate_keys,
    split_by_bloom_filter,
    union_all,
)
from rollcall.operators.timeline import (
    HOT_KEY_ROW_THRESHOLD,
    SLICE_COLUMN,
    SlicedWindow,
    apply_ordered_by_key,
)
from rollcall.policy import Policy
from rollcall.schemas import ACCOUNT_FLAG_COLUMNS, ACCOUNT_STATE_COLUMNS
from rollcall.session import repartition_if_small, repartition_for_fanout
from rollcall.sources.scratch import materialize

UPDATE_ORDER = ("modified", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each login from a batch or streaming DataFrame."""
    return get_last_per_key(updates, ["login"], UPDATE_ORDER)


def _materialize_latest_updates(updates: DataFrame) -> DataFrame:
    """Materialize ``get_latest_updates``, shuffling only key and sort columns for most older rows."""
    latest_keys = get_latest_updates(updates.select("login", *UPDATE_ORDER))
    return materialize(
        get_latest_updates(
            split_by_bloom_filter(updates, latest_keys, "login", *UPDATE_ORDER)[0]
        )
    )


def build_account_table(accounts: DataFrame) -> DataFrame:
    """Convert the account export to the schema that ``merge_account_updates`` maintains."""
    return accounts.select(
        "login", *ACCOUNT_STATE_COLUMNS, F.lit("export").alias("origin")
    )


def merge_account_updates(account_table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each login's latest update into the account table, unless the table is more recent.

    An update replaces all rows for its login, and a deletion removes them. The merge is
    idempotent.
    """
    candidates, unaffected = split_by_bloom_filter(account_table, updates, "login")
    applicable_updates = _drop_stale_updates(get_latest_updates(updates), candidates)
    unchanged = join_lookup(
        candidates, applicable_updates.select("login"), "login", how="left_anti"
    ).union(unaffected)
    upserts = applicable_updates.filter("NOT is_deleted").withColumn(
        "origin", F.lit("feed")
    )
    return unchanged.unionByName(upserts.select(account_table.columns))


def apply_account_updates(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to prepared accounts. An updated login keeps its minimum exported name."""
    latest_updates = _materialize_latest_updates(updates)
    candidates, _ = split_by_bloom_filter(accounts, latest_updates, "login")
    names = candidates.groupBy("login").agg(
        *(F.min(c).alias(c) for c in ("name", "display_name"))
    )
    enriched_updates = latest_updates.join(names, "login", "left")
    merged = merge_account_updates(
        accounts.withColumn("origin", F.lit("export")), enriched_updates
    )
    return merged.drop("origin")


def access_as_of(
    accounts: DataFrame, updates: DataFrame, as_of: datetime, separator: str = ","
) -> DataFrame:
    """Return each login's direct group memberships at a point in time after the export.

    Updates apply by event time, however late they arrived. When several rows list the same group,
    it is ``enabled`` if any of them is, and ``modified`` is their latest timestamp.
    Most logins have a single row and skip this aggregation.
    """
    latest_updates = _materialize_latest_updates(
        updates.filter(F.col("modified") <= time_literal(as_of))
    )
    attributes = ("enabled", "origin", "modified")
    merged = drop_nulls(
        merge_account_updates(build_account_table(accounts), latest_updates), "login"
    )
    snapshot = materialize(merged.select("login", "member_of", *attributes))
    possible_duplicates, unique_rows = split_by_bloom_filter(
        snapshot, find_duplicate_keys(snapshot, "login"), "login"
    )
    return (
        explode_memberships(
            repartition_for_fanout(possible_duplicates),
            "login",
            *attributes,
            separator=separator
        )
        .groupBy("login", "group_name")
        .agg(*(F.max(attribute).alias(attribute) for attribute in attributes))
        .unionByName(
            explode_memberships(unique_rows, "login", *attributes, separator=separator)
        )
    )


def _drop_stale_updates(updates: DataFrame, accounts: DataFrame) -> DataFrame:
    last_modified = accounts.groupBy("login").agg(
        F.max("modified").alias("known_as_of")
    )
    return (
        updates.join(last_modified, "login", "left")
        .filter("known_as_of IS NULL OR modified >= known_as_of")
        .drop("known_as_of")
    )


def account_history(
    updates: DataFrame, separator: str = ",", hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 access history per login, ignoring logons and group list reformatting."""
    state = F.struct(
        "is_deleted",
        "enabled",
        "email",
        strip_and_lowercase("title").alias("title"),
        format_group_list(parse_group_list("member_of", separator), separator).alias(
            "group_set"
        ),
    )

    def build_versions(df: DataFrame, window: SlicedWindow) -> DataFrame:
        df = window.with_previous(df, ["login"], "state", "previous")
        changes = df.filter("NOT state <=> previous").drop("previous")
        changes = window.with_position(changes, ["login"], "version")
        return window.with_next(changes, ["login"], "modified", "valid_to")

    states = repartition_if_small(updates).select(
        "login", *UPDATE_ORDER, state.alias("state")
    )
    return apply_ordered_by_key(
        states, "login", UPDATE_ORDER, build_versions, hot_key_rows
    ).select(
        "login", "version", F.col("modified").alias("valid_from"), "valid_to", "state.*"
    )


def transient_memberships(
    updates: DataFrame, separator: str = ",", hot_key_rows: int = HOT_KEY_ROW_THRESHOLD
) -> DataFrame:
    """Find memberships that were granted and later revoked. A login's first update is not a grant."""
    current_groups = F.coalesce(
        F.when(~F.col("is_deleted"), parse_group_list("member_of", separator)),
        F.array(),
    )

    def find_revocations(df: DataFrame, window: SlicedWindow) -> DataFrame:
        changed_groups = F.concat(
            F.array_except("held", "before"), F.array_except("before", "held")
        )
        grant = F.when(
            F.array_contains("held", F.col("group_name")), F.struct(*UPDATE_ORDER)
        )
        changes = (
            window.with_previous(df, ["login"], "held", "before")
            .withColumn("group_name", F.explode(changed_groups))
            .select(
                "login", "group_name", SLICE_COLUMN, *UPDATE_ORDER, grant.alias("grant")
            )
        )
        changes = window.with_previous(
            changes, ["login", "group_name"], "grant", "ended"
        )
        return changes.filter(F.isnull("grant") & F.isnotnull("ended"))

    memberships = repartition_if_small(updates).select(
        "login", *UPDATE_ORDER, current_groups.alias("held")
    )
    return apply_ordered_by_key(
        memberships, "login", UPDATE_ORDER, find_revocations, hot_key_rows
    ).select(
        F.col("ended.update_id").alias("grant_update_id"),
        "group_name",
        "login",
        F.col("ended.modified").alias("granted_at"),
        F.col("modified").alias("revoked_at"),
        seconds_between(F.col("ended.modified"), F.col("modified")).alias(
            "held_seconds"
        ),
    )


def weekly_credential_trend(
    accounts: DataFrame, updates: DataFrame, policy: Policy, weeks: int = 14
) -> DataFrame:
    """Count credential rule violations as of the review date and each following week.

    Every row gets a validity interval in weeks, so the feed is merged once for all dates. Updates
    are deduplicated to one per login and week, which bounds the size of each window partition.
    """
    first_week = F.greatest(
        F.floor(-days_since("modified", policy.as_of) / 7) + 1, F.lit(0)
    )
    columns = [
        "login",
        *ACCOUNT_FLAG_COLUMNS,
        "last_logon",
        "password_last_set",
        "modified",
    ]
    updates_with_week = updates.select(
        *columns, "update_id", "is_deleted", first_week.alias("from_week")
    )
    weekly_updates = get_last_per_key(
        updates_with_week, ["login", "from_week"], UPDATE_ORDER
    )
    applicable_updates = _drop_stale_updates(
        weekly_updates.filter(F.col("from_week") < weeks), accounts
    )

    next_update_week = F.lead("from_week").over(
        Window.partitionBy("login").orderBy("from_week")
    )
    feed_intervals = applicable_updates.withColumn("to_week", next_update_week).filter(
        "NOT is_deleted"
    )
    first_update_weeks = applicable_updates.groupBy("login").agg(
        F.min("from_week").alias("to_week")
    )
    export_intervals = join_lookup(
        accounts.select(columns), first_update_weeks, "login"
    )
    intervals = union_all([export_intervals, feed_intervals]).fillna(
        {"from_week": 0, "to_week": weeks}
    )
    weekly_snapshots = intervals.filter("enabled AND from_week < to_week").withColumn(
        "week", F.explode(F.sequence("from_week", F.col("to_week") - 1))
    )

    all_weeks = accounts.sparkSession.range(weeks, numPartitions=1).toDF("week")
    rules = build_credential_rules(policy, F.col("review_date"))
    return (
        union_all([weekly_snapshots, all_weeks])
        .withColumn(
            "review_date",
            F.date_add(F.lit(policy.as_of), 7 * F.col("week").cast("int")),
        )
        .groupBy("review_date")
        .agg(
            F.count("enabled").alias("enabled_accounts"),
            F.count_if(F.col("enabled") & rules["never_logged_on"]).alias(
                "never_logged_on"
            ),
            F.count_if(rules["stale_logon"]).alias("stale_logon_count"),
            F.count_if(rules["stale_password"]).alias("stale_password_count"),
            F.count_if(rules["password_never_expires"]).alias("never_expires_count"),
            F.count_if(rules["password_not_required"]).alias("not_required_count"),
        )
    )
