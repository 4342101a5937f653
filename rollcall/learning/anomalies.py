"""Rank accounts by how anomalous they are compared with peers in the same job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip_and_lowercase, label_conditions
from rollcall.learning.training import SCORE_DIGITS
from rollcall.operators.credentials import build_credential_rules
from rollcall.operators.memberships import access_sets
from rollcall.operators.relational import (
    get_last_per_key,
    join_lookup,
    drop_nulls,
    find_duplicate_keys,
)
from rollcall.operators.summaries import NONE_LABEL
from rollcall.operators.timeline import with_global_row_number
from rollcall.policy import Policy
from rollcall.sources.scratch import materialize, materialize_and_measure

FEATURE_CATEGORIES = ("group", "credential", "activity")
MEMBERSHIP_PREFIX = "holds "
WORKING_HOURS = (6, 21)
# Smoothing weight: a job with more accounts than this outweighs the company-wide prior.
COMPANY_PRIOR_WEIGHT = 10
# Team-specific groups are rare within any job but normal within a team, so teams count as peers too.
TEAM_COLUMNS = ("supervisor", "department")
# Counts for the N most frequent features are joined to logins as one map per job or team. Any other
# feature makes up at most 1/N of all occurrences, so a single task can count its holders.
COMMON_TRAITS = 1000

_PEER_COLUMNS = ("job", *TEAM_COLUMNS)
_PROFILE_COLUMNS = [
    "login",
    *_PEER_COLUMNS,
    *(f"{peer_column}_size" for peer_column in _PEER_COLUMNS),
]
_SCORE_SUM_TYPE = f"decimal(22, {SCORE_DIGITS})"


def account_anomaly_scores(
    accounts: DataFrame, hr: DataFrame, updates: DataFrame, policy: Policy
) -> DataFrame:
    """Return each login's per-category and total surprisal in bits, top feature and rank.

    A login's features are the groups on any of its rows, the credential rules it violates and its
    activity levels in the change feed. A feature's surprisal is the negative log of its frequency
    among other accounts in the same job, smoothed towards its company-wide frequency. For a group,
    the frequency under the same supervisor or in the same department is used instead if higher.

    The most frequent features are scored with map lookups in the login's row, and the rest with
    windows partitioned by feature. Both paths use the same formula.
    """
    profiles, metrics = materialize_and_measure(
        _build_profiles(accounts, hr, updates, policy), logins=F.count("*")
    )
    logins = max(metrics["logins"], 1)
    feature_counts = (
        profiles.select(F.explode(F.concat(*FEATURE_CATEGORIES)).alias("trait"))
        .groupBy("trait")
        .count()
    )
    common_features = [
        row.trait
        for row in feature_counts.orderBy(F.desc("count"), "trait").take(COMMON_TRAITS)
    ]
    scored = materialize(_score_common_features(profiles, common_features, logins))
    totals = {
        category: F.col(category) + F.coalesce(f"rare_{category}", F.lit(0))
        for category in FEATURE_CATEGORIES
    }
    common_scores = scored.select("login", "job", *FEATURE_CATEGORIES, "oddest")
    scores = common_scores.join(
        _score_rare_features(scored, logins), "login", "left"
    ).select(
        "login",
        "job",
        *(
            total.cast("double").alias(f"{category}_score")
            for category, total in totals.items()
        ),
        sum(totals.values()).cast("double").alias("anomaly_score"),
        F.greatest("oddest", "rare_oddest")["trait"].alias("main_reason"),
    )
    return with_global_row_number(
        materialize(scores), [F.desc("anomaly_score"), "login"], "anomaly_rank"
    )


def _score_common_features(
    profiles: DataFrame, common_features: list[str], logins: int
) -> DataFrame:
    """Sum each login's surprisal per category over the common features.

    ``oddest`` is the highest-scoring common feature. Rare features are passed through unscored.
    """
    df = profiles.withColumns(
        {
            f"rare_{category}": _exclude_features(category, common_features)
            for category in FEATURE_CATEGORIES
        }
    )
    df = df.withColumns(
        {
            category: F.array_except(category, f"rare_{category}")
            for category in FEATURE_CATEGORIES
        }
    )
    features = df.select(
        *_PEER_COLUMNS, F.explode(F.concat(*FEATURE_CATEGORIES)).alias("trait")
    )
    for team in TEAM_COLUMNS:
        df = join_lookup(
            df, _summary(_count_team_holders(features, team), profiles, team), team
        )
        # Prune the map to the login's own groups so that less data is carried downstream.
        pruned_counts = F.expr(
            f"map_from_arrays(`group`, transform(`group`, held -> {team}_holders[held]))"
        )
        df = df.withColumn(f"{team}_holders", pruned_counts)
    df = join_lookup(
        df, _summary(_count_job_holders(features, logins), profiles, "job"), "job"
    )

    def score_feature(feature: Column) -> Column:
        return _compute_surprisal(
            feature,
            {column: F.col(f"{column}_holders")[feature] for column in _PEER_COLUMNS},
        )

    def sum_bits(surprisal_column: str) -> Column:
        zero = F.lit(0).cast(_SCORE_SUM_TYPE)
        return F.aggregate(
            surprisal_column,
            zero,
            lambda acc, x: (acc + _bits_as_decimal(x)).cast(_SCORE_SUM_TYPE),
        )

    return df.select(
        *_PROFILE_COLUMNS,
        *(f"rare_{category}" for category in FEATURE_CATEGORIES),
        *(
            F.transform(category, score_feature).alias(category)
            for category in FEATURE_CATEGORIES
        ),
    ).withColumns(
        {
            "oddest": F.array_max(F.concat(*FEATURE_CATEGORIES)),
            **{category: sum_bits(category) for category in FEATURE_CATEGORIES},
        }
    )


def _exclude_features(category: str, features: list[str]) -> Column:
    """Filter features out of a category's array. Uses SQL, as ``isin`` calls the JVM per value."""
    sql_literals = ", ".join(
        f"string(X'{feature.encode().hex()}')" for feature in features or [""]
    )
    return F.expr(f"filter(`{category}`, trait -> trait NOT IN ({sql_literals}))")


def _score_rare_features(scored: DataFrame, logins: int) -> DataFrame:
    """Sum each login's surprisal per category over the rare features, and find the top one."""
    rare_columns = [f"rare_{category}" for category in FEATURE_CATEGORIES]
    feature = F.col("trait")
    bits = _bits_as_decimal(F.col("surprise"))

    def count_holders(*peer_columns: str) -> Column:
        return F.count("*").over(Window.partitionBy("trait", *peer_columns))

    peer_counts = {
        team: F.when(
            F.isnotnull(team)
            & feature.startswith(MEMBERSHIP_PREFIX)
            & (count_holders(team) > 1),
            count_holders(team) - 1,
        )
        for team in TEAM_COLUMNS
    }
    peer_counts["job"] = _smooth_holder_count(
        count_holders("job"), count_holders(), logins
    )
    return (
        scored.unpivot(_PROFILE_COLUMNS, rare_columns, "facet", "traits")
        .select(*_PROFILE_COLUMNS, "facet", F.explode("traits").alias("trait"))
        .repartition("trait")
        .select(
            "login", "facet", _compute_surprisal(feature, peer_counts).alias("surprise")
        )
        .repartition("login")
        .groupBy("login")
        .agg(
            *(
                F.sum(F.when(F.col("facet") == column, bits)).alias(column)
                for column in rare_columns
            ),
            F.max("surprise").alias("rare_oddest"),
        )
    )


def _compute_surprisal(feature: Column, peer_counts: dict[str, Column]) -> Column:
    """Return a ``(bits, trait)`` struct, based on how many job and team peers share the feature."""
    max_probability = F.greatest(
        peer_counts["job"] / (F.col("job_size") - 1 + COMPANY_PRIOR_WEIGHT),
        *(peer_counts[team] / F.col(f"{team}_size") for team in TEAM_COLUMNS),
    )
    return F.struct((-F.log2(max_probability)).alias("bits"), feature.alias("trait"))


def _bits_as_decimal(surprisal: Column) -> Column:
    """Cast ``bits`` to decimal so that sums are exact and independent of row order."""
    return surprisal["bits"].cast(f"decimal(12, {SCORE_DIGITS})")


def _smooth_holder_count(
    job_count: Column, company_count: Column, logins: int
) -> Column:
    """Return a feature's leave-one-out count in a job, smoothed with the company-wide prior."""
    return job_count - 1 + COMPANY_PRIOR_WEIGHT * (company_count / logins)


def _count_job_holders(features: DataFrame, logins: int) -> DataFrame:
    job_counts = materialize(features.groupBy("job", "trait").count())
    company_counts = job_counts.groupBy("trait").agg(F.sum("count").alias("in_company"))
    smoothed_count = _smooth_holder_count(F.col("count"), F.col("in_company"), logins)
    return join_lookup(job_counts, company_counts, "trait").withColumn(
        "others", smoothed_count
    )


def _count_team_holders(features: DataFrame, team: str) -> DataFrame:
    """Return the leave-one-out count, ``others``, of each group with multiple holders in a team."""
    groups = drop_nulls(features, team).filter(
        F.col("trait").startswith(MEMBERSHIP_PREFIX)
    )
    return find_duplicate_keys(groups, team, "trait").withColumn(
        "others", F.col("count") - 1
    )


def _summary(
    holder_counts: DataFrame, profiles: DataFrame, peer_column: str
) -> DataFrame:
    """Return each peer group's size and feature count map, most frequent first for fast lookups."""
    entries = F.sort_array(F.collect_list(F.struct("others", "trait")), asc=False)
    count_map = F.map_from_arrays(entries["trait"], entries["others"]).alias(
        f"{peer_column}_holders"
    )
    sizes = profiles.groupBy(peer_column).agg(F.count("*").alias(f"{peer_column}_size"))
    return materialize(
        sizes.join(
            holder_counts.groupBy(peer_column).agg(count_map), peer_column, "left"
        )
    )


def _build_profiles(
    accounts: DataFrame, hr: DataFrame, updates: DataFrame, policy: Policy
) -> DataFrame:
    """Return each login's job, teams and feature array per category. All admins share one job."""
    rules = {
        **build_credential_rules(policy, policy.as_of),
        "disabled": ~F.col("enabled"),
    }
    credential = F.array_compact(label_conditions(rules)).alias("credential")
    account_rows = drop_nulls(accounts, "login").select(
        "login", "modified", "name", "title", credential
    )
    activity = _aggregate_activity(updates)
    logins = (
        get_last_per_key(account_rows, ["login"], ["modified"])
        .join(access_sets(accounts, separator=policy.group_separator), "login", "left")
        .join(activity, "login", "left")
    )
    employees = hr.groupBy("name").agg(
        F.min(strip_and_lowercase("title")).alias("hr_title"),
        *(F.min(strip_and_lowercase(t)).alias(t) for t in TEAM_COLUMNS),
    )

    groups = F.coalesce("groups", F.array())
    group_features = F.transform(
        groups, lambda group: F.concat(F.lit(MEMBERSHIP_PREFIX), group)
    )
    activity_buckets = [
        _bucketize_count(F.col(column), column)
        for column in activity.columns
        if column != "login"
    ]
    admin_job = F.when(F.col("login").rlike(policy.admin_marker), "(admin)")
    return join_lookup(logins, employees, "name").select(
        "login",
        F.coalesce(
            admin_job, "hr_title", strip_and_lowercase("title"), F.lit(NONE_LABEL)
        ).alias("job"),
        *TEAM_COLUMNS,
        F.array_append(
            group_features, _bucketize_count(F.size(groups), "groups")
        ).alias("group"),
        "credential",
        F.array(*activity_buckets).alias("activity"),
    )


def _aggregate_activity(updates: DataFrame) -> DataFrame:
    is_logon = F.col("last_logon") == F.col("modified")
    events = {
        "logons": is_logon,
        "night_logons": is_logon & ~F.hour("modified").between(*WORKING_HOURS),
        "bad_passwords": F.col("last_bad_password") == F.col("modified"),
        "password_changes": F.col("password_last_set") == F.col("modified"),
        "deletions": F.col("is_deleted"),
    }
    distinct_events = (
        updates.withColumns(events).select("update_id", "login", *events).distinct()
    )
    return distinct_events.groupBy("login").agg(
        *(F.count_if(name).alias(name) for name in events)
    )


def _bucketize_count(count: Column, label: str) -> Column:
    """Label a count with its power-of-two bucket, such as ``4+ logons``."""
    lower_bound = F.pow(2, F.floor(F.log2(count + 0.5))).cast("long")
    return F.when(count > 0, F.concat(lower_bound, F.lit(f"+ {label}"))).otherwise(
        f"no {label}"
    )
