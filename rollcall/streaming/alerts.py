"""Monitors that raise alerts from the change feed between reviews.

Spark's state store deduplicates events and tracks first and last timestamps, so the cost of a
micro-batch stays roughly constant as history grows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import strip_admin_marker
from rollcall.functions.times import interval_literal, time_literal, time_bucket
from rollcall.operators.memberships import access_sets, explode_memberships
from rollcall.operators.ownership import filter_unowned_accounts
from rollcall.operators.prepare import prepare_updates
from rollcall.operators.relational import drop_nulls, union_all
from rollcall.operators.timeline import SLICE_COLUMN, SlicedWindow
from rollcall.plans.review import Review
from rollcall.sources.scratch import materialize
from rollcall.sources.versions import VersionedTable
from rollcall.streaming.monitor import Monitor, deduplicate_stream
from rollcall.streaming.tables import prune_history, build_day_overlap_filter


class GroupAdditionMonitor(Monitor):
    """Alert when a reviewed login has a group membership that is not in its baseline.

    The alert remains even if the membership is later removed.
    """

    caches_batches = True

    def __init__(self, review: Review, folder: str):
        super().__init__(review, folder)
        reviewed_logins = review.baseline.select("login").distinct()
        baseline_groups = access_sets(
            review.baseline, separator=self.policy.group_separator
        )
        self._given = materialize(
            reviewed_logins.join(baseline_groups, "login", "left")
        )
        self.alerts = self._upsert_table(
            "alerts",
            "login string, group_name string, first_seen timestamp_ntz, last_seen timestamp_ntz",
            keys=["login", "group_name"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = prepare_updates(stream).filter("NOT is_deleted")
        memberships = explode_memberships(
            updates, "login", "modified", separator=self.policy.group_separator
        )
        return memberships.groupBy("login", "group_name").agg(
            F.min("modified").alias("first_seen"), F.max("modified").alias("last_seen")
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        in_baseline = F.array_contains("groups", F.col("group_name")).eqNullSafe(True)
        self.alerts.upsert(
            batch_id, batch_df.join(self._given, "login").filter(~in_baseline)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class OrphanLogonMonitor(Monitor):
    """Alert on logons since the review date by accounts no employee, contractor or service owns."""

    caches_batches = True

    def __init__(self, review: Review, folder: str):
        super().__init__(review, folder)
        self._owners = materialize(review.owner_emails)
        self._service_tokens = review.service_tokens
        self.alerts = self._append_table(
            "alerts", "login string, email string, last_logon timestamp_ntz"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = prepare_updates(stream).filter("NOT is_deleted")
        recent_logons = updates.filter(
            F.col("last_logon") >= time_literal(self.policy.as_of)
        )
        return deduplicate_stream(recent_logons.select("login", "email", "last_logon"))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        orphan_logons = filter_unowned_accounts(
            batch_df, self._owners, self._service_tokens
        )
        self.alerts.append(batch_id, orphan_logons)

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .groupBy("login")
            .agg(
                F.count_distinct("last_logon").alias("logons"),
                F.min("last_logon").alias("first_logon"),
                F.max("last_logon").alias("latest_logon"),
            )
        )


class DormantLogonMonitor(Monitor):
    """Alert when an account logs on after more than the policy's ``logon_days`` of inactivity.

    Such a gap cannot fit inside a period of that length, so each batch stores only the first and
    last logon per period: a few rows per login per year. A gap can be arbitrarily long, so the
    stored alerts are refreshed lazily when ``result`` is called. A late-arriving logon that falls
    inside a gap then corrects or retracts its alert.
    """

    def __init__(self, review: Review, folder: str):
        super().__init__(review, folder)
        self._exported = self._as_periods(review.accounts)
        self.periods = self._upsert_table(
            "periods",
            "login string, period bigint, logon_at timestamp_ntz, last_logon timestamp_ntz",
            keys=["login", "period"],
        )
        self.alerts = VersionedTable(self.spark, f"{folder}/alerts")

    def _as_periods(self, accounts: DataFrame) -> DataFrame:
        period = time_bucket("last_logon", timedelta(days=self.policy.logon_days))
        return (
            drop_nulls(accounts, "login", "last_logon")
            .groupBy("login", period.alias("period"))
            .agg(
                F.min("last_logon").alias("logon_at"),
                F.max("last_logon").alias("last_logon"),
            )
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._as_periods(stream)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.periods.upsert(batch_id, batch_df)

    def result(self) -> DataFrame:
        num_batches = self.periods.batches()
        if num_batches not in (version.number for version in self.alerts.versions()):
            self.alerts.save(self._gaps(), "gaps", num_batches)
        return self.alerts.read()

    def _gaps(self) -> DataFrame:
        feed_periods = self.periods.read().withColumn("is_export_only", F.lit(False))
        export_periods = self._exported.withColumn("is_export_only", F.lit(True))
        previous_logon = F.lag("last_logon").over(
            Window.partitionBy("login").orderBy("period")
        )
        is_alert = (
            (F.col("idle_days") > self.policy.logon_days)
            & (F.col("logon_at") >= time_literal(self.policy.as_of))
            & ~F.col("is_export_only")
        )
        return (
            union_all([feed_periods, export_periods])
            .groupBy("login", "period")
            .agg(
                F.min(F.struct("logon_at", "is_export_only")).alias("first"),
                F.max("last_logon").alias("last_logon"),
            )
            .select("login", "first.*", previous_logon.alias("previous_logon"))
            .withColumn(
                "idle_days", F.datediff("logon_at", "previous_logon").cast("long")
            )
            .filter(is_alert)
            .drop("is_export_only")
        )


class BadPasswordBurstMonitor(Monitor):
    """Sessionize failed password attempts into bursts. A late attempt can merge two bursts.

    Attempts in the same time bucket of width ``max_gap`` always belong to the same burst, so they
    are pre-aggregated per bucket. This bounds a login's window partition by its number of buckets,
    however many attempts it has. A batch reads only the stored bursts that come within ``max_gap``
    of the days of its new attempts.
    """

    caches_batches = True

    def __init__(
        self,
        review: Review,
        folder: str,
        max_gap: timedelta = timedelta(minutes=10),
        min_attempts: int = 5,
    ):
        super().__init__(review, folder)
        self._gap = max_gap
        self._min_attempts = min_attempts
        self.bursts = self._upsert_table(
            "bursts",
            """login string, first_attempt timestamp_ntz, last_attempt timestamp_ntz,
            attempts bigint""",
            keys=["login", "first_attempt"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            drop_nulls(stream.selectExpr("login", "last_bad_password AS at"))
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = batch_df.groupBy(
            "login", time_bucket("at", self._gap).alias("slot")
        ).agg(
            F.min("at").alias("first_attempt"),
            F.max("at").alias("last_attempt"),
            F.count("*").alias("attempts"),
        )
        overlap_filter = build_day_overlap_filter(
            batch_df, "at", self._gap, "first_attempt", "last_attempt"
        )
        stored_intervals = self.bursts.read(
            before=batch_id, among=batch_df.select("login"), where=overlap_filter
        )

        login_window = Window.partitionBy("login").orderBy("first_attempt")
        previous_end = F.max("last_attempt").over(
            login_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_burst = F.coalesce(
            F.col("first_attempt") <= previous_end + interval_literal(self._gap),
            F.lit(False),
        )
        burst_window = Window.partitionBy("login", "burst")
        merged = (
            union_all([new_intervals, stored_intervals])
            .withColumns({"is_new": F.isnotnull("slot"), "continues": continues_burst})
            .withColumn("burst", F.count_if(~F.col("continues")).over(login_window))
            .withColumns(
                {
                    "last_attempt": F.max("last_attempt").over(burst_window),
                    "attempts": F.sum("attempts").over(burst_window),
                    "has_changed": F.some("is_new").over(burst_window),
                }
            )
        )
        # Upsert each burst's first interval and delete stored intervals merged into an earlier one.
        changes = merged.filter("has_changed AND NOT (is_new AND continues)")
        self.bursts.upsert(batch_id, changes, removed=F.col("continues"))

    def result(self) -> DataFrame:
        return self.bursts.read().filter(F.col("attempts") >= self._min_attempts)


class AdminAfterDisableMonitor(Monitor):
    """Alert on admin logons shortly after the owner's account was seen disabled or deleted.

    Logons and closures (disable or delete events) are unioned into one timeline per owner and
    bucketed by hour. An as-of lookup matches each logon to the latest preceding closure, which
    avoids a many-to-many join between logons and closures.
    """

    def __init__(
        self, review: Review, folder: str, lookback: timedelta = timedelta(weeks=1)
    ):
        super().__init__(review, folder)
        self._marker = self.policy.admin_marker
        self._within = lookback
        self._events = self._append_table(
            "events",
            "owner_login string, at timestamp_ntz, update_id bigint, admin_login string",
        )
        self.alerts = self._upsert_table(
            "alerts",
            """update_id bigint, admin_login string, owner_login string, logon_at timestamp_ntz,
            closed_at timestamp_ntz""",
            keys=["update_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_logon = F.col("login").rlike(self._marker) & (
            F.col("last_logon") == F.col("modified")
        )
        is_closure = ~F.col("enabled") | F.col("is_deleted")
        return stream.select(
            "update_id",
            "login",
            F.col("modified").alias("at"),
            is_logon.alias("is_logon"),
            is_closure.alias("is_closure"),
        ).filter("is_logon OR is_closure")

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        closures = batch_df.filter("is_closure").selectExpr(
            "login AS owner_login", "at"
        )
        logons = batch_df.filter("is_logon").select(
            strip_admin_marker("login", self._marker).alias("owner_login"),
            "at",
            "update_id",
            F.col("login").alias("admin_login"),
        )
        new_events = self._events.append(
            batch_id, union_all([logons, closures]).distinct()
        )
        history = prune_history(
            self._events.read(), new_events, ["owner_login"], "at", self._within
        )
        events = history.withColumns(
            {
                SLICE_COLUMN: time_bucket("at", timedelta(hours=1)),
                "closure": F.when(F.isnull("update_id"), F.col("at")),
            }
        )
        # Closures have a null update_id, so they sort before logons with the same timestamp.
        window = SlicedWindow(order=["at", "update_id"])
        alerts = (
            window.with_previous(events, ["owner_login"], "closure", "closed_at")
            .filter(F.isnotnull("update_id"))
            .filter(F.col("closed_at") >= F.col("at") - interval_literal(self._within))
        )
        self.alerts.upsert(batch_id, alerts.withColumnRenamed("at", "logon_at"))

    def result(self) -> DataFrame:
        return self.alerts.read()
