"""Directory-wide monitors for current account state and daily activity."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.times import interval_literal
from rollcall.operators.history import get_latest_updates
from rollcall.operators.prepare import prepare_updates
from rollcall.operators.relational import flag_matches, with_match
from rollcall.plans.review import Review
from rollcall.schemas import ACCOUNT_STATE_COLUMNS, FEED_SCHEMA
from rollcall.streaming.monitor import Monitor
from rollcall.streaming.tables import prune_history


class AccountStateMonitor(Monitor):
    """Maintain the current state of every account.

    Spark's state store holds the latest update per login, including tombstones, so a late update
    can neither overwrite a newer one nor restore a deleted login. State is one entry per login,
    and partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    def __init__(self, review: Review, folder: str):
        super().__init__(review, folder)
        self.accounts = self._upsert_table("accounts", FEED_SCHEMA, keys=["login"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return prepare_updates(get_latest_updates(stream))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.accounts.upsert(batch_id, batch_df, removed=F.col("is_deleted"))

    def result(self) -> DataFrame:
        return self.accounts.read().select("login", "update_id", *ACCOUNT_STATE_COLUMNS)


class DailyActivityMonitor(Monitor):
    """Count deduplicated updates per day, routing late-arriving updates to a separate table."""

    # Maps each event count to the timestamp column that equals ``modified`` for that event.
    EVENTS = {
        "logons": "last_logon",
        "password_changes": "password_last_set",
        "bad_passwords": "last_bad_password",
    }
    COUNTS = ("updates", "logins", *EVENTS, "deletions", "late_updates")

    def __init__(
        self,
        review: Review,
        folder: str,
        allowed_lateness: timedelta = timedelta(hours=48),
    ):
        super().__init__(review, folder)
        self._late_after = allowed_lateness
        flags_ddl = ", ".join(
            f"{flag} boolean" for flag in ("is_late", *self.EVENTS, "deletions")
        )
        counts_ddl = ", ".join(f"{column} bigint" for column in self.COUNTS)
        self._counted = self._append_table(
            "counted",
            f"update_id bigint, modified timestamp_ntz, day date, login string, {flags_ddl}",
        )
        self._increments = self._append_table("increments", f"day date, {counts_ddl}")
        self.late_updates = self._append_table("late_updates", FEED_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        modified = F.col("modified")
        return stream.withColumns(
            {
                "day": modified.cast("date"),
                "is_late": F.col("collected_at")
                > modified + interval_literal(self._late_after),
                "deletions": F.col("is_deleted"),
                **{
                    event: modified.eqNullSafe(F.col(time_col))
                    for event, time_col in self.EVENTS.items()
                },
            }
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        history = self._counted.read(before=batch_id)
        facts = batch_df.select(history.columns)
        new_facts = self._counted.append_new(batch_id, facts, ["update_id"], "modified")
        late_updates = with_match(
            batch_df.filter("is_late").distinct(),
            new_facts.filter("is_late"),
            "update_id",
        )

        join_keys = ["day", "login"]
        prior_facts = prune_history(
            history, new_facts, join_keys, "modified", timedelta(days=1)
        )
        is_on_time = ~F.col("is_late")
        new_login = F.when(is_on_time & ~F.col("was_seen"), F.col("login"))
        event_cols = [*self.EVENTS, "deletions"]
        increments = (
            flag_matches(new_facts, *join_keys, was_seen=prior_facts.filter(is_on_time))
            .groupBy("day")
            .agg(
                F.count_if(is_on_time).alias("updates"),
                F.count_distinct(new_login).alias("logins"),
                *(
                    F.count_if(is_on_time & F.col(event)).alias(event)
                    for event in event_cols
                ),
                F.count_if("is_late").alias("late_updates"),
            )
        )
        self._append_together(
            batch_id, {self.late_updates: late_updates, self._increments: increments}
        )

    def result(self) -> DataFrame:
        totals = (F.sum(column).alias(column) for column in self.COUNTS)
        return self._increments.read().groupBy("day").agg(*totals)
