"""Test that monitor results are unaffected by arrival order, batching, duplicates and crashes."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.queries.common import EXAMPLE_POLICY, open_review
from rollcall.session import settings
from rollcall.streaming.catalog import MONITORS
from rollcall.streaming.intake import FolderIntake
from rollcall.streaming.monitor import Monitor
from rollcall.streaming.tables import AppendTable, UpsertTable
from tests.support import (
    FORCE_SKEW_JOIN_CONF,
    create_arrow_table,
    bag,
    create_df,
    read_table,
)


@pytest.fixture
def monitor_of(spark, dirty_folder, tmp_path):
    review = open_review(spark, dirty_folder, EXAMPLE_POLICY)
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        yield lambda name: MONITORS[name](review, str(tmp_path))


def process_batch(monitor: Monitor, rows: list[dict]) -> None:
    input_dir = Path(monitor.folder, "inbox")
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(monitor.input_schema, rows),
        input_dir / f"{uuid4().hex}.parquet",
    )
    monitor.start(
        monitor.read_inbox(str(input_dir)), availableNow=True
    ).awaitTermination()


def crash_after_saving(monitor: Monitor) -> Monitor:
    original_save = monitor.save

    def save_and_crash(batch_df, batch_id):
        original_save(batch_df, batch_id)
        raise InterruptedError("lost before the batch was committed")

    monitor.save = save_and_crash
    return monitor


def update(update_id: int, login: str, **columns) -> dict:
    event_time = next(
        value for value in columns.values() if isinstance(value, datetime)
    )
    default_timestamps = {"modified": event_time, "collected_at": event_time}
    return {
        "update_id": update_id,
        "login": login,
        "is_deleted": False,
        **default_timestamps,
        **columns,
    }


def test_late_updates_are_recorded_exactly_once(monitor_of):
    monitor = monitor_of("daily_activity")
    day = datetime(2024, 3, 9)
    boundary_update = update(
        1, "ann", modified=day, collected_at=day + timedelta(hours=48)
    )
    late_update = update(
        2, "ann", modified=day, collected_at=day + timedelta(hours=48, seconds=1)
    )
    process_batch(monitor, [boundary_update, late_update, late_update])
    process_batch(monitor, [late_update])
    assert bag(monitor.late_updates.read().select("update_id")) == {(2,): 1}


def test_late_logon_retracts_dormancy_alert(monitor_of):
    monitor = monitor_of("dormant_logons")
    logons = [update(n, "ann", last_logon=datetime(2024, 2 + n, 1)) for n in range(3)]
    process_batch(monitor, logons[::2])
    assert list(bag(monitor.result().select("idle_days"))) == [(60,)]
    process_batch(monitor, [logons[1]])
    assert monitor.result().isEmpty()


def test_late_attempt_merges_two_bursts(monitor_of):
    monitor = monitor_of("bad_password_bursts")
    times = [datetime(2024, 3, 1) + timedelta(minutes=10 * n) for n in range(11)]
    attempts = [
        update(n, "ann", last_bad_password=time) for n, time in enumerate(times)
    ]
    process_batch(monitor, attempts[:5] + attempts[6:])
    assert bag(monitor.result().select("attempts")) == {(5,): 2}
    process_batch(monitor, [attempts[5]])
    assert list(bag(monitor.result())) == [("ann", times[0], times[-1], 11)]


def test_late_account_closure_alerts_on_already_processed_logons(monitor_of):
    monitor = monitor_of("admin_after_disable")
    closed_at = datetime(2024, 3, 5)
    one_second = timedelta(seconds=1)
    window_end = closed_at + timedelta(weeks=1)
    logon_times = [
        closed_at - one_second,
        closed_at,
        window_end,
        window_end + one_second,
    ]
    process_batch(
        monitor,
        [update(n, "a-ann", last_logon=time) for n, time in enumerate(logon_times)],
    )
    process_batch(monitor, [update(9, "ann", modified=closed_at, enabled=False)])
    assert set(bag(monitor.result().select("update_id", "closed_at"))) == {
        (1, closed_at),
        (2, closed_at),
    }


def test_only_bursts_near_new_attempts_are_reread(monitor_of):
    monitor = monitor_of("bad_password_bursts")
    read_burst_starts = []
    times = [datetime(2024, 3, day, 23, 55) for day in range(1, 30)]
    attempts = [
        update(n, "ann", last_bad_password=time) for n, time in enumerate(times)
    ]
    process_batch(monitor, attempts)
    original_read = monitor.bursts.read

    def spy_read(**options):
        read_burst_starts.extend(
            row.first_attempt for row in original_read(**options).collect()
        )
        return original_read(**options)

    monitor.bursts.read = spy_read
    process_batch(
        monitor, [*attempts, update(99, "ann", last_bad_password=datetime(2024, 3, 30))]
    )
    assert read_burst_starts == times[-1:]
    assert ("ann", times[-1], datetime(2024, 3, 30), 2) in bag(original_read())


def test_files_of_any_size_are_ingested_exactly_once(spark, dirty_folder, tmp_path):
    input_dir = tmp_path / "files/contractors"
    input_dir.mkdir(parents=True)

    def ingest_files(
        files: dict[str, bytes], patch_monitor=lambda monitor: monitor
    ) -> FolderIntake:
        for name, content in files.items():
            (input_dir / name).write_bytes(content)
        review = open_review(spark, dirty_folder, EXAMPLE_POLICY)
        monitor = FolderIntake(
            review, f"{tmp_path}/out", str(input_dir.parent), large_file_bytes=99
        )
        patch_monitor(monitor).start(
            monitor.read_arrivals(), availableNow=True
        ).awaitTermination()
        return monitor

    header = b"TITLE,NAME,EMAIL\n"
    with pytest.raises(StreamingQueryException, match="lost before"):
        ingest_files(
            {"a b.csv": header + b"x\n", "large.csv": header + b"y\n" * 70},
            crash_after_saving,
        )
    ingest_files({"nothing.csv": b""})
    monitor = ingest_files({"nor this.csv": b""})

    file_name = F.substring_index("file_path", "/", -1)
    ingested_df = monitor.sheets[schemas.CONTRACTORS.table].read()
    assert bag(ingested_df.select(file_name)) == {("a b.csv",): 1, ("large.csv",): 70}
    quarantined_df = monitor.quarantine.read().select(
        file_name, "reason", F.isnotnull("delivered_at")
    )
    assert bag(quarantined_df) == {
        ("nothing.csv", "empty", True): 1,
        ("nor this.csv", "empty", True): 1,
    }


def test_compaction_and_replayed_batches_preserve_table_contents(spark, tmp_path):
    schema = "key string, total bigint"
    log_table = AppendTable(spark, f"{tmp_path}/log", schema, pack_after=2)
    totals_table = UpsertTable(
        spark, f"{tmp_path}/totals", schema, ["key"], pack_after=2
    )
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        batch_df = create_df(spark, schema, [("always", 1), (f"only {batch_id}", 1)])
        log_table.append(batch_id, batch_df)
        existing_df = totals_table.read(before=batch_id, among=batch_df.select("key"))
        totals_table.upsert(
            batch_id,
            batch_df.union(existing_df)
            .groupBy("key")
            .agg(F.sum("total").alias("total")),
        )
    totals_table.upsert(
        5, create_df(spark, schema, [("only 0", 0)]), removed=F.lit(True)
    )

    assert log_table.read().count() == 10
    assert dict(bag(totals_table.read()).keys()) == {
        "always": 5,
        **{f"only {n}": 1 for n in range(1, 5)},
    }
    assert ("always", 3) in bag(totals_table.read(before=3))
    assert len({Path(file).parent for file in totals_table.read().inputFiles()}) == 3
