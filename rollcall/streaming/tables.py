"""Streaming sink tables that are updated exactly once per micro-batch.

Tables are stored as Parquet on shared storage, so they survive executor loss and can be read by
any job. Each batch writes only its own delta.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.times import interval_literal, time_literal
from rollcall.operators.relational import get_last_per_key, with_match, without_match
from rollcall.session import is_broadcastable
from rollcall.sources.versions import Version, VersionedTable

COMPACTION_INTERVAL = 50

_BATCH = "batch"
_COMPACTED = "packed"


class _BatchTable(ABC):
    """A table with one version per batch, compacted every ``pack_after`` batches for fast reads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        pack_after: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._versions = VersionedTable(spark, folder)
        self._schema = schema
        self._pack_after = pack_after

    def batches(self) -> int:
        """Return the number of committed batches."""
        return max(
            (version.number + 1 for version in self._versions.versions()), default=0
        )

    def _write(self, batch_id: int, df: DataFrame) -> DataFrame:
        _, deltas = self._parts(before=batch_id + 1)
        if deltas and deltas[-1].number == batch_id:
            # A retried batch writes nothing, but must still run so Spark's state store advances.
            df.write.save(format="noop", mode="append")
            return self._load(deltas[-1:])
        if len(deltas) >= self._pack_after:
            self._versions.save(
                self._packed(before=batch_id), _COMPACTED, deltas[-1].number
            )
        return self._versions.save(df.to(self._load([]).schema), _BATCH, batch_id)

    def _parts(self, before: float) -> tuple[list[Version], list[Version]]:
        versions = [
            version for version in self._versions.versions() if version.number < before
        ]
        compacted = [version for version in versions if version.label == _COMPACTED]
        last_compacted_id = compacted[-1].number if compacted else -1
        return compacted, [
            version for version in versions if version.number > last_compacted_id
        ]

    def _load(self, versions: Sequence[Version]) -> DataFrame:
        paths = [version.path for version in versions]
        df = self._spark.read.schema(self._schema).parquet(*paths)
        return df if paths else df.limit(0)

    @abstractmethod
    def _packed(self, before: int) -> DataFrame:
        """Return the compacted rows that replace the uncompacted batches preceding ``before``."""


class AppendTable(_BatchTable):
    """An append-only table."""

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append ``df`` unless this batch is already committed. Return the batch's stored rows."""
        return self._write(batch_id, df)

    def append_new(
        self, batch_id: int, df: DataFrame, keys: Sequence[str], time_col: str
    ) -> DataFrame:
        """Append and return the distinct rows whose keys do not appear in an earlier batch.

        Rows with the same key must have the same ``time_col`` value, so that only the batch's time
        range needs to be scanned.
        """
        existing = prune_history(self.read(before=batch_id), df, keys, time_col)
        return self.append(batch_id, without_match(df.distinct(), existing, *keys))

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all rows, or only those from batches with an ID less than ``before``."""
        compacted, deltas = self._parts(before)
        return self._load(compacted + deltas)

    def _packed(self, before: int) -> DataFrame:
        return self._load(self._parts(before)[1])


class UpsertTable(_BatchTable):
    """A merge-on-read table that returns the most recently written row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        pack_after: int = COMPACTION_INTERVAL,
    ):
        super().__init__(
            spark, folder, f"{schema}, _batch bigint, _removed boolean", pack_after
        )
        self.keys = keys

    def upsert(
        self, batch_id: int, df: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert rows by key, deleting the keys for which ``removed`` is true."""
        is_removed = F.lit(False) if removed is None else removed
        self._write(
            batch_id,
            df.withColumns({"_batch": F.lit(batch_id), "_removed": is_removed}),
        )

    def read(
        self,
        before: float = math.inf,
        among: DataFrame | None = None,
        where: str = "true",
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        ``among`` optionally restricts the result to matching keys. The ``where`` predicate is
        pushed down to the scan, so once it is true for a key, it must stay true in later versions.
        """
        return self._current(before, among, where).drop("_batch", "_removed")

    def _current(
        self, before: float, among: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        compacted, deltas = self._parts(before)
        versions = compacted[-1:] + deltas
        changes = self._load(versions).filter(where)
        if among is not None:
            changes = with_match(changes, among, *among.columns)
        if len(versions) > 1:
            changes = get_last_per_key(changes, self.keys, ["_batch"])
        return changes.filter("NOT _removed")

    def _packed(self, before: int) -> DataFrame:
        return self._current(before)


def build_day_overlap_filter(
    df: DataFrame, time_col: str, margin: timedelta, start_col: str, end_col: str
) -> str:
    """Build a SQL predicate for intervals within ``margin`` of any date in ``df[time_col]``."""
    days = {
        day for (day,) in df.select(F.col(time_col).cast("date")).distinct().collect()
    }
    ordinals = {day.toordinal() for day in days}
    range_starts = sorted(day for day in days if day.toordinal() - 1 not in ordinals)
    range_ends = sorted(day for day in days if day.toordinal() + 1 not in ordinals)
    margin_sql = f"INTERVAL {int(margin.total_seconds())} SECONDS"
    predicates = (
        f"{end_col} >= TIMESTAMP_NTZ '{first_day}' - {margin_sql} "
        f"AND {start_col} <= TIMESTAMP_NTZ '{last_day}' + INTERVAL 1 DAY + {margin_sql}"
        for first_day, last_day in zip(range_starts, range_ends)
    )
    return " OR ".join(predicates) or "false"


def prune_history(
    history: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    margin: timedelta = timedelta(0),
) -> DataFrame:
    """Prune history to the batch's keys and its time range, extended by ``margin`` on each side.

    The time bounds let the Parquet scan skip most of a large history. A history small enough to
    broadcast is returned unfiltered, so the result may be a superset of the matching rows.
    """
    if is_broadcastable(history):
        return history
    min_time, max_time = batch_df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return history.limit(0)
    bounds = time_literal(min_time) - interval_literal(margin), time_literal(
        max_time
    ) + interval_literal(margin)
    return with_match(history.filter(F.col(time_col).between(*bounds)), batch_df, *keys)
