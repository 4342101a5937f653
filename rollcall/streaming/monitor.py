"""Shared logic for starting and resuming monitors and replaying historical data."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.functions.times import time_literal
from rollcall.plans.review import Review
from rollcall.schemas import FEED_SCHEMA
from rollcall.session import (
    SHUFFLE_PARTITIONS,
    run_concurrently,
    is_broadcastable,
    settings,
)
from rollcall.sources.scratch import new_scratch_path
from rollcall.sources.storage import Location
from rollcall.streaming.tables import AppendTable, UpsertTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late it arrives.

    ``current_timestamp`` is constant within a batch, so a row is new if all its occurrences share
    one timestamp. Unlike ``dropDuplicates``, an aggregation collapses heavily duplicated rows
    before the shuffle.
    """
    batch_time = F.current_timestamp()
    grouped = stream.withColumn("seen_at", batch_time).groupBy(stream.columns)
    flagged = grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
    return flagged.filter("is_new").drop("is_new")


class Monitor(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables in one folder.

    The policy and any reference tables come from the latest review. A new instance on the same
    folder resumes from the checkpoint. Results are unaffected by duplicates, arrival order, batch
    boundaries and restarts.

    The number of state store partitions is fixed at the shuffle partition count of the first run.
    """

    input_schema = FEED_SCHEMA
    arrival_time = "collected_at"
    # The state store must process each batch fully and once, but joins may skip or recompute input.
    caches_batches = False

    def __init__(self, review: Review, folder: str):
        self.spark = review.tables.spark
        self.policy = review.policy
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the query on any stream, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._save_batch)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def read_inbox(
        self, source_dir: str, max_bytes_per_batch: int = 64 << 30
    ) -> DataFrame:
        """Stream the Parquet files arriving in a directory, in micro-batches of bounded size."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
        return reader.schema(self.input_schema).parquet(
            source_dir, recursiveFileLookup=True
        )

    def replay(self, history: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Replay historical data in chunks by arrival time, restarting the query between chunks."""
        staging_dir, source_dir = (
            Location(self.spark, new_scratch_path(self.spark)) for _ in range(2)
        )
        arrival_time = F.col(self.arrival_time)
        quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
        chunk_ends = (
            history.agg(F.percentile_approx(arrival_time, quantiles, 100)).first()[0]
            or []
        )
        chunk_id = sum(
            ((arrival_time > time_literal(end)).cast("int") for end in chunk_ends[:-1]),
            F.lit(0),
        )
        history.withColumn("wave", chunk_id).write.partitionBy("wave").parquet(
            staging_dir.path
        )
        # Replay state is short-lived, and each state partition adds a commit to every batch.
        shuffle_conf = {
            SHUFFLE_PARTITIONS: str(self.spark.sparkContext.defaultParallelism)
        }
        for name in staging_dir.names():
            if name.startswith("wave="):
                (staging_dir / name).move_to(source_dir / name)
                with settings(
                    self.spark, shuffle_conf if is_broadcastable(history) else {}
                ):
                    query = self.start(
                        self.read_inbox(source_dir.path), availableNow=True
                    )
                query.awaitTermination()
        return self.result()

    def _save_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.caches_batches:
            return self.save(batch_df, batch_id)
        try:
            batch_df.persist().count()
            self.save(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    def _append_together(
        self, batch_id: int, dfs_by_table: Mapping[AppendTable, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            lambda table: table.append(batch_id, dfs_by_table[table]),
            list(dfs_by_table),
        )

    def _append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def _upsert_table(self, name: str, schema: str, keys: Sequence[str]) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/{name}", schema, keys)
