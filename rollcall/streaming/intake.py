"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import union_all, with_match, without_match
from rollcall.plans.review import Review
from rollcall.schemas import DELIVERY_SCHEMA, FILE_SCHEMA, SHEETS
from rollcall.sources.csv_folders import parse_folder, stream_new_files
from rollcall.sources.deliveries import (
    FILE_COLUMNS,
    QUARANTINE_SCHEMA,
    get_accepted_records,
    file_verdicts,
    parse_deliveries,
    get_quarantined_records,
)
from rollcall.sources.scratch import materialize
from rollcall.streaming.monitor import Monitor


class FileIntake(Monitor):
    """Ingest each valid record exactly once into its file kind's table and quarantine the rest.

    Files are deduplicated by ``file_id``, so the same content under a new ID is ingested again.
    """

    input_schema = DELIVERY_SCHEMA
    arrival_time = "delivered_at"

    def __init__(self, review: Review, folder: str):
        super().__init__(review, folder)
        self._layouts = review.tables.sheets
        self.files = self._append_table(
            "files",
            f"""{FILE_SCHEMA}, encoding string, status string, missing_headers string,
            accepted_records bigint, rejected_records bigint""",
        )
        self.quarantine = self._append_table("quarantine", QUARANTINE_SCHEMA)
        self.sheets = {
            sheet.table: self._append_table(
                sheet.table,
                ", ".join(
                    [FILE_SCHEMA, *(f"{column} string" for column in sheet.columns)]
                ),
            )
            for sheet in SHEETS
        }

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = self._parse_unseen(
            batch_df, seen=self.files.read(before=batch_id)
        ).persist()
        is_retry = batch_id < self.files.batches()
        try:
            file_summary = self.files.append(batch_id, file_verdicts(parsed))
            # A retry processes only the files from the first attempt, even if more have arrived.
            new_records = (
                with_match(parsed, file_summary, "file_id") if is_retry else parsed
            )
            dfs_by_table = {self.quarantine: get_quarantined_records(new_records)}
            for sheet in SHEETS:
                dfs_by_table[self.sheets[sheet.table]] = get_accepted_records(
                    new_records, sheet, *FILE_COLUMNS
                )
            self._append_together(batch_id, dfs_by_table)
        finally:
            parsed.unpersist()

    def _parse_unseen(self, batch_df: DataFrame, seen: DataFrame) -> DataFrame:
        new_files = without_match(batch_df, seen, "file_id")
        repartitioned = new_files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_id"
        )
        return parse_deliveries(
            repartitioned.dropDuplicates(["file_id"]), self._layouts
        )

    def result(self) -> DataFrame:
        """Return file and record counts per file kind and day, computed from the output tables."""
        ingested_dfs = (
            table.read().select(*FILE_COLUMNS) for table in self.sheets.values()
        )
        return (
            union_all([self.files.read(), *ingested_dfs])
            .groupBy("file_kind", F.col("delivered_at").cast("date").alias("day"))
            .agg(
                F.count("status").alias("files"),
                F.count_if(F.col("status") != "ok").alias("refused_files"),
                F.count_if(F.col("encoding") == "cp1252").alias("cp1252_files"),
                F.count_if(F.isnull("status")).alias("landed_records"),
                F.sum("rejected_records").alias("rejected_records"),
            )
        )


class FolderIntake(FileIntake):
    """``FileIntake`` for CSV files of any size, including empty ones, in one folder per file kind.

    The stream contains only file paths. Each micro-batch reads the files with the batch reader.
    """

    def __init__(
        self, review: Review, folder: str, source_dir: str, **parse_options: int
    ):
        """Extra keyword arguments in ``parse_options`` are forwarded to ``parse_folder``."""
        super().__init__(review, folder)
        self._location = source_dir
        self._reading = parse_options

    def read_arrivals(self, max_files_per_batch: int = 10_000) -> DataFrame:
        """Return the stream of newly arrived files to pass to ``start``."""
        return stream_new_files(self.spark, self._location, max_files_per_batch)

    def _parse_unseen(self, batch_df: DataFrame, seen: DataFrame) -> DataFrame:
        uris = [row.uri for row in batch_df.collect()]
        parsed = parse_folder(
            self.spark, self._location, self._layouts, only=uris, **self._reading
        )
        # The stream never repeats a file, but zero-byte files are rediscovered in every batch.
        seen_empty_files = seen.filter("status = 'empty'")
        return without_match(
            parsed, materialize(seen_empty_files.select("file_id")), "file_id"
        )
