"""Landing zone for delivered records, with one table per file kind and a quarantine table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import FILE_SCHEMA, SHEETS, Sheet
from rollcall.sources.deliveries import (
    FILE_COLUMNS,
    QUARANTINE_SCHEMA,
    reparse_quarantined_files,
)
from rollcall.sources.storage import Location
from rollcall.sources.versions import Version, VersionedTable

_LANDED = "landed"
_REPLAYED = "replayed"
_QUARANTINE = "quarantine"


class LandingZone:
    """A folder of landed and quarantined records.

    Each step commits its landed records and the remaining quarantine atomically as one version, so
    after any failure each record is either landed exactly once or still quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._versions = VersionedTable(spark, folder)

    def take_in(self, parsed: DataFrame) -> None:
        """Ingest the output of ``parse_deliveries`` as a full refresh."""
        self._commit(parsed, _LANDED)

    def replay(self, sheets: Sequence[Sheet]) -> None:
        """Revalidate files quarantined for missing columns, using sheets with extra aliases."""
        quarantined = self.quarantine()
        has_missing_columns = F.col("reason") == "missing_columns"
        reparsed = reparse_quarantined_files(
            quarantined.filter(has_missing_columns), sheets
        )
        self._commit(
            reparsed.unionByName(quarantined.filter(~has_missing_columns), True),
            _REPLAYED,
        )

    def records(self, sheet: Sheet) -> DataFrame:
        """Return a sheet's raw records, with the file metadata and ``replayed`` columns first."""
        base_version = self._versions.current(_LANDED)
        versions = [
            version for version in self._versions.versions() if version >= base_version
        ]
        sheet_schema = ", ".join(f"{column} string" for column in sheet.columns)
        return self._read(
            versions, sheet.kind, f"{FILE_SCHEMA}, replayed boolean, {sheet_schema}"
        )

    def quarantine(self) -> DataFrame:
        """Return the files and records still quarantined, with their path, reason and raw text."""
        return self._read([self._versions.current()], _QUARANTINE, QUARANTINE_SCHEMA)

    def _commit(self, parsed: DataFrame, label: str) -> None:
        def build_column_expr(column: str) -> str:
            matching_sheets = (sheet for sheet in SHEETS if column in sheet.columns)
            cases = (
                f"WHEN '{s.kind}' THEN values[{s.columns.index(column)}]"
                for s in matching_sheets
            )
            return f"CASE file_kind {' '.join(cases)} END AS {column}"

        df = parsed.filter("record_number > 0 OR reason IS NOT NULL").selectExpr(
            f"if(reason IS NULL, file_kind, '{_QUARANTINE}') AS part",
            f"{label == _REPLAYED} AS replayed",
            *FILE_COLUMNS,
            *("record_number", "reason", "missing_headers", "record"),
            *map(
                build_column_expr,
                dict.fromkeys(column for sheet in SHEETS for column in sheet.columns),
            ),
        )
        self._versions.commit(df.write.partitionBy("part").parquet, label)

    def _read(
        self, versions: Sequence[Version], partition: str, schema: str
    ) -> DataFrame:
        paths = [f"{version.path}/part={partition}" for version in versions]
        existing_paths = [
            path for path in paths if Location(self._spark, path).exists()
        ]
        df = self._spark.read.schema(schema).parquet(*existing_paths)
        return df if existing_paths else df.limit(0)
