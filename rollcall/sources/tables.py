"""Resolve and load a job's input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.schemas import INPUT_TABLES, SHEETS, TOKENS_TABLE, InputError, Sheet
from rollcall.session import configure
from rollcall.sources.csv_folders import contains_csv, read_sheet
from rollcall.sources.versions import VersionedTable


class Tables:
    """A registry of named input tables, each given as a DataFrame or a path that is loaded lazily.

    A path points to Parquet data or a versioned table. For the five ``sheets`` and the tokens
    table, it may also point to a CSV file or a directory of CSV files.
    """

    def __init__(
        self,
        spark: SparkSession,
        sheets: Sequence[Sheet] = SHEETS,
        **sources: str | DataFrame,
    ):
        self.spark = configure(spark)
        self.sheets = sheets
        self._sources = sources

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        base_dir: str,
        sheets: Sequence[Sheet] = SHEETS,
        **overrides: str | DataFrame,
    ) -> "Tables":
        """Register each input table as ``<base_dir>/<table name>.parquet``, unless overridden."""
        default_paths = {name: f"{base_dir}/{name}.parquet" for name in INPUT_TABLES}
        return cls(spark, sheets, **default_paths | overrides)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._sources:
            raise InputError(f"no location was given for the input table {name}")
        if not isinstance(self._sources[name], DataFrame):
            self._sources[name] = self._open(name, str(self._sources[name]))
        return self._sources[name]

    def _open(self, name: str, path: str) -> DataFrame:
        if not contains_csv(self.spark, path):
            table = VersionedTable(self.spark, path)
            return table.read() if table.versions() else self.spark.read.parquet(path)
        if name == TOKENS_TABLE:
            return self.spark.read.csv(path, header=True, escape='"')
        for sheet in self.sheets:
            if sheet.table == name:
                return read_sheet(self.spark, path, sheet)
        raise InputError(f"{name} must be Parquet, but {path} holds CSV")
