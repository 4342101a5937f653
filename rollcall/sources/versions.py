"""Tables stored as immutable numbered versions, so writes never affect concurrent readers."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.storage import PARQUET_CODEC, Location


class Version(NamedTuple):
    """A committed table version and its directory."""

    number: int
    label: str
    path: str


class VersionedTable:
    """A directory of table versions, each visible to readers only after it is committed.

    Every attempt writes to a new directory, then creates an empty marker file in ``_committed``.
    Nothing is overwritten or deleted, so a failure at any point leaves earlier versions intact.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._markers = Location(spark, f"{folder}/_committed")
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if self._markers.count() != len(self._known):
            self._known = [self._version(name) for name in self._markers.names()]
        return sorted(self._known)

    def current(self, label: str | None = None) -> Version:
        """Return the latest version, optionally restricted to a given label."""
        matches = [
            version for version in self.versions() if label in (None, version.label)
        ]
        if not matches:
            raise FileNotFoundError(
                f"{self.folder} holds no complete {label or 'saved'} version"
            )
        return matches[-1]

    def read(self, label: str | None = None) -> DataFrame:
        """Read the ``current`` version."""
        return self.spark.read.parquet(self.current(label).path)

    def save(self, df: DataFrame, label: str, number: int | None = None) -> DataFrame:
        """Write ``df`` as the next version, or as version ``number``, and read it back."""
        version = self.commit(
            partial(df.write.parquet, compression=PARQUET_CODEC), label, number
        )
        return self.spark.read.schema(df.schema).parquet(version.path)

    def commit(
        self, write_fn: Callable[[str], None], label: str, number: int | None = None
    ) -> Version:
        """Call ``write_fn`` with a new directory path and commit it as a version on success."""
        if not label.isidentifier():
            raise ValueError(f"a version's label must be one word, not {label!r}")
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        dir_name = f"{number:010d}-{label}-{uuid4().hex[:8]}"
        write_fn(f"{self.folder}/{dir_name}")
        (self._markers / dir_name).touch()
        self._known.append(self._version(dir_name))
        return self._known[-1]

    def _version(self, dir_name: str) -> Version:
        number, label, _ = dir_name.split("-")
        return Version(int(number), label, f"{self.folder}/{dir_name}")
