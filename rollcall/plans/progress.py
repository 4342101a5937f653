"""Checkpointing of completed job steps, so that an interrupted job can be resumed."""

from collections.abc import Callable, Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.schemas import InputError
from rollcall.session import run_concurrently
from rollcall.sources.scratch import materialize
from rollcall.sources.storage import Location
from rollcall.sources.versions import VersionedTable


class ProgressTracker:
    """Runs the steps of a job and, if given a folder, writes a completion marker for each one.

    A step with a marker is never rerun. ``on_step`` is called with the step name before each step
    starts; if it raises, the job stops as if that step had failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        on_step: Callable[[str], None] | None = None,
    ):
        self._spark = spark
        self._markers = Location(spark, folder) if folder else None
        self._on_step = on_step

    def pin(self, **inputs: object) -> None:
        """Fingerprint input tables and settings, and raise if any changed since a previous run.

        A table's fingerprint depends only on its rows, regardless of order, so the table may be
        copied or moved between runs.
        """

        def check_fingerprint(name: str) -> None:
            digest_dir = self._markers / "_inputs" / name
            digest = _digest(inputs[name])
            if digest_dir.names() not in ([], [digest]):
                raise InputError(
                    f"this job was started with another {name}; use a new folder"
                )
            (digest_dir / digest).touch()

        if self._markers:
            run_concurrently(self._spark, check_fingerprint, list(inputs))

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint a table derived from pinned inputs, or reuse a previous run's checkpoint."""
        if not self._markers:
            return materialize(df)
        table = VersionedTable(self._spark, (self._markers / "tables" / name).path)
        return table.read() if table.versions() else table.save(df, "kept")

    def pending(self, *steps: str) -> list[str]:
        """Return the given steps that have not completed yet."""
        completed = self._markers.names() if self._markers else []
        return [step for step in steps if step not in completed]

    def run(self, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run the pending steps concurrently. The steps must be independent of each other."""

        def run_step(name: str) -> None:
            if self._on_step:
                self._on_step(name)
            steps[name]()
            if self._markers:
                (self._markers / name).touch()

        run_concurrently(self._spark, run_step, self.pending(*steps))


def _digest(value: object) -> str:
    if isinstance(value, DataFrame):
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)")
        value = tuple(value.agg(F.count("*"), F.sum(row_hash)).first())
    return sha256(repr(value).encode()).hexdigest()
