"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names and group lists are about a third smaller than with Spark's default codec.
PARQUET_CODEC = "zstd"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers and writers."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def modified(self) -> datetime:
        """Return the last modification time in UTC."""
        mtime_ms = self._files.getFileStatus(self._hadoop_path).getModificationTime()
        return datetime.fromtimestamp(mtime_ms / 1000, timezone.utc)

    def names(self) -> list[str]:
        """List a directory's sorted entry names, or a file's own name; empty if it is missing."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def count(self) -> int:
        """Return the number of entries without fetching each name from the JVM."""
        return len(self._entries())

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers never see a partial write."""
        self._files.createNewFile(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, creating parent directories as needed."""
        self._files.mkdirs(target._hadoop_path.getParent())
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._hadoop_path)
        self._files.deleteOnExit(self._hadoop_path)

    def _entries(self) -> Sequence:
        return self._files.listStatus(self._hadoop_path) if self.exists() else []


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, keeping the file list in the JVM."""
    spark = df.sparkSession
    uris = Column(spark._jvm.org.apache.spark.sql.functions.lit(df._jdf.inputFiles()))
    return spark.range(1, numPartitions=1).select(F.explode(uris).alias("uri"))


def get_safe_overwrite_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return the path of a named output, raising if it contains anything but Spark output files.

    Spark's overwrite mode clears the target directory, so a mistyped path could destroy data.
    """
    output = Location(spark, base_dir) / name
    unexpected = [
        entry for entry in output.names() if not entry.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"will not replace {output.path}, which holds {unexpected[0]}"
        )
    return output.path
