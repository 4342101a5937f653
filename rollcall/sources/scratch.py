"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the
optimiser accurate size statistics. Each application uses its own directory, deleted on exit.
"""

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession

from rollcall.sources.storage import PARQUET_CODEC, Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollcall-"))
    return sc.getCheckpointDir()


@cache
def _get_application_dir(spark: SparkSession, parent: str) -> str:
    app_dir = Location(spark, parent) / f"rollcall-{uuid4().hex}"
    app_dir.make_temporary_folder()
    return app_dir.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in shared storage, cleaned up when the application exits."""
    return f"{_get_application_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to temporary Parquet files and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize the DataFrame and return it with a row of aggregate metrics.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session unable
    to send fitted MLlib models to executors.
    """
    df = materialize(rows)
    return df, df.agg(*(metric.alias(name) for name, metric in metrics.items())).first()
