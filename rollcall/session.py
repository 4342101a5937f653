"""Default Spark configuration and helpers for partitioning and parallelism."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use low skew thresholds, because each joined row usually explodes into about ten memberships.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}


def configure(
    spark: SparkSession, defaults: Mapping[str, str] = SETTINGS
) -> SparkSession:
    """Apply the default settings without overriding any already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def once_per_application(build: Callable[..., R]) -> Callable[..., R]:
    """Memoize a function per SparkContext, since its JVM column expressions are slow to build."""
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores before expensive work.

    A large DataFrame already has enough partitions and is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if is_broadcastable(df) else df


def repartition_for_fanout(df: DataFrame) -> DataFrame:
    """Repartition evenly before a step that multiplies rows, which Spark cannot predict."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return df.repartition(
        cores if is_broadcastable(df) else max(cores, shuffle_partitions)
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run an action on each item concurrently, so that the Spark jobs saturate the cluster.

    Uses one thread per item, so it suits only a few items. All actions finish before the first
    failure, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
