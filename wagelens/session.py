"""Spark session setup and parallelism helpers."""

import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Sized for local mode, where every core may hold a large workbook. spark-submit sets its own memory limits.
    "spark.driver.memory": "4g",
    # Adaptive query execution tunes partition sizes and splits skewed join partitions across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # pandas writes nanosecond timestamps, which Spark would otherwise fail to read.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Recording the Python call site of every expression more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Resource settings and the default master come from ``spark-submit``."""
    builder = SparkSession.builder.appName("wagelens").config(
        map=SESSION_OPTIONS | dict(options or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small stages do not leave executors idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target partition count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so that they need not be installed on the executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
