"""SparkSession helpers for configuration, shared scratch paths and concurrent jobs."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from lakeferry import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

# Correctness and skew handling depend on these, so operators set them on the session they are given.
REQUIRED_CONFIGS = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark's default, set explicitly because the legacy parser would roll 30 February over into March.
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    # Each level of array nesting takes several analyzer passes; the default of 100 allows only about ten levels.
    "spark.sql.analyzer.maxIterations": "1000",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_CONCURRENT_JOBS = 8
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def session_builder(app_name: str = "lakeferry") -> SparkSession.Builder:
    """Return a session builder configured for lakeferry jobs. The caller sets the master and resources."""
    configs = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site costs several JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return SparkSession.builder.appName(app_name).config(map=configs | REQUIRED_CONFIGS)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_CONFIGS` to a running session, along with tuned defaults for unset configs."""
    defaults = {
        # Unlike the legacy encoding, this one has statistics, so timestamp filters can skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Parsing JSON into typed columns costs far more per byte than a scan, so pack more small files per task.
        "spark.sql.files.openCostInBytes": "512k",
        # Otherwise Spark launches one listing task for every path that a glob matches.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            core_count(spark)
        ),
        # A batch of 10,000 long strings would more than double a Python worker's memory usage.
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    }
    unset_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset_defaults | REQUIRED_CONFIGS).items():
        spark.conf.set(key, value)
    return spark


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use RocksDB instead of the on-heap state store for new streaming queries, unless a provider is already set."""
    config_key = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(config_key, spark.conf.get(config_key, None) or _ROCKSDB_STATE_STORE)


def core_count(spark: SparkSession) -> int:
    """Return the default parallelism, raised to at least the shuffle partition count under dynamic allocation."""
    parallelism = spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() != "true":
        return parallelism
    return max(parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path that every executor can reach, below the folder named in `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return storage.qualify_path(spark, f"{checkpoint_dir}/{storage.unique_name(label)}")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs (e.g. one per table) concurrently and return the results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
