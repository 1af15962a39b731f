"""SparkSession helpers and recommended configuration. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, which codegen would exceed on very wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the loan portfolio, so keep it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("creditloom").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Override SQL configuration for the actions inside the block, restoring the original values on exit."""
    original_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
