"""SparkSession setup for the CLI. Library functions use the session provided by the caller."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These options only affect performance and stability, not results.
RECOMMENDED_OPTIONS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join over sort-merge join when one side's partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Iterative and streaming jobs rerun the same plans, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid the overhead of capturing a call site for each column and a full plan after each stage.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Streaming state grows with the vocabulary, so keep it on disk in RocksDB rather than on the heap.
STREAMING_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(options: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended options, overridden by `options`."""
    builder = SparkSession.builder.appName("mailtremor")
    return builder.config(map=RECOMMENDED_OPTIONS | (options or {})).getOrCreate()


@contextmanager
def temporary_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Apply `options` for the duration of the context, skipping any already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
