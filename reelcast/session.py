"""SparkSession setup and default configuration for reelcast jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only affect performance and memory usage. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, so the widest projections run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Allow a small cached batch to be written as a few files instead of one per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Apply top-N limits within each partition before the shuffle, even when N exceeds 1,000.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
    # Iterative training keeps creating new checkpoints; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Boosting runs thousands of short Python stages, each of which would otherwise wait on TCP ACKs.
    "spark.python.unix.domain.socket.enabled": "true",
    # Let glibc reuse the memory of NumPy's temporary arrays instead of mapping new pages for each.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 * 2**20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 * 2**20),
    # Recording a call site for every column expression slows down query plan construction for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the spark-submit setting applies."""
    builder = SparkSession.builder.appName("reelcast").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
