"""SparkSession setup for the CLI. Jobs can also run in any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Adaptive query execution handles any join skew that is not salted; see `wetlane.operators.joins`.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and duplicate rows compress far better than distinct rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reduce fixed overhead, which dominates the runtime in local mode with small tables.
LOCAL_SPARK_CONF = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wetlane").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if master.startswith("local") else {}
        )
    return builder.config(map=extra_conf or {}).getOrCreate()
