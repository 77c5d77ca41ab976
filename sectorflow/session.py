"""SparkSession defaults tuned for these jobs. The jobs also run on a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task aggregates far more trade flows than fit in the first-level hash map.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Sketches span a few thousand groups; above this threshold, aggregation becomes sort-based.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # These plans have many short stages, so plan description and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit's setting applies."""
    builder = SparkSession.builder.appName("sectorflow")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()


def get_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a step that AQE cannot size, with at least one per core.

    Uses the session's shuffle partition setting, but ignores Spark's default of 200 in local mode.
    """
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        return sc.defaultParallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), sc.defaultParallelism)
