"""Recommended Spark session configuration. The jobs also run without it."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build generates several hundred classes, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONF`` applied. Set master and sizing via ``spark-submit``."""
    return SparkSession.builder.appName("cardmart").config(map=SPARK_CONF)
