"""Build a Spark session tuned for the jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Capturing the Python call site of a column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One job generates a few hundred classes; the default cache size of 100 would recompile many.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A Python task holds several off-heap copies of an Arrow batch, 64 MB each by default.
    "spark.sql.execution.arrow.maxBytesPerBatch": "14m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("fridayrank")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(overrides or {})}).getOrCreate()
