"""Spark session setup with recommended settings. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split a skewed join partition even when the next operator then needs its own shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("aerostrata").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
