"""SparkSession setup for the CLI. Library functions use the session passed by the caller."""

from pyspark.sql import SparkSession


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The master and resources come from ``spark-submit``."""
    defaults = {
        "spark.app.name": "cinetally",
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Unlike the default timestamp encoding, this supports data skipping on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Recording the Python call site of each expression makes plans much slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.config(map=defaults | (overrides or {}))
    return SparkSession.getActiveSession() or builder.getOrCreate()
