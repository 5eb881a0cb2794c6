"""SparkSession setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # This is also the minimum input split size. Parsing costs far more than I/O, so small splits perform better.
    "spark.sql.files.openCostInBytes": "512k",
    # A job compiles dozens of classes, which the default 100-entry cache quickly evicts when several jobs alternate.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str = "logwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to `spark-submit` unless in `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
