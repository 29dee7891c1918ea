"""SparkSession builders for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillcast.tuning import WIDE_ROW_CODEGEN_CONF


def get_or_create_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**WIDE_ROW_CODEGEN_CONF, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def local_session(cores: int, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start a local-mode session with minimal logging and one shuffle partition per core."""
    defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Reduce planning and codegen overhead, which is a large part of a short job's runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    spark = get_or_create_session(f"local[{cores}]", {**defaults, **(conf or {})})
    spark.sparkContext.setLogLevel("ERROR")
    return spark
