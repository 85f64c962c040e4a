"""SparkSession setup for the CLI and tests. Library users supply their own session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs build many small plans, so cache generated code and reduce per-plan overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_MODE_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If `cores` is set, run in local mode. Otherwise, the master, memory and shuffle partition count
    come from `spark-submit` or the cluster defaults.
    """
    builder = SparkSession.builder.appName("basketlab").config(map=SETTINGS)
    if cores is not None:
        builder = builder.master(f"local[{cores}]").config(map=LOCAL_MODE_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", cores)
    return builder.config(map=settings or {}).getOrCreate()
