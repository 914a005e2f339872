"""SparkSession builder with defaults tuned for these jobs. Any other session works too."""

from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming queries would otherwise leak a checkpoint per micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative and streaming jobs build many similar plans, so reuse generated code and skip
    # call-site tracing.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, config: dict | None = None
) -> SparkSession:
    """Get or create a session. On a cluster, leave `master` and resources to `spark-submit`."""
    builder = SparkSession.builder.appName("waybill").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
