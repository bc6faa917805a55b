"""SparkSession factory with the recommended configuration. The jobs also run unchanged on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from barsmith.settings import SMALL_FILES_CONF

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The indicators alone generate more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile larger methods, so above this limit separate operators outperform whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    **SMALL_FILES_CONF,
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "barsmith", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``options`` override the recommended settings; the master comes from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONF | dict(options or {}))
        .getOrCreate()
    )
