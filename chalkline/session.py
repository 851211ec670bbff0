"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE broadcasts join sides that are small at runtime and splits skewed partitions in other joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A full run compiles several hundred stages, many of which can reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state has one row per student, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession using `SPARK_CONF`, with `conf_overrides` taking precedence.

    All other configuration, including the master unless specified, comes from spark-submit.
    """
    builder = SparkSession.builder.appName("chalkline").config(
        map={**SPARK_CONF, **(conf_overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
