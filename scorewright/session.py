"""SparkSession setup for the CLI. Job results do not depend on these settings."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Spark otherwise captures a stack trace for every column expression, which slows planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Full runs and streams compile many similar queries. These two settings let them reuse codegen.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder that leaves master, memory and shared folder settings to the cluster config."""
    return SparkSession.builder.appName("scorewright").config(map=SPARK_CONF)


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that copies the configuration of ``spark`` but not its temporary views."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session
