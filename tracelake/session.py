"""Session settings the warehouse relies on.

All bucketing is by UTC hour and UTC date, and Spark evaluates ``date_trunc``,
``to_date`` and friends in the session time zone, so every job pins the
session to UTC.  Raw request bodies are parsed as RFC 8259 JSON, which allows
a key to repeat (the last value counts); Spark's JSON-to-variant parser needs
a flag for that.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

REQUIRED_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

DEFAULT_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "gzip",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every tracelake job needs to an existing session."""
    for key, value in REQUIRED_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "tracelake",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_SQL_CONF, **REQUIRED_SQL_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())
