"""The warehouse's layers under their table names, for ``spark.sql``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.sources.bronze import read_bronze
from tracelake.sources.table_store import DAILY, HOURLY, SILVER, read_managed

BRONZE_VIEW = "bronze_events"


def name_layers(bronze: DataFrame, silver: DataFrame, hourly: DataFrame, daily: DataFrame) -> None:
    """Register the four layers as temporary views of their session."""
    for view, rows in ((BRONZE_VIEW, bronze), (SILVER.name, silver), (HOURLY.name, hourly), (DAILY.name, daily)):
        rows.createOrReplaceTempView(view)


def open_warehouse(
    spark: SparkSession, bronze_path: str, silver_path: str, hourly_path: str, daily_path: str
) -> None:
    """Make the stored layers queryable as ``bronze_events``,
    ``silver_conversations``, ``gold_agent_hourly`` and ``gold_daily_summary``."""
    name_layers(
        read_bronze(spark, bronze_path),
        read_managed(spark, silver_path, SILVER),
        read_managed(spark, hourly_path, HOURLY),
        read_managed(spark, daily_path, DAILY),
    )
