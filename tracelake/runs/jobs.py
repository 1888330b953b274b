"""Hourly jobs, backfill planning and the run audit over the given tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracelake.plans import audit, hourly_jobs
from tracelake.runs.sql_fragments import (
    DAILY_FROM_HOURLY,
    SILVER_CTE,
    SNAPSHOT_CTE,
    hourly_from,
    silver_cte,
)
from tracelake.session import prepare
from tracelake.sources.bronze import read_bronze
from tracelake.sources.scratch import new_work_dir
from tracelake.sources.table_store import HOURLY, read_managed
from tracelake.sources.tables import read_table, table_path

SAMPLE_HOUR = datetime(2026, 5, 31, 23)
SAMPLE_RANGE = (datetime(2026, 5, 30), datetime(2026, 6, 2))


def silver_to_gold_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold for start hour 31 May 2026 23:00 UTC from the Silver snapshot,
    into new hourly and daily tables; returns the hourly table."""
    prepare(spark)
    work = new_work_dir(spark, "gold")
    silver_table = read_table(spark, tables_dir, "silver_snapshot")
    hourly_jobs.silver_to_gold_hour(
        spark, silver_table, f"{work}/gold_agent_hourly", f"{work}/gold_daily_summary", SAMPLE_HOUR
    )
    return read_managed(spark, f"{work}/gold_agent_hourly", HOURLY)


SILVER_TO_GOLD_HOUR_SQL = f"""WITH {SNAPSHOT_CTE}, in_hour AS (
  SELECT * FROM snap WHERE conversation_start >= TIMESTAMP '2026-05-31 23:00:00'
                       AND conversation_start < TIMESTAMP '2026-06-01 00:00:00'
), {hourly_from('in_hour')}
SELECT *, NULL AS processed_at, CAST(hour_bucket AS DATE) AS bucket_date FROM hourly"""


def hours_to_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start hours a backfill of arrival hours 30 May - 2 June 2026 must refresh."""
    bronze = read_bronze(prepare(spark), table_path(tables_dir, "bronze_spans"))
    return hourly_jobs.hours_to_refresh(bronze, *SAMPLE_RANGE, context_hours=1)


HOURS_TO_REFRESH_SQL = f"""WITH window_rows AS (
  SELECT * FROM bronze_spans
  WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2026-05-29 23:00:00'
    AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-06-02 01:00:00'
    AND trace_id IN (SELECT trace_id FROM bronze_spans
                     WHERE make_timestamp(year, month, day, hour, 0, 0) >= TIMESTAMP '2026-05-30 00:00:00'
                       AND make_timestamp(year, month, day, hour, 0, 0) < TIMESTAMP '2026-06-02 00:00:00')
), {silver_cte('window_rows')}
SELECT date_trunc('hour', conversation_start) AS start_hour, count(*) AS conversations,
       date_trunc('hour', conversation_start) < TIMESTAMP '2026-05-30 00:00:00' AS before_range
FROM silver GROUP BY date_trunc('hour', conversation_start)"""


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at every stage of a full Bronze-to-Gold run."""
    return audit.stage_counts(read_table(prepare(spark), tables_dir, "bronze_spans"))


STAGE_COUNTS_SQL = f"""WITH {SILVER_CTE}, {hourly_from('silver')}, {DAILY_FROM_HOURLY}
SELECT (SELECT count(*) FROM bronze_spans) AS rows_loaded,
       (SELECT count(*) FROM bronze_spans) - (SELECT count(*) FROM clean) AS rows_malformed,
       (SELECT count(*) FROM dedup) AS rows_unique,
       (SELECT count(*) FROM llm WHERE false) + (SELECT count(*) FROM dedup WHERE
          NOT regexp_full_match(start_time, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
          OR try_cast(start_time AS TIMESTAMPTZ) IS NULL) AS rows_bad_start,
       (SELECT count(*) FROM roots) AS roots,
       (SELECT count(*) FROM silver) AS conversations,
       (SELECT count(DISTINCT trace_id) FROM llm WHERE start IS NOT NULL
          AND trace_id NOT IN (SELECT trace_id FROM silver)) AS traces_without_root,
       (SELECT count(*) FROM hourly) AS hourly_rows,
       (SELECT count(*) FROM daily) AS daily_rows"""
