"""One run from raw request bodies to daily Gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tracelake.operators import silver
from tracelake.plans import audit
from tracelake.plans.hourly_jobs import refresh_gold
from tracelake.plans.ingest_job import ingest_to_bronze
from tracelake.sources.bronze import read_bronze
from tracelake.sources.table_store import DAILY, HOURLY, SILVER, distinct_dates, ensure_table, read_managed, upsert


def requests_to_gold(
    spark: SparkSession,
    raw: DataFrame,
    bronze_path: str,
    rejects_path: str,
    silver_path: str,
    hourly_path: str,
    daily_path: str,
    now: Column | None = None,
) -> dict[str, int]:
    """Land all of ``raw``, rebuild the conversations of Bronze and roll them up.

    Missing tables are created.  Returns the row counts of every stage: requests
    read, landed and rejected, those of the audit over all of Bronze, and the
    conversations, hourly and daily rows written.  Requests that come again land
    in Bronze again but leave Silver and Gold as they are.
    """
    for path, spec in ((silver_path, SILVER), (hourly_path, HOURLY), (daily_path, DAILY)):
        ensure_table(spark, path, spec)
    requests = ingest_to_bronze(raw, bronze_path, rejects_path)
    counts = {
        "requests_read": requests.rows_read, "requests_landed": requests.rows_landed,
        "requests_rejected": requests.rows_rejected,
    }
    bronze = read_bronze(spark, bronze_path)
    clean = audit.spans_for_silver(bronze)
    counts |= audit.stage_counts(bronze, clean, include_gold=False).first().asDict()
    counts["silver_written"] = upsert(spark, silver_path, silver.conversations_from_clean(clean, now), SILVER)
    conversations = read_managed(spark, silver_path, SILVER)
    written = refresh_gold(
        spark, conversations, hourly_path, daily_path, distinct_dates(conversations, "conversation_date"), now
    )
    return counts | {"hourly_rows": written.hourly_rows, "daily_rows": written.daily_rows}
