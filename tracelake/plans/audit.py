"""Run audit: row counts at every stage of a full Bronze-to-Gold run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.functions.times import parse_iso, utc_date, utc_hour
from tracelake.operators import gold, silver

STAGES = [
    "rows_loaded", "rows_malformed", "rows_unique", "rows_bad_start", "roots",
    "conversations", "traces_without_root", "hourly_rows", "daily_rows",
]


def spans_for_silver(bronze: DataFrame) -> DataFrame:
    """Deduplicated spans without payloads, checkpointed for several readers."""
    return silver.clean_spans(bronze).drop("input_payload", "output_payload").checkpoint(eager=True)


def stage_counts(bronze: DataFrame, clean: DataFrame | None = None, include_gold: bool = True) -> DataFrame:
    """One row of stage counts for the whole of ``bronze`` as one batch.

    ``clean`` is the result of :func:`spans_for_silver`, where the caller has it
    already.  With ``include_gold=False`` the hourly and daily row counts are
    left out (reported as 0), for jobs that stop at Silver.

    There is one aggregate over Bronze, one over the clean spans and two over
    traces; Gold rows are counted by their keys.  Law: rows_loaded equals
    rows_malformed plus the rows kept by the malformed-row filter.
    """
    clean = spans_for_silver(bronze) if clean is None else clean
    conversations = silver.conversations_from_clean(clean)
    malformed = F.greatest(*[F.col(c).isNull() for c in silver.REQUIRED_FOR_SILVER])

    def gold_rows(bucket: Column) -> Column:
        return F.count_distinct(F.struct(*gold.GROUP_KEYS, bucket)) if include_gold else F.lit(0)

    parts = [
        bronze.agg(F.count(F.lit(1)).alias("rows_loaded"), F.count_if(malformed).alias("rows_malformed")),
        clean.agg(
            F.count(F.lit(1)).alias("rows_unique"),
            F.count_if(parse_iso("start_time").isNull()).alias("rows_bad_start"),
            F.count_if(F.col("span_kind") == silver.ROOT_KIND).alias("roots"),
        ),
        conversations.agg(
            F.count(F.lit(1)).alias("conversations"),
            gold_rows(utc_hour("conversation_start")).alias("hourly_rows"),
            gold_rows(utc_date("conversation_start")).alias("daily_rows"),
        ),
        silver.orphan_llm_traces(clean).agg(F.count(F.lit(1)).alias("traces_without_root")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.agg(*[F.max(s).cast("long").alias(s) for s in STAGES])
