"""Audit of stored conversations against a rebuild from Bronze."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT_MEASURES = [
    "llm_call_count", "total_tokens", "input_tokens", "output_tokens", "model", "llm_error_count", "llm_steps",
]
COST_TOLERANCE = 1e-9


def silver_consistency(stored: DataFrame, rebuilt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts per conversation date, trace_ids of the differing rows).

    A stored row differs when a call measure is not that of the rebuilt
    conversation; NULL equals only NULL, and costs may lie 1e-9 apart.  Rows
    without a rebuilt conversation are counted as unmatched.
    """
    measures = [*EXACT_MEASURES, "total_cost_usd"]
    fresh = rebuilt.select("trace_id", F.struct(*measures).alias("_fresh"))
    cost, fresh_cost = F.col("total_cost_usd"), F.col("_fresh.total_cost_usd")
    same_cost = F.coalesce(F.abs(cost - fresh_cost) <= COST_TOLERANCE, cost.isNull() & fresh_cost.isNull())
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_fresh.{c}")), EXACT_MEASURES, same_cost)
    compared = stored.select("trace_id", "conversation_date", *measures).join(fresh, "trace_id", "left").select(
        "trace_id",
        "conversation_date",
        F.col("_fresh").isNull().alias("unmatched"),
        (F.col("_fresh").isNotNull() & ~same).alias("differs"),
    )
    counts = compared.groupBy("conversation_date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if("unmatched").alias("unmatched_rows"),
        F.count_if("differs").alias("differing_rows"),
    )
    return counts, compared.where("differs").select("trace_id")
