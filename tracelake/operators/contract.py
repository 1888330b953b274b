"""The producer's span contract: defaults, validation, schema drift, retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from tracelake.functions.json_body import json_type
from tracelake.functions.times import is_bad_time
from tracelake.schemas import SPAN_SCHEMA

# Defaults the producer fills for absent fields.
SPAN_DEFAULTS = {
    "agent_version": "1.0.0",
    "status": "ok",
    "customer_id": "demo-customer-001",
    "sdk_version": "0.1.0",
}
SPAN_KINDS = ["conversation", "llm_call", "tool_call", "agent_run"]
SPAN_STATUSES = ["ok", "error", "timeout"]

# Retention: archive from 30 days of age, expire from 365.
ARCHIVE_AFTER_DAYS = 30
EXPIRE_AFTER_DAYS = 365


def _content_id(row: Column, field: str) -> Column:
    """A UUID-shaped id derived only from the row's content and the field name."""
    h = F.sha2(F.concat(F.lit(field + ":"), row), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def apply_span_defaults(spans: DataFrame) -> DataFrame:
    """Fill producer defaults into NULL fields; derive missing ids from content.

    Inside a non-NULL usage record NULL counts become 0 and a NULL cost 0.0;
    a NULL usage record stays NULL.  Empty strings are values, not gaps.
    A NULL ``event_id`` or ``span_id`` gets an id hashed from the whole
    row, so equal rows get equal ids and a re-run gives the same ids (a
    random UUID would change on every task retry).
    """
    content = F.to_json(F.struct(*[F.col(c) for c in spans.columns]))
    out = spans.withColumn("_content", content)
    for c, value in SPAN_DEFAULTS.items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(value)))
    usage = F.col("llm_usage")
    out = out.withColumn(
        "llm_usage",
        F.when(
            usage.isNotNull(),
            usage.withField("input_tokens", F.coalesce(usage["input_tokens"], F.lit(0)))
            .withField("output_tokens", F.coalesce(usage["output_tokens"], F.lit(0)))
            .withField("total_tokens", F.coalesce(usage["total_tokens"], F.lit(0)))
            .withField("cost_usd", F.coalesce(usage["cost_usd"], F.lit(0.0))),
        ),
    )
    for c in ("event_id", "span_id"):
        out = out.withColumn(c, F.coalesce(F.col(c), _content_id(F.col("_content"), c)))
    return out.select(*spans.columns)


def contract_violations(spans: DataFrame) -> Column:
    """The codes of every rule a span breaks, in a fixed order; empty if none."""
    checks = [
        ("missing_trace_id", F.col("trace_id").isNull()),
        ("missing_agent_name", F.col("agent_name").isNull()),
        ("missing_span_kind", F.col("span_kind").isNull()),
        ("missing_span_name", F.col("span_name").isNull()),
        ("missing_start_time", F.col("start_time").isNull()),
        ("bad_span_kind", F.col("span_kind").isNotNull() & ~F.col("span_kind").isin(*SPAN_KINDS)),
        ("bad_status", F.col("status").isNotNull() & ~F.col("status").isin(*SPAN_STATUSES)),
        ("bad_start_time", is_bad_time("start_time")),
        ("bad_end_time", is_bad_time("end_time")),
        ("bad_ingested_at", is_bad_time("ingested_at")),
        ("missing_usage_model", F.col("llm_usage").isNotNull() & F.col("llm_usage.model").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def validate_span_contract(spans: DataFrame) -> DataFrame:
    return spans.select("event_id", "trace_id", contract_violations(spans).alias("violations"))


def _declared_json_types(data_type) -> list[str]:
    if isinstance(data_type, StringType):
        return ["string"]
    if isinstance(data_type, IntegerType):
        return ["integer"]
    if isinstance(data_type, DoubleType):
        return ["integer", "number"]
    if isinstance(data_type, StructType):
        return ["object"]
    raise TypeError(data_type)


def declared_paths(schema: StructType = SPAN_SCHEMA) -> list[tuple[str, list[str]]]:
    """(path, JSON types that fit) for every declared field and struct member."""
    out = []
    for f in schema.fields:
        out.append((f.name, _declared_json_types(f.dataType)))
        if isinstance(f.dataType, StructType):
            for g in f.dataType.fields:
                out.append((f"{f.name}.{g.name}", _declared_json_types(g.dataType)))
    return out


def schema_drift_report(objects: DataFrame, value_col: str = "value") -> DataFrame:
    """Fields that JSON objects add, omit or retype against the span schema.

    Paths are top-level keys and, for object values, ``parent.child``.
    Observed paths are aggregated across all bodies first; only the result
    meets the fixed list of declared paths (a few dozen rows), so the join
    is a broadcast of a constant-size table.
    """
    spark = objects.sparkSession
    def entries(v: Column) -> Column:
        return F.try_variant_get(v, "$", "map<string,variant>")

    # Each top-level entry expands to itself and, for an object, its
    # children as parent.child paths: one pass, no union of two branches.
    top = objects.select(F.explode(entries(F.col(value_col))).alias("key", "value"))
    children = F.coalesce(
        F.map_entries(entries(F.col("value"))),
        F.array().cast("array<struct<key:string,value:variant>>"),
    )
    expanded = F.concat(
        F.array(F.struct(F.col("key").alias("path"), F.col("value").alias("value"))),
        F.transform(
            children,
            lambda e: F.struct(
                F.concat_ws(".", F.col("key"), e["key"]).alias("path"), e["value"].alias("value")
            ),
        ),
    )
    flat = top.select(F.explode(expanded).alias("p")).select("p.path", "p.value")
    observed = (
        flat.withColumn("t", json_type(F.col("value")))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("bodies"),
            F.array_sort(F.collect_set(F.when(F.col("t") != "null", F.col("t")))).alias(
                "observed_types"
            ),
        )
    )
    declared = spark.createDataFrame(declared_paths(), "path string, fits array<string>")
    joined = observed.join(F.broadcast(declared), "path", "full_outer")
    change = (
        F.when(F.col("fits").isNull(), F.lit("added"))
        .when(F.col("bodies").isNull(), F.lit("missing"))
        .when(F.size(F.array_except("observed_types", "fits")) > 0, F.lit("retyped"))
    )
    return joined.select(
        "path",
        change.alias("change"),
        F.coalesce("observed_types", F.array().cast("array<string>")).alias("observed_types"),
        F.coalesce("bodies", F.lit(0)).cast("long").alias("bodies"),
    ).where(F.col("change").isNotNull())


def retention_tiers(bronze: DataFrame, as_of: date) -> tuple[DataFrame, DataFrame]:
    """(rows and partitions per age tier, the rows to keep).

    Age is ``as_of`` minus the arrival date in days: hot below 30 days
    (future dates included), archive below 365, expired from 365.
    """
    age = F.datediff(F.lit(as_of), F.make_date("year", "month", "day"))
    tier = (
        F.when(age < ARCHIVE_AFTER_DAYS, F.lit("hot"))
        .when(age < EXPIRE_AFTER_DAYS, F.lit("archive"))
        .otherwise(F.lit("expired"))
    )
    tiered = bronze.withColumn("_tier", tier)
    report = tiered.groupBy(F.col("_tier").alias("tier")).agg(
        F.count_distinct("year", "month", "day", "hour").alias("partitions"),
        F.count(F.lit(1)).alias("row_count"),
    )
    keep = tiered.where(F.col("_tier") != "expired").drop("_tier")
    return report, keep

