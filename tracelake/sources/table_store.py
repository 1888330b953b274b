"""Keyed Parquet tables with upserts: Silver and the Gold tables.

Plain Parquet has no row-level MERGE, so a change rewrites only the partitions
it touches, all in one write with dynamic partition overwrite:

1. the source is checkpointed to shared storage, which fixes its run time and
   cuts its lineage;
2. the touched partitions are those of the source rows and of the target rows
   they replace.  Where the keys fix the partition these are the same; other
   tables, such as Silver, whose conversations can move, are searched for old
   copies by key;
3. the target is read with the touched dates as literal filters, so that other
   days are never opened;
4. the touched partitions are rebuilt and written back.  A partition that is
   left without rows gets a placeholder, a row without the table's
   ``always_set`` column, since an overwrite without rows would leave the old
   files.  ``read_managed`` skips placeholders, and the next rewrite of the
   partition drops them.

One writer per table is assumed: the rewrite is not atomic across partitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType
from pyspark.errors import AnalysisException

from tracelake.operators.merge import null_safe_match, unmatched_rows
from tracelake.schemas import (
    DAILY_KEYS,
    DAILY_PARTITIONS,
    DAILY_SCHEMA,
    HOURLY_KEYS,
    HOURLY_PARTITIONS,
    HOURLY_SCHEMA,
    SILVER_KEYS,
    SILVER_PARTITIONS,
    SILVER_SCHEMA,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    keys: list[str]
    partitions: list[str]
    # String partition columns that are never NULL in the table.  Parquet
    # folders cannot tell empty text from NULL, so NULL read back means ''.
    non_null_text_partitions: list[str] = field(default_factory=list)
    # Whether rows with equal keys always share a partition.
    keys_fix_partition: bool = True
    # A column outside the partitions that every real row has; placeholders lack it.
    always_set: str = "processed_at"

    @property
    def date_partition(self) -> str | None:
        """The partition column that holds a calendar date, if any."""
        return next((c for c in self.partitions if self.schema[c].dataType == DateType()), None)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def schema_of(**types: str) -> StructType:
    """A schema from column names and type names."""
    schema = StructType()
    for name, type_name in types.items():
        schema.add(name, type_name)
    return schema


SILVER = TableSpec("silver_conversations", SILVER_SCHEMA, SILVER_KEYS, SILVER_PARTITIONS, ["agent_name"], keys_fix_partition=False)
HOURLY = TableSpec("gold_agent_hourly", HOURLY_SCHEMA, HOURLY_KEYS, HOURLY_PARTITIONS, ["agent_name"])
DAILY = TableSpec("gold_daily_summary", DAILY_SCHEMA, DAILY_KEYS, DAILY_PARTITIONS, ["agent_name"])

GOLD_SUMMARIES = TableSpec(
    "gold_hourly_summaries",
    schema_of(
        agent_name="string", customer_id="string", hour_bucket="timestamp", conversations="long", users="binary",
        latencies="binary", bucket_date="date",
    ),
    HOURLY_KEYS, ["bucket_date"], always_set="conversations",
)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``.

    Looks for the ``_SUCCESS`` marker every completed write leaves at the
    table root, which avoids listing all partition folders.  A table written
    without the marker is taken as absent, and creating it then appends no
    rows, so the check errs safely.
    """
    try:
        spark.read.format("text").load(f"{path.rstrip('/')}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def read_managed(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Current rows of a keyed table, columns in declared order."""
    df = spark.read.schema(spec.schema).parquet(path).where(F.col(spec.always_set).isNotNull())
    for c in spec.non_null_text_partitions:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    return df.select(*spec.columns)


def clustered(df: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows grouped by output partition, so each partition gets few files.

    ``rebalance`` clusters by the partition columns and, with adaptive
    execution, splits a skewed partition (one busy agent-day) across tasks
    instead of giving it to one.
    """
    return df.hint("rebalance", *partitions) if partitions else df


def _write(df: DataFrame, path: str, spec: TableSpec, mode: str) -> None:
    (
        clustered(df.select(*spec.columns), spec.partitions)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*spec.partitions)
        .parquet(path)
    )


def ensure_table(spark: SparkSession, path: str, spec: TableSpec) -> None:
    """Create an empty partitioned table at ``path`` if none exists."""
    if not table_exists(spark, path):
        _write(spark.createDataFrame([], spec.schema), path, spec, "append")


def write_table(df: DataFrame, path: str, spec: TableSpec) -> None:
    """Replace the whole table with ``df`` (for first loads and rebuilds)."""
    clustered(df.select(*spec.columns), spec.partitions).write.mode("overwrite").option("compression", "gzip").partitionBy(
        *spec.partitions
    ).parquet(path)


def on_dates(column: str, dates: list[date | None]) -> Column:
    """Rows of the given dates, as literals that prune date partitions."""
    found = F.col(column).isin([d for d in dates if d is not None])
    return found | F.col(column).isNull() if None in dates else found


def distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """The dates in a column; their number is bounded by the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def _rewrite(path: str, spec: TableSpec, touched: DataFrame, kept: DataFrame, source: DataFrame) -> None:
    """Write ``kept`` and ``source`` rows back as all there is in the ``touched`` partitions."""
    rebuilt = kept.unionByName(source.select(*spec.columns)).checkpoint(eager=True)
    filled = rebuilt.select(*spec.partitions).distinct()
    vacated = touched.join(filled, null_safe_match(touched, filled, spec.partitions), "left_anti")
    _write(rebuilt.unionByName(vacated, allowMissingColumns=True), path, spec, "overwrite")


def upsert(spark: SparkSession, path: str, source: DataFrame, spec: TableSpec) -> int:
    """Merge ``source`` into the table on its keys; returns source rows.

    Matched rows are replaced whole (even with NULLs), unmatched source rows
    are inserted, and no target row is deleted.  A missing table is created
    from the source.
    """
    src = source.select(*spec.columns).checkpoint(eager=True)
    n = src.count()
    if n == 0:
        return 0
    try:
        target = read_managed(spark, path, spec)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        _write(src, path, spec, "append")
        return n
    touched = src.select(*spec.partitions)
    if not spec.keys_fix_partition:
        keys = src.select(*spec.keys)
        old = target.join(keys, null_safe_match(target, keys, spec.keys), "left_semi")
        touched = touched.unionByName(old.select(*spec.partitions))
    touched = touched.distinct().checkpoint(eager=True)
    in_touched = partitions_of(target, touched, spec)
    _rewrite(path, spec, touched, unmatched_rows(in_touched, src, spec.keys), src)
    return n


def replace_rows(spark: SparkSession, path: str, outdated: Column, source: DataFrame, spec: TableSpec) -> int:
    """Put ``source`` in the place of the table's ``outdated`` rows; returns source rows.

    Unlike an upsert this removes rows that ``source`` does not have.  All
    source rows must meet the ``outdated`` condition themselves.
    """
    src = source.select(*spec.columns).checkpoint(eager=True)
    target = read_managed(spark, path, spec)
    old = target.where(outdated).select(*spec.partitions)
    touched = old.unionByName(src.select(*spec.partitions)).distinct().checkpoint(eager=True)
    kept = partitions_of(target, touched, spec).where(~F.coalesce(outdated, F.lit(False)))
    _rewrite(path, spec, touched, kept, src)
    return src.count()


def replace_keys(
    spark: SparkSession, path: str, keys: DataFrame, partitions: DataFrame, source: DataFrame, spec: TableSpec
) -> None:
    """Put ``source`` in the place of all rows with the given ``keys``.

    For callers that know in which ``partitions`` those rows lie: no other
    partition is read or written, whatever the size of the table.  Keys that
    ``source`` lacks are removed.
    """
    touched = partitions.select(*spec.partitions).unionByName(source.select(*spec.partitions)).distinct()
    touched = touched.checkpoint(eager=True)
    kept = unmatched_rows(partitions_of(read_managed(spark, path, spec), touched, spec), keys, spec.keys)
    _rewrite(path, spec, touched, kept, source)


def partitions_of(target: DataFrame, touched: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``target`` in the ``touched`` partitions; other dates are not read."""
    if spec.date_partition:
        target = target.where(on_dates(spec.date_partition, distinct_dates(touched, spec.date_partition)))
    return target.join(touched, null_safe_match(target, touched, spec.partitions), "left_semi")
