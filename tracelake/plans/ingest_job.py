"""Batch ingest: raw request bodies to Bronze, with rejects kept apart."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tracelake.operators.ingest import classify_requests, spread_for_parsing
from tracelake.schemas import BRONZE_COLUMNS
from tracelake.sources.bronze import with_arrival_columns, write_bronze

REJECT_PARTITIONS = ["error_type", "year", "month", "day"]


@dataclass
class IngestCounts:
    rows_read: int
    rows_landed: int
    rows_rejected: int

    @property
    def balanced(self) -> bool:
        return self.rows_read == self.rows_landed + self.rows_rejected


def split_for_bronze(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(Bronze rows, reject rows) of a batch or micro-batch of raw requests.

    Bronze rows carry the 20 span fields and the UTC arrival partition;
    rejects keep the original body, its arrival time and the error type.
    """
    classified = with_arrival_columns(classify_requests(raw), "arrival_ts")
    landed = classified.where(F.col("error_type").isNull()).select(*BRONZE_COLUMNS)
    rejects = classified.where(F.col("error_type").isNotNull()).select(
        "body", "is_base64", "arrival_ts", *REJECT_PARTITIONS
    )
    return landed, rejects


def write_rejects(rejects: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append rejects under ``error_type=/year=/month=/day=`` folders."""
    rejects.write.mode("append").option("compression", compression).partitionBy(
        *REJECT_PARTITIONS
    ).parquet(path)


def ingest_to_bronze(raw: DataFrame, bronze_path: str, rejects_path: str) -> IngestCounts:
    """Validate every body, append accepted spans to Bronze and the rest to rejects.

    The classified rows feed two writes, so they are persisted once, with the
    body of rejects only; the source files stay the lineage to recompute from
    if an executor is lost.  Returns the rows of the input, counted on their
    own, and the rows that each write took; raises if these do not add up.
    """
    rejected = F.col("error_type").isNotNull()
    classified = (
        with_arrival_columns(classify_requests(spread_for_parsing(raw)), "arrival_ts")
        .withColumn("body", F.when(rejected, F.col("body")))
        .select(*BRONZE_COLUMNS, "body", "is_base64", "arrival_ts", "error_type")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    landed_rows, rejected_rows = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    try:
        write_bronze(classified.where(~rejected).select(*BRONZE_COLUMNS), bronze_path, observation=landed_rows)
        rejects = classified.where(rejected).select("body", "is_base64", "arrival_ts", *REJECT_PARTITIONS)
        write_rejects(rejects.observe(rejected_rows, rows), rejects_path)
    finally:
        classified.unpersist()
    counts = IngestCounts(raw.count(), landed_rows.get["rows"], rejected_rows.get["rows"])
    if not counts.balanced:
        raise RuntimeError(f"ingest lost rows: {counts}")
    return counts
