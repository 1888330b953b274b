"""Starting file streams and waiting for them to catch up."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

DEFAULT_TRIGGER = "60 seconds"


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``source_dir`` as a stream, oldest first.

    ``file_glob`` names one table in a folder shared with others: a single
    file, a folder of part files or a partitioned folder.
    ``max_files_per_trigger`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        return reader.option("basePath", source_dir).parquet(f"{source_dir}/{file_glob}")
    return reader.parquet(source_dir)


def table_glob(name: str) -> str:
    """A pattern for the table ``<name>.parquet``.

    File streams take a plain path for a folder; a pattern may also match a
    single file.
    """
    return f"{name}.parque[t]"


def trigger_options(trigger: str | None) -> dict[str, str | bool]:
    """A processing-time interval, or for None: take all that is there, then end."""
    return {"processingTime": trigger} if trigger else {"availableNow": True}


def await_rows(queries: list[StreamingQuery], expected_rows: int) -> None:
    """Block until every query has consumed ``expected_rows`` input rows.

    Unlike ``processAllAvailable`` this does not wait for an empty trigger,
    so a stream on a long processing-time trigger stops as soon as it has
    caught up.  Spark only reports the latest batches, so the rows of each
    batch are remembered.  Raises if a query fails or ends too early.
    """
    rows: list[dict[int, int]] = [{} for _ in queries]
    while True:
        done = True
        for query, seen in zip(queries, rows):
            active = query.isActive
            seen.update({p["batchId"]: int(p["numInputRows"]) for p in query.recentProgress})
            if query.exception() is not None:
                raise RuntimeError(f"stream {query.name or query.id} failed") from query.exception()
            caught_up = sum(seen.values()) >= expected_rows
            if not active and not caught_up:
                raise RuntimeError(f"stream {query.name or query.id} ended after {sum(seen.values())} rows")
            done = done and caught_up and not query.status["isTriggerActive"]
        if done:
            return
        time.sleep(0.5)


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.stop()
