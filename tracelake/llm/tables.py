"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper limit of one Arrow batch, so that a run of very long texts does not
# reach a Python worker as one huge batch.
ARROW_BATCH_BYTES = 16 * 1024 * 1024


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, with bounded Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds
