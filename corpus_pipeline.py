"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``
and works on every document that the step before kept; all but the last return
the columns of ``docs``.  ``run`` applies them to the documents table, writing
each step's result to the shared folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.decontamination import without_contamination
from tracelake.llm.packing import TOKENIZER_FILE, pack_documents
from tracelake.llm.quality import ACCEPT_SCORE, learn_from_labels, statistics
from tracelake.llm.secret_scan import redacted
from tracelake.llm.simhash import near_duplicates
from tracelake.llm.tables import read_corpus
from tracelake.sources.scratch import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    described = docs.select("doc_id", statistics(F.col("text")).alias("stats")).checkpoint()
    model = learn_from_labels(described, read_corpus(spark, tables_dir, "labels"))
    return docs.where(model.score(statistics(F.col("text"))) >= ACCEPT_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group.

    Of rows that repeat a doc_id one stays.  Documents without a doc_id stay.
    """
    groups = near_duplicates(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return without_contamination(docs, read_corpus(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; ``n_chars`` follows the new text."""
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces."""
    docs = read_corpus(spark, tables_dir, "documents")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
