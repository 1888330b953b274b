"""Dropping lines that many documents share.

Which lines are common is kept in sorted runs of line hashes with the number of
documents that have them.  Each new batch of documents is merge-joined with the
runs: lines already known to be common are left out, the others become a run of
their own.  When a level holds ``RUNS_PER_LEVEL`` runs, they are merged into one
run of the next level, so every count is rewritten only a few times however
many batches come.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.sizing import broadcast_if_small
from tracelake.llm.tables import read_corpus
from tracelake.sources.scratch import new_work_dir

MIN_DOCUMENTS = 10
MIN_CHARS = 1
BATCHES = 4
RUNS_PER_LEVEL = 2
SPACE = "\t\n\x0b\x0c\r "
HASH_SEED = 42  # the seed of Spark's xxhash64


def line_hashes(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """Hashes of a text's distinct line keys.

    A key is a line without white space at its ends and with A-Z in lower case.
    Keys shorter than ``min_chars`` are left out.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lines = F.split(F.translate(text, capitals, capitals.lower()), "\n")
    keys = F.filter(F.transform(lines, lambda line: F.btrim(line, F.lit(SPACE))), lambda key: F.length(key) >= min_chars)
    return F.array_distinct(F.transform(keys, lambda key: F.xxhash64(key)))


@dataclass
class LineRuns:
    """Runs of ``(line, documents)`` sorted by line hash, in levels, under ``folder``."""

    spark: SparkSession
    folder: str
    min_documents: int = MIN_DOCUMENTS
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("line bigint, documents bigint").parquet(*paths)

    @property
    def runs(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def common(self) -> DataFrame:
        """Hashes of the lines that at least ``min_documents`` documents have."""
        if not self.runs:
            return self.spark.createDataFrame([], "line bigint")
        totals = self.read(self.runs).groupBy("line").agg(F.sum("documents").alias("documents"))
        return totals.where(F.col("documents") >= self.min_documents).select("line")

    def add(self, documents: DataFrame, min_chars: int = MIN_CHARS) -> None:
        """Count the lines of a new batch of documents; every row is a document."""
        batch = documents.select(F.explode(line_hashes(F.col("text"), min_chars)).alias("line"))
        counts = batch.groupBy("line").agg(F.count(F.lit(1)).alias("documents"))
        if self.runs:
            known = self.read(self.runs).where(F.col("documents") >= self.min_documents).select("line")
            counts = counts.join(known.hint("merge"), "line", "left_anti")
        self.keep(counts, 0)

    def keep(self, counts: DataFrame, level: int) -> None:
        """Write a sorted run; a full level moves up as one run."""
        path = f"{self.folder}/{self.written}"
        self.written += 1
        counts.sortWithinPartitions("line").write.parquet(path)
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == RUNS_PER_LEVEL:
            full, self.levels[level] = self.levels[level], []
            self.keep(self.read(full).groupBy("line").agg(F.sum("documents").alias("documents")), level + 1)


def without_lines(text: Column, common: Column, min_chars: int = MIN_CHARS) -> Column:
    """``struct<text, n_lines, n_dropped>`` without the lines whose key's hash is in ``common``."""

    def cut(value: str | None, hashes) -> tuple[str, int, int]:
        lines = (value or "").split("\n")
        if hashes is None:
            return value or "", len(lines), 0
        known = {h % 2**64 for h in hashes.tolist()}

        def stays(line: str) -> bool:
            key = line.strip(SPACE)
            # Bytes lower-case only A-Z.
            return len(key) < min_chars or xxhash.xxh64_intdigest(key.encode().lower(), HASH_SEED) not in known

        kept = [line for line in lines if stays(line)]
        return "\n".join(kept), len(lines), len(lines) - len(kept)

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def shortened(texts: pd.Series, hashes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut(t, h) for t, h in zip(texts, hashes)], columns=["text", "n_lines", "n_dropped"])

    return shortened(text, common)


def drop_common_lines(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, batches: int = BATCHES
) -> DataFrame:
    """Documents without the lines that at least ``min_documents`` of them have.

    Returns doc_id, text, n_lines (before) and n_dropped for every row of
    ``documents``.  Lines are compared without outer white space and with A-Z in
    lower case; lines of fewer than ``min_chars`` characters always stay.  A
    null text is empty and has one empty line.  Every row counts as a document,
    also one that repeats another or has no doc_id.
    """
    documents = documents.select("doc_id", "text")
    spark = documents.sparkSession
    runs = LineRuns(spark, new_work_dir(spark, "line-runs"), min_documents)
    for batch in range(batches):
        runs.add(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch), min_chars)
    # Rows that share a doc_id may share their common lines too: a line is common in every document.
    lines = documents.select("doc_id", F.explode(line_hashes(F.col("text"), min_chars)).alias("line"))
    common = broadcast_if_small(runs.common())  # keeps a line of very many documents out of one task
    found = lines.join(common, "line", "left_semi").groupBy("doc_id").agg(F.collect_set("line").alias("common"))
    found = found.withColumnRenamed("doc_id", "_doc_id")
    joined = documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left")
    return joined.select("doc_id", without_lines(F.col("text"), F.col("common"), min_chars).alias("_cut")).select(
        "doc_id", "_cut.*"
    )


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them ten or more documents share, and a digest of the rest."""
    kept = drop_common_lines(read_corpus(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
