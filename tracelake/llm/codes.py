"""Short codes for vectors, by learned codebooks (product quantisation).

Vectors become whole numbers and are cut into equal parts.  Every part position
has a codebook, and a vector's code names the nearest entry for each of its
parts.  Codebooks are learned by rounds of k-means: tasks assign parts and add
them up, Spark sums the totals, and only the codebooks travel.

The nearest entry is found by Orchard's search.  Every entry has a list of all
entries sorted by their distance from it.  A part walks the list of the best
entry so far, jumps to the list of each better one, looks at no entry twice and
stops at twice its current distance, beyond which nothing can be nearer.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.functions.sizing import broadcast_if_small
from tracelake.llm.tables import read_corpus

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Whole components are held within this bound, so that squared distances fit 64 bits.
LARGEST = 2**26


@dataclass(frozen=True)
class Codebooks:
    """``entries[part]`` is a matrix of whole numbers with one row per entry."""

    entries: list[np.ndarray]

    @property
    def width(self) -> int:
        return sum(book.shape[1] for book in self.entries)

    def sha256(self) -> str:
        """Digest of all components in order, as comma-joined decimal text."""
        return hashlib.sha256(",".join(str(x) for book in self.entries for x in book.ravel()).encode()).hexdigest()


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of ``floor(SCALE * x)``; short ones end in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return np.clip(np.floor(rows * SCALE), -LARGEST, LARGEST).astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=-1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry for each part; ties go to the lower index."""
    between = squared_distances(entries[:, None], entries[None])
    lists = np.argsort(between, axis=1, kind="stable")
    best = np.zeros(len(parts), np.int64)
    distance = squared_distances(parts, entries[0])
    seen = np.zeros((len(parts), len(entries)), bool)
    seen[:, 0] = True
    place = np.zeros(len(parts), np.int64)
    walking = np.arange(len(parts))
    while len(walking):
        at = lists[best[walking], place[walking]]
        # Squares: a distance above twice the current one is a square above four times it.
        near = between[best[walking], at] <= 4 * distance[walking]
        walking, at = walking[near], at[near]
        place[walking] += 1
        new = ~seen[walking, at]
        rows, at = walking[new], at[new]
        seen[rows, at] = True
        tried = squared_distances(parts[rows], entries[at])
        better = (tried < distance[rows]) | ((tried == distance[rows]) & (at < best[rows]))
        rows = rows[better]
        best[rows], distance[rows], place[rows] = at[better], tried[better], 0
        walking = walking[place[walking] < len(entries)]
    return best, distance


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    sound = F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(sound, F.lit(False))


def add_up(vectors: DataFrame, books: Codebooks) -> dict[tuple[int, int], np.ndarray]:
    """``(part, entry) -> [count, sum of each component]`` over the parts assigned to each entry."""

    def totals(batches):
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books.entries]
        for batch in batches:
            split = np.split(whole_numbers(batch["embedding"], books.width), len(books.entries), axis=1)
            for total, part, book in zip(sums, split, books.entries):
                best, _ = nearest_entries(part, book)
                for entry in np.unique(best).tolist():
                    own = part[best == entry]
                    total[entry] += np.concatenate([[len(own)], own.sum(axis=0)])
        rows = [(p, e, row.tolist()) for p, total in enumerate(sums) for e, row in enumerate(total) if row[0]]
        yield pd.DataFrame(rows, columns=["part", "entry", "total"])

    summed = (
        vectors.select("embedding")
        .mapInPandas(totals, "part int, entry int, total array<bigint>")
        .select("part", "entry", F.posexplode("total").alias("place", "value"))
        .groupBy("part", "entry", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("part", "entry")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value")))["value"].alias("total"))
    )
    return {(r["part"], r["entry"]): np.array(r["total"]) for r in summed.collect()}


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks | None:
    """Codebooks for the usable rows of (vec_id, embedding); None without any.

    They start as the parts of the vectors with the smallest ids (there are
    fewer entries if there are fewer vectors).  In every round each entry that
    was used becomes the mean of its parts, rounded down.  If lengths differ or
    do not divide by ``parts``, vectors are read as if they ended in zeros.
    """
    vectors = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if longest is None:
        return None
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toPandas()
    width = max(1, -(-longest // parts)) * parts
    books = Codebooks(np.split(whole_numbers(first["embedding"], width), parts, axis=1))
    for _ in range(rounds):
        means = [book.copy() for book in books.entries]
        for (part, entry), total in add_up(vectors, books).items():
            means[part][entry] = total[1:] // total[0]
        books = Codebooks(means)
    return books


def encode(vector: Column, books: Codebooks) -> Column:
    """``struct<code, error>``: two hexadecimal digits per part, and the summed squared distances."""

    @F.pandas_udf("code string, error bigint")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        split = np.split(whole_numbers(vectors, books.width), len(books.entries), axis=1)
        found = [nearest_entries(part, book) for part, book in zip(split, books.entries)]
        codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(d for _, d in found)})

    return nearest(vector)


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, Codebooks | None]:
    """The usable rows of ``vectors`` with their ``code`` and ``error``, and the codebooks.

    Rows whose vector is null or has a null or non-finite component are left
    out.  Repeated rows and ids are encoded like any other; columns named
    ``code`` or ``error`` are replaced.
    """
    books = learn_codebooks(vectors)
    rows = vectors.where(usable(F.col("embedding")))
    if books is None:
        return rows.withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("bigint")}), None
    coded = rows.withColumn("_coded", encode(F.col("embedding"), books))
    return coded.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a digest of the codebooks."""
    coded, books = compress_vectors(read_corpus(spark, tables_dir, "embeddings"))
    coded = coded.select("vec_id", "label", "code", "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256")
    )
