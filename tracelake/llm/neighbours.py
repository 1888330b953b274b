"""Nearest neighbours by inner product, over stable random projections.

Vectors are extended by one component that gives them all the same length, so
the largest inner product is the smallest distance.  A few Gaussian
projections keep distances up to a chi-square factor.  Each block of rows
indexes its projections in a kd-tree; a query visits the leaves in order of
their projected distance and verifies the original vectors there.  It stops as
soon as the chi-square test says that a nearer vector would, with probability
``CONFIDENCE``, have shown up by now.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

NEIGHBOURS = 20
PROJECTIONS = 8
CONFIDENCE = 0.98
LEAF_ROWS = 64
BLOCK_ROWS = 32_768
QUERY_ROWS = 8_192
SEED = 11


def chi_square_quantile(probability: float, freedom: int) -> float:
    """The value that a chi-square variable stays below with this probability (even ``freedom``)."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        terms = sum((middle / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (middle, high) if 1 - math.exp(-middle / 2) * terms < probability else (low, middle)
    return high


def kd_leaves(points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> list[np.ndarray]:
    """Leaves of a kd-tree: split at the median of the widest dimension."""
    if len(rows) <= leaf_rows:
        return [rows]
    part = points[rows]
    widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
    order = rows[np.argpartition(part[:, widest], len(rows) // 2)]
    half = len(rows) // 2
    return kd_leaves(points, order[:half], leaf_rows) + kd_leaves(points, order[half:], leaf_rows)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Summed row by row in one fixed order, so equal vectors get equal scores."""
    return (vectors * query).sum(axis=1)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float = CONFIDENCE
) -> pd.DataFrame:
    """The ``k`` best rows of one block for each query: query_id, vec_id, score."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, copy_of = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    copies = np.split(ids[np.argsort(copy_of, kind="stable")], np.cumsum(np.bincount(copy_of))[:-1])
    distinct = vectors[first]
    norms = (distinct**2).sum(axis=1)
    longest = norms.max()
    project = np.random.default_rng(SEED).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
    points = np.column_stack([distinct, np.sqrt(np.maximum(longest - norms, 0))]) @ project
    leaves = kd_leaves(points, np.arange(len(points)), LEAF_ROWS)
    lows = np.array([points[leaf].min(axis=0) for leaf in leaves])
    highs = np.array([points[leaf].max(axis=0) for leaf in leaves])
    limit = chi_square_quantile(confidence, PROJECTIONS)
    found = []
    for query_id, query in zip(query_ids.tolist(), queries):
        # Scaled to the common length, which leaves the order of inner products as it is.
        scale = math.sqrt(longest / (query**2).sum())
        at = query * scale @ project[:-1]
        apart = (np.maximum(np.maximum(lows - at, at - highs), 0) ** 2).sum(axis=1)
        visit = np.argsort(apart)
        best, scores = np.empty(0, np.int64), np.empty(0)
        step, seen = 4, 0
        while seen < len(visit):
            rows = np.concatenate([leaves[i] for i in visit[seen : seen + step]])
            best = np.concatenate([best, rows])
            scores = np.concatenate([scores, inner_products(distinct[rows], query)])
            if len(best) > k + 1:  # one more, as the query itself may be among them
                top = np.argpartition(-scores, k)
                kept = scores >= scores[top[k]]
                best, scores = best[kept], scores[kept]
                # Squared distance of the last one kept; none nearer is likely beyond the next leaf.
                distance = max(2 * longest - 2 * scale * scores.min(), 0)
                seen += step
                if seen < len(visit) and apart[visit[seen]] >= limit * distance:
                    break
            else:
                seen += step
            step = min(2 * step, 64)
        near = [(-s, i) for b, s in zip(best.tolist(), scores.tolist()) for i in copies[b][: k + 1].tolist() if i != query_id]
        found += [(query_id, i, -s) for s, i in sorted(near)[:k]]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both have (vec_id, embedding).  Returns query_id, rank, vec_id and score,
    nearest first and equal scores by vec_id; a query is not its own
    neighbour.  Null ids and vectors, zero vectors, vectors with a null or
    non-finite component and vectors shorter or longer than most take no part.
    """
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
            F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
        )

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id bigint, vec_id bigint, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    vectors, queries = (rows.where(F.size("embedding") == sizes["size"]) for rows in (vectors, queries))
    blocks = -(-sizes["count"] // BLOCK_ROWS)
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))

    def deal(rows: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        dealt = rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows = rows.drop_duplicates("vec_id")
        return search_block(
            rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), asked["vec_id"].to_numpy(), np.stack(asked["embedding"]), k
        )

    by_block = deal(vectors, "block", blocks, "asked", query_blocks).groupBy("block", "asked")
    by_query = deal(queries, "asked", query_blocks, "block", blocks).groupBy("block", "asked")
    found = by_block.cogroup(by_query).applyInPandas(search, result).distinct()
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
