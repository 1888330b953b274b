"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every document gets a 64-bit fingerprint; two documents are linked when their
fingerprints differ in at most ``radius`` bits.  Distinct fingerprints are
compared tile by tile with numpy: exclusive-or, then bit counts.  Within a
block they are sorted by their number of set bits, and a pair of tiles whose
bit counts lie further apart than the radius is skipped, since such
fingerprints cannot be that close.

To keep the work in proportion to the corpus, fingerprints are first dealt out
by each of ``radius + 1`` bands of their bits: two fingerprints within the
radius agree on at least one band, so they meet.  A block that is still too
large is cut into parts, and each pair of parts becomes a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.components import connected_components
from tracelake.llm.tables import read_corpus

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_ROWS = 8192
TILE_ROWS = 1024


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z count as a-z; shingles are ``words`` consecutive words joined by a
    space, repeats included, hashed with XXH64.  A shorter text is one
    shingle.  Without any word (null included) it is 0.
    """
    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(parts)) - 1
    hashes = np.array(
        [xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), ends[last:].tolist())],
        dtype="<u8",
    )
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return fingerprint(text)


def join_trees(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``roots`` after joining the trees of each ``i[k]`` and ``j[k]`` at the smaller root."""
    while True:
        a, b = roots[i], roots[j]
        if np.array_equal(a, b):
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := roots[roots], roots):
            roots = up


def close_in_tiles(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within the radius, as few as suffice.

    Compares ``left`` with ``right``, or with itself.  Returns two arrays of
    fingerprints.  Both inputs are unsigned 64-bit numbers.
    """
    both = left if right is None else np.concatenate([left, right])
    side = np.zeros(len(both), bool) if right is None else np.arange(len(both)) >= len(left)
    order = np.argsort(np.bitwise_count(both), kind="stable")
    groups = [order] * 2 if right is None else [order[~side[order]], order[side[order]]]
    roots = np.arange(len(both))
    for x in range(0, len(groups[0]), TILE_ROWS):
        rows = groups[0][x : x + TILE_ROWS]
        low, high = np.bitwise_count(both[rows[[0, -1]]]).astype(int)
        for y in range(x if right is None else 0, len(groups[1]), TILE_ROWS):
            cols = groups[1][y : y + TILE_ROWS]
            first, last = np.bitwise_count(both[cols[[0, -1]]]).astype(int)
            if first > high + radius:
                break
            if last < low - radius:
                continue
            i, j = np.nonzero(np.bitwise_count(both[rows, None] ^ both[None, cols]) <= radius)
            roots = join_trees(roots, rows[i], cols[j])
    moved = np.nonzero(roots != np.arange(len(both)))[0]
    return both[moved], both[roots[moved]]


def link_fingerprints(fingerprints: DataFrame, radius: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``fingerprint`` within ``radius`` bits."""
    distinct = fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct().checkpoint()
    blocks = max(1, -(-distinct.count() // block_rows))
    width = 64 // (radius + 1)
    bands = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.pmod(
                    F.xxhash64(F.shiftrightunsigned("fingerprint", b * width).bitwiseAND((1 << width) - 1)), F.lit(blocks)
                ).alias("block"),
            )
            for b in range(radius + 1)
        ]
    )
    dealt = distinct.select("fingerprint", F.inline(bands))
    sizes = dealt.groupBy("band", "block").agg(F.ceil(F.count(F.lit(1)) / (2 * block_rows)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least("part", other).alias("first"), F.greatest("part", other).alias("second")),
    )
    dealt = dealt.join(sizes, ["band", "block"]).withColumn("part", own).select("*", F.inline(pairs))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        first = (rows["part"] == rows["first"]).to_numpy()
        a, b = close_in_tiles(values[first], None if first.all() else values[~first], radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return dealt.groupBy("band", "block", "first", "second").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own
    included.  Rows without a doc_id get a fingerprint and a null component.
    Repeated rows stay repeated.
    """
    prints = documents.select("doc_id", simhash(F.col("text"), words).alias("fingerprint")).checkpoint()
    known = prints.where("doc_id IS NOT NULL")
    groups = known.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    linked = connected_components(link_fingerprints(known, radius)).withColumnRenamed("node", "fingerprint")
    labelled = groups.join(linked, "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = labelled.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = near_duplicates(read_corpus(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
