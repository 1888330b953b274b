"""Removing word passages that already stand in an earlier document.

A passage is ``WINDOW`` (13) consecutive words.  Comparing every window of
every document would shuffle one hash per word; difference-cover anchors need
fewer.  Positions whose remainder modulo ``PERIOD`` (7) lies in ``COVER``
(0, 1, 3) form a difference cover: however two copies of a passage are placed
in their documents, some word within the first seven falls on a cover position
in both.  So it is enough to hash the seven words that start at each cover
position.  Wherever such an anchor occurs twice, it is extended to the 13-word
windows around it, and those are compared exactly by a 128-bit hash.

Hashes travel as packed arrays, one per task and part of the hash range, and
are matched with numpy.  A hash that occurs many times in one task is sent
once, so a passage that stands in a third of all documents does not gather in
one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW + 1 - PERIOD
PART_BYTES = 16 * 1024 * 1024

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
PACKED = "part bigint, keys binary, more_keys binary, docs binary, places binary"


def pack(values: np.ndarray) -> bytes:
    """Fixed-width numbers as bytes, all first bytes together, then all second
    ones and so on, which shuffle compression shrinks well."""
    return values.reshape(-1, 1).view(np.uint8).T.tobytes()


def unpack(packed: pd.Series, dtype: str) -> np.ndarray:
    """The numbers of all packed arrays, one after another."""
    width = np.dtype(dtype).itemsize
    parts = [np.frombuffer(b, np.uint8).reshape(width, -1).T.copy().view(dtype).ravel() for b in packed if b]
    return np.concatenate(parts) if parts else np.empty(0, dtype)


def deal(part: np.ndarray, docs: np.ndarray, places: np.ndarray, *keys: np.ndarray) -> pd.DataFrame:
    """One row of packed arrays for each value of ``part``."""
    order = np.argsort(part, kind="stable")
    parts, starts = np.unique(part[order], return_index=True)
    rows = []
    for value, take in zip(parts.tolist(), np.split(order, starts[1:]) if len(parts) else []):
        packed = [pack(k[take]) for k in keys] + [None] * (2 - len(keys))
        rows.append((value, *packed, pack(docs[take]), pack(places[take].astype(np.int32))))
    return pd.DataFrame(rows, columns=["part", "keys", "more_keys", "docs", "places"])


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").split() if text else []


class Words:
    """The hashed words of many documents, one after another."""

    def __init__(self, docs: pd.Series, texts: pd.Series) -> None:
        hashes = [np.fromiter(map(xxhash.xxh64_intdigest, words := split_words(t)), np.uint64, len(words)) for t in texts]
        lengths = np.array([len(h) for h in hashes], dtype=np.int64)
        self.hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
        self.docs = np.repeat(docs.to_numpy(dtype=np.int64), lengths)
        self.places = np.arange(len(self.hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.left = np.repeat(lengths, lengths) - self.places

    def windows(self, width: int, base: np.uint64) -> np.ndarray:
        """A polynomial hash of the ``width`` words from each word on."""
        padded = np.concatenate([self.hashes, np.zeros(width - 1, np.uint64)])
        total = np.zeros(len(self.hashes), np.uint64)
        for k in range(width):
            total = total * base + padded[k : k + len(total)]
        return total ^ (total >> np.uint64(32))


def passage_anchors(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Each distinct anchor with one place, by part of the hash range; every
    place of an anchor that repeats right here, by part of the documents."""
    for rows in batches:
        words = Words(rows["doc_id"], rows["text"])
        at = np.nonzero((words.left >= ANCHOR) & np.isin(words.places % PERIOD, COVER))[0]
        keys, first, inverse, counts = np.unique(
            words.windows(ANCHOR, BASES[0])[at], return_index=True, return_inverse=True, return_counts=True
        )
        once = np.sort(first)
        keys, sent = keys[inverse[once]], at[once]
        yield deal((keys % np.uint64(parts)).astype(np.int64), words.docs[sent], words.places[sent], keys)
        known = at[counts[inverse] > 1]
        yield deal(words.docs[known] % parts, words.docs[known], words.places[known])


def repeated_anchors(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Places of the anchors that several tasks sent, and those known before."""
    sent = rows["keys"].notna()
    keys = unpack(rows["keys"][sent], "u8")
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    docs = np.concatenate([unpack(rows["docs"][sent], "i8")[again], unpack(rows["docs"][~sent], "i8")])
    places = np.concatenate([unpack(rows["places"][sent], "i4")[again], unpack(rows["places"][~sent], "i4")])
    return deal(docs % parts, docs, places)


def one_row_per_document(texts: pd.DataFrame) -> pd.DataFrame:
    return texts.sort_values(["doc_id", "text"]).drop_duplicates("doc_id") if texts["doc_id"].duplicated().any() else texts


def extended_windows(texts: pd.DataFrame, anchors: pd.DataFrame, parts: int) -> pd.DataFrame:
    """The 13-word windows that contain a repeated anchor.

    Of the documents seen here, only the first one with a window sends its
    hash; the same window in later ones is known to be a repeat.
    """
    texts = one_row_per_document(texts)
    docs = unpack(anchors["docs"], "i8")
    texts = texts[texts["doc_id"].isin(docs)]
    words = Words(texts["doc_id"], texts["text"])
    first_word = pd.Series(np.nonzero(words.places == 0)[0], index=words.docs[words.places == 0])
    start = first_word.reindex(docs).to_numpy()
    known = ~np.isnan(start)
    start, places = start[known].astype(np.int64), unpack(anchors["places"], "i4")[known]
    # Anchors of another text with the same doc_id can lie beyond the end of this one.
    anchor_at = (start + places)[places < words.left[start]]
    near = np.zeros(len(words.hashes) + 1, dtype=np.int64)  # +1 where a run of starts begins, -1 after it
    np.add.at(near, np.maximum(anchor_at - (PERIOD - 1), anchor_at - words.places[anchor_at]), 1)
    np.add.at(near, anchor_at + 1, -1)
    at = np.nonzero((np.cumsum(near[:-1]) > 0) & (words.left >= WINDOW))[0]
    low, high = (words.windows(WINDOW, base)[at] for base in BASES)
    docs, places = words.docs[at], words.places[at]
    later = is_later(docs, low, high)
    sent = deal((low[~later] % np.uint64(parts)).astype(np.int64), docs[~later], places[~later], low[~later], high[~later])
    return pd.concat([sent, deal(docs[later] % parts, docs[later], places[later])])


def is_later(docs: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a smaller document has the same pair of hashes."""
    order = np.lexsort((docs, low, high))
    low, high, ordered = low[order], high[order], docs[order]
    new = np.ones(len(order), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    smallest = ordered[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.empty(len(order), bool)
    later[order] = ordered > smallest
    return later


def repeated_windows(rows: pd.DataFrame, parts: int) -> pd.DataFrame:
    """Windows that a smaller document has too."""
    sent = rows["keys"].notna()
    docs = unpack(rows["docs"][sent], "i8")
    later = is_later(docs, unpack(rows["keys"][sent], "u8"), unpack(rows["more_keys"][sent], "u8"))
    docs = np.concatenate([docs[later], unpack(rows["docs"][~sent], "i8")])
    places = np.concatenate([unpack(rows["places"][sent], "i4")[later], unpack(rows["places"][~sent], "i4")])
    return deal(docs % parts, docs, places)


def without_windows(texts: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
    """Each document's words outside the given windows."""
    found = pd.Series(unpack(windows["places"], "i4")).groupby(unpack(windows["docs"], "i8")).indices
    places = unpack(windows["places"], "i4")
    rows = []
    for doc, text in one_row_per_document(texts)[["doc_id", "text"]].itertuples(index=False):
        words = split_words(text)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        if doc in found:
            starts = places[found[doc]]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + WINDOW, -1)
        kept = np.cumsum(change[:-1]) == 0
        text = b" ".join([w for w, keep in zip(words, kept.tolist()) if keep]).decode()
        rows.append((doc, len(words), int(len(words) - kept.sum()), text))
    return pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Drop every word of a 13-word passage that also starts in a smaller doc_id.

    Takes (doc_id, text) and returns doc_id, n_words, n_removed and the kept
    words joined by single spaces as ``text``.  Words are separated by ASCII
    white space and compared unchanged.  A null text has no words.  Rows
    without a doc_id are left out; of rows that repeat a doc_id one counts.
    """
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    texts = documents.select(F.pmod("doc_id", F.lit(parts)).alias("part"), "doc_id", "text").groupBy("part")
    anchors = documents.mapInPandas(lambda rows: passage_anchors(rows, parts), PACKED)
    shared = anchors.groupBy("part").applyInPandas(lambda rows: repeated_anchors(rows, parts), PACKED)
    windows = texts.cogroup(shared.groupBy("part")).applyInPandas(lambda t, a: extended_windows(t, a, parts), PACKED)
    repeats = windows.groupBy("part").applyInPandas(lambda rows: repeated_windows(rows, parts), PACKED)
    return texts.cogroup(repeats.groupBy("part")).applyInPandas(
        without_windows, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated passages: word counts and a digest of what is kept."""
    cleaned = remove_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
