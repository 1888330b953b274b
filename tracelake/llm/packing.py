"""Packing documents into fixed-length token sequences.

Only the histogram of lengths decides the packing, so the plan is made on the
driver from at most ``capacity`` numbers, however many documents there are:

1. Lengths are rounded up to coarse bins, and every pattern of up to four bins
   that fills a sequence is listed.  Non-negative least squares finds how often
   to repeat each pattern so that together they use up the histogram.
2. The repeat counts are rounded down and filled with documents, except for the
   last document of each pattern: the next step finds one that fits exactly.
3. The remaining documents go, longest first, into the tightest gap that fits
   them, or into a new sequence.

The plan says for each length where its first, second, ... document goes.
Spark numbers the documents of each length and looks their places up.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelake.llm.linear import invert_positive, times
from tracelake.llm.tables import read_corpus
from tracelake.operators.sequence import number_within_groups

CAPACITY = 4096
END_OF_DOCUMENT = 1
BINS = 64
PATTERN_DOCUMENTS = 4
TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 500_000


class WordEncoder(dict):
    """Token ids of texts, remembering the ids of words seen before.

    For byte-level tokenizers that fold case, drop white space and split the
    rest by a pattern: each word is encoded by itself, which gives the same ids
    as the whole text and is several times faster.  Maps a word to its ids as
    little-endian 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        steps = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.pattern = regex.compile(pattern)
        # The same for texts of Latin-1 characters, where the standard library is faster.
        latin = [chr(n) for n in range(256)]
        letters, numbers = ("".join(c for c in latin if unicodedata.category(c)[0] == kind) for kind in "LN")
        self.latin_pattern = re.compile(
            pattern.replace(r"\p{L}", letters).replace(r"\p{N}", numbers).replace(r"\s", r"\t-\r\x20\x85\xa0")
        )
        # In the vocabulary a byte stands for itself if it is visible in Latin-1; the others are numbered from 256.
        hidden = [n for n in range(256) if n == 32 or not chr(n).isprintable()]
        self.signs = {n: 256 + k for k, n in enumerate(hidden)}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        try:
            text.encode("latin-1")
            words = self.latin_pattern.findall(text.lower())
        except UnicodeEncodeError:  # a capital sigma becomes a plain one, wherever it stands
            words = self.pattern.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))

    def __missing__(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.signs))
        ids = self[word] = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY) -> Column:
    """``array<struct<piece, start, length, ids_crc32>>``: a document's tokens and
    an end mark, cut every ``capacity`` tokens.  A null text is empty."""

    def cut(value: str | None) -> list[dict]:
        ids = word_encoder(tokenizer_path).encode(value or "") + np.uint32(END_OF_DOCUMENT).tobytes()
        parts = [ids[i : i + 4 * capacity] for i in range(0, len(ids), 4 * capacity)]
        return [
            {"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
            for k, part in enumerate(parts)
        ]

    @F.pandas_udf("array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t) for t in texts], dtype=object)

    return pieces(text)


def patterns_of(total: int, documents: int, largest: int) -> list[tuple[int, ...]]:
    """All ways to write ``total`` as at most ``documents`` parts, largest first."""
    if total == 0:
        return [()]
    if documents == 0:
        return []
    return [
        (first, *rest)
        for first in range(min(total, largest), 0, -1)
        if first * documents >= total
        for rest in patterns_of(total - first, documents - 1, first)
    ]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises the distance of a @ x from b, by active sets."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    target = times(a.T, b)
    for _ in range(3 * a.shape[0]):
        gradient = np.where(active, -np.inf, target - times(a.T, times(a, x)))
        best = int(np.argmax(gradient))
        if gradient[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while active.any():
            trial = np.zeros_like(x)
            used = a[:, active]
            squares = np.einsum("ki,kj->ij", used, used) + 1e-9 * np.eye(used.shape[1])
            trial[active] = times(invert_positive(squares), target[active])
            negative = active & (trial <= 0)
            if not negative.any():
                x = trial
                break
            step = np.min(x[negative] / np.maximum(x[negative] - trial[negative], 1e-300))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class PackingPlan:
    """Places for documents by length, as runs of equal documents in consecutive sequences."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = dict(sorted(counts.items(), reverse=True))
        self.used = dict.fromkeys(counts, 0)
        self.capacity = capacity
        self.sequences = 0
        self.gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs (first sequence, how many)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.repeat_patterns()
        self.fill_gaps()

    def put(self, length: int, first: int, n: int, free: int) -> None:
        """``n`` documents of one length into ``n`` sequences that have ``free`` tokens left."""
        self.runs.append((length, self.used[length], first, self.capacity - free))
        self.used[length] += n
        self.left[length] -= n

    def repeat_patterns(self) -> None:
        unit = -(-self.capacity // BINS)
        lengths: dict[int, list[int]] = {}
        for length in self.left:
            lengths.setdefault(-(-length // unit), []).append(length)
        stock = np.array([sum(self.left[x] for x in lengths.get(b, [])) for b in range(1, BINS + 1)])
        patterns = [p for p in patterns_of(BINS, PATTERN_DOCUMENTS, BINS) if all(stock[b - 1] for b in p)]
        if not patterns:
            return
        uses = np.array([np.bincount(p, minlength=BINS + 1)[1:] for p in patterns]).T.astype(float)
        repeats = non_negative_least_squares(uses, stock.astype(float))
        for k in np.argsort(-repeats, kind="stable"):
            need = uses[:, k].astype(int)
            often = int(min(repeats[k], *(stock[need > 0] // need[need > 0])))
            if often < 1:
                break
            stock -= often * need
            segments = [(self.sequences, often, self.capacity)]
            self.sequences += often
            for b in patterns[k][:-1]:
                segments = self.fill_slot(segments, lengths[b])
            for first, n, free in segments:
                self.gaps.setdefault(free, []).append((first, n))

    def fill_slot(self, segments: list[tuple[int, int, int]], lengths: list[int]) -> list[tuple[int, int, int]]:
        filled = []
        for first, n, free in segments:
            while n:
                length = next(x for x in lengths if self.left[x])
                take = min(n, self.left[length])
                self.put(length, first, take, free)
                filled.append((first, take, free - length))
                first, n = first + take, n - take
        return filled

    def fill_gaps(self) -> None:
        for length in self.left:
            free = length
            while self.left[length]:
                while free <= self.capacity and not self.gaps.get(free):
                    free += 1
                if free > self.capacity:
                    fit = self.capacity // length
                    n = -(-self.left[length] // fit)
                    self.gaps[self.capacity] = [(self.sequences, n)]
                    self.sequences += n
                    free = self.capacity
                first, n = self.gaps[free].pop()
                take = min(n, self.left[length])
                if take < n:
                    self.gaps[free].append((first + take, n - take))
                self.put(length, first, take, free)
                self.gaps.setdefault(free - length, []).append((first, take))
                if free - length >= length:
                    free = length

    def place(self, length: Column, rank: Column) -> Column:
        """``struct<sequence_id, offset>`` of the document with this rank (from 1) among its length."""
        table = np.array(sorted(self.runs), dtype=np.int64).reshape(-1, 4)
        starts = table[:, 0] << 44 | table[:, 1]

        @F.pandas_udf("sequence_id bigint, offset bigint")
        def look_up(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
            ranks = ranks.to_numpy() - 1
            run = table[np.searchsorted(starts, lengths.to_numpy() << 44 | ranks, side="right") - 1]
            return pd.DataFrame({"sequence_id": run[:, 2] + ranks - run[:, 1], "offset": run[:, 3]})

        return look_up(length, rank)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows of (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Every row is packed, repeated ones and those
    without a doc_id too; a null text is packed as an empty document.
    """
    pieces = documents.select(
        "doc_id", F.inline(token_pieces(F.col("text"), tokenizer_path, capacity))
    ).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = PackingPlan(counts, capacity)
    ranked = number_within_groups(pieces, "length", [F.col("doc_id"), F.col("piece")], out="rank")
    return ranked.withColumn("at", plan.place(F.col("length"), F.col("rank"))).select(*pieces.columns, "at.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens.

    The tokenizer is read from the folder that TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_corpus(spark, tables_dir, "documents"), path)
