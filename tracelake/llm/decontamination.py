"""Finding benchmark items in training texts by greedy string tiling.

Runs of words shared with an item are seeds, found with a rolling (Karp-Rabin)
hash.  An item with enough seeds in a text is tiled: the longest run that both
share is marked, then the longest of what is left, and so on, no word being used
twice.  These tiles may stand in any order, so an item is also caught when its
passages were rearranged.  A text is contaminated when tiles cover enough of an
item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

TILE_WORDS = 5
MIN_COVERAGE = 0.8
# Items travel to the tasks in blocks of about this much text; each block is a pass over the texts.
BLOCK_CHARS = 16_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(r"\w+")


def rolling_hashes(numbers: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of the ``length`` words from each word on."""
    if length > len(numbers):
        return np.empty(0, np.uint64)
    # Every doubling joins the hashes of two neighbouring runs; ``length`` is put together from those.
    total, at, run, size = np.zeros(len(numbers) + 1, np.uint64), 0, numbers, 1
    while True:
        if length & size:
            n = len(numbers) - at - size + 1
            total = total[:n] * np.uint64(pow(int(BASE), size, 2**64)) + run[at : at + n]
            at += size
        if at == length:
            return total
        run = run[:-size] * np.uint64(pow(int(BASE), size, 2**64)) + run[size:]
        size *= 2


def free_runs(used: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` unused words follow each other."""
    taken = np.concatenate([[0], np.cumsum(used)])
    return np.flatnonzero(taken[length:] == taken[:-length])


def greedy_tiles(text: np.ndarray, item: np.ndarray, shortest: int) -> int:
    """Words of the item that tiles cover.

    The longest run of unused words that text and item share becomes a tile
    (the first in the item, then in the text), until none has ``shortest``
    words.  Memory grows with the texts' lengths only, however often a run repeats.
    """
    text_used, item_used = np.zeros(len(text), bool), np.zeros(len(item), bool)
    longest = min(len(text), len(item))

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts in the item of runs that the text has too; hashes and starts of the text's runs."""
        starts, places = free_runs(item_used, length), free_runs(text_used, length)
        wanted, hashes = rolling_hashes(item, length)[starts], rolling_hashes(text, length)[places]
        return starts[np.isin(wanted, hashes)], hashes, places

    while longest >= shortest:
        low, high = shortest - 1, longest  # the longest shared run lies between
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        if low < shortest:
            break
        longest = low
        starts, hashes, places = shared(longest)
        where = defaultdict(list)
        item_hashes = rolling_hashes(item, longest)
        useful = np.isin(hashes, item_hashes[starts])
        for h, place in zip(hashes[useful][::-1].tolist(), places[useful][::-1].tolist()):
            where[h].append(place)
        for start in starts.tolist():
            if item_used[start : start + longest].any():
                continue
            left = where[int(item_hashes[start])]
            while left:
                place = left.pop()
                if not text_used[place] and not text_used[place + longest - 1]:
                    if (text[place : place + longest] == item[start : start + longest]).all():
                        text_used[place : place + longest] = item_used[start : start + longest] = True
                        break
        longest -= 1
    return int(item_used.sum())


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, ready to be looked for."""

    ids: list[int]
    texts: list[str]

    @cached_property
    def vocabulary(self) -> dict[str, int]:
        return {w: k for k, w in enumerate(sorted({w for t in self.texts for w in WORD.findall(t.lower())}), 1)}

    @cached_property
    def words(self) -> list[np.ndarray]:
        return [self.numbers(t) for t in self.texts]

    @cached_property
    def seeds(self) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By length: hash, item and place of every run of so many words, sorted by hash.

        Runs have ``TILE_WORDS`` words, or all words of a shorter item.
        """
        made = {}
        for length in sorted({min(TILE_WORDS, len(w)) for w in self.words}):
            own = [k for k, w in enumerate(self.words) if min(TILE_WORDS, len(w)) == length]
            hashes = [rolling_hashes(self.words[k], length) for k in own]
            every = np.concatenate(hashes)
            order = np.argsort(every, kind="stable")
            places = np.concatenate([np.arange(len(h)) for h in hashes])
            made[length] = every[order], np.repeat(own, [len(h) for h in hashes])[order], places[order]
        return made

    def numbers(self, text: str) -> np.ndarray:
        """The text's words as numbers; 0 for words that no item has."""
        words = WORD.findall(text.lower())
        return np.fromiter((self.vocabulary.get(w, 0) for w in words), np.uint64, len(words))

    def found_in(self, text: str | None, min_coverage: float) -> list[tuple[int, float]]:
        """Items that the text contains, with the covered share of their words."""
        numbers = self.numbers(text or "")
        found = []
        for length, (hashes, items, places) in self.seeds.items():
            known = free_runs(numbers == 0, length) if len(numbers) >= length else []
            mine = rolling_hashes(numbers, length)[known] if len(known) else np.empty(0, np.uint64)
            nearest = np.minimum(np.searchsorted(hashes, mine), len(hashes) - 1)
            mine = np.unique(mine[hashes[nearest] == mine])
            first, last = np.searchsorted(hashes, mine, side="left"), np.searchsorted(hashes, mine, side="right")
            counts = last - first
            hit = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            item, place = items[hit], places[hit]
            for k in np.unique(item).tolist():
                words = self.words[k]
                seen = np.zeros(len(words) + 1, int)
                seen[place[item == k]] += 1
                seen[place[item == k] + length] -= 1
                if (np.cumsum(seen[:-1]) > 0).sum() < min_coverage * len(words):
                    continue
                covered = greedy_tiles(numbers, words, length)
                if covered >= min_coverage * len(words):
                    found.append((self.ids[k], covered / len(words)))
        return found


def item_blocks(benchmark: DataFrame) -> list[Items]:
    """The benchmark's items, in blocks of bounded size.

    Rows without an id, a text or a word in it are left out.
    """
    benchmark = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    made = []
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        rows = sorted(r for r in rows if WORD.search(r["text"]))
        if rows:
            made.append(Items([r["item_id"] for r in rows], [r["text"] for r in rows]))
    return made


def items_in(text: Column, items: Items, min_coverage: float = MIN_COVERAGE) -> Column:
    """``array<struct<item_id, coverage>>`` of the items found in a text; null has none."""

    @F.pandas_udf("array<struct<item_id: bigint, coverage: double>>")
    def search(texts: pd.Series) -> pd.Series:
        found = [items.found_in(t, min_coverage) for t in texts]
        return pd.Series([[{"item_id": i, "coverage": c} for i, c in f] for f in found], dtype=object)

    return search(text)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, coverage)`` for every benchmark item that a document contains."""
    found = documents.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, coverage double")
    for items in item_blocks(benchmark):
        found = found.union(documents.select("doc_id", F.inline(items_in(F.col("text"), items))))
    return found


def without_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    for items in item_blocks(benchmark):
        documents = documents.where(F.size(items_in(F.col("text"), items)) == 0)
    return documents


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and its covered share."""
    return contaminated_documents(
        read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark")
    )
