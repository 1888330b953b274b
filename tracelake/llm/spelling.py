"""Grouping words with the spellings they are likely meant to be.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Most edits of a word are no words at all, so they are first
looked up in Bloom filters of the vocabulary: one blocked filter per word
length, each key setting a few bits of one 64-bit block.  Only edits found there
are shuffled to an exact join with the vocabulary, which removes false hits.

Edits are hashed without being written out.  A word's hash is a polynomial in
its characters, so that the hash of every edit follows from the word's own by a
few operations on whole arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CHARS = 7
MIN_COUNT = 2
FORM_RATIO = 10
BITS_PER_WORD = 24
KEY_BITS = 4
# Words in the filters of one pass, which bounds what is broadcast to about 50 MB.
FILTER_WORDS = 16_000_000
EDITS_AT_ONCE = 1_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def word_runs(text: Column, min_chars: int = MIN_CHARS) -> Column:
    """All runs of at least ``min_chars`` Latin letters in a text, with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    pattern = f"[A-Za-zÀ-ÿ]{{{min_chars},}}"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(pattern), F.lit(0))


def vocabulary(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` for the words of at least ``min_chars`` characters that occur ``min_count`` times."""
    counted = words.where(F.length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= min_count)


def characters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row per word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    """What a character at each place is multiplied by, for words of this length."""
    steps = np.full(length, BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)[::-1]


def hash_words(chars: np.ndarray) -> np.ndarray:
    return (chars * powers(chars.shape[1])).sum(axis=1, dtype=np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a polynomial hash over the whole number."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return hashes ^ (hashes >> np.uint64(33))


@dataclass(frozen=True)
class Shards:
    """How the blocks of all filters lie in one array: ``length -> (first block, blocks)``."""

    blocks: dict[int, tuple[int, int]]
    passes: int = 1

    def keys(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Block, bits and pass of keys of one length."""
        first, count = self.blocks[length]
        spread = mix(hashes)
        block = np.uint64(first) + (((spread >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32))
        bits = np.zeros(spread.shape, np.uint64)
        for k in range(KEY_BITS):
            bits |= np.uint64(1) << ((spread >> np.uint64(6 * k)) & np.uint64(63))
        turn = (spread >> np.uint64(6 * KEY_BITS)) % np.uint64(self.passes) if self.passes > 1 else np.zeros_like(spread)
        return block, bits, turn


def shards_for(words: DataFrame) -> Shards:
    """Filters for a vocabulary, sized by its number of words of each length."""
    counts = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    passes = max(1, -(-sum(counts.values()) // FILTER_WORDS))
    blocks, first = {}, 0
    for length, count in sorted(counts.items()):
        size = count * BITS_PER_WORD // passes // 64 + 1
        blocks[length] = (first, size)
        first += size
    return Shards(blocks, passes)


def by_length(words: pd.Series):
    """Words grouped by length, in groups whose edits fit in memory: (length, places, words)."""
    lengths = words.str.len()
    for length in sorted(lengths.unique().tolist()):
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, -(-len(places) * length // EDITS_AT_ONCE)):
            yield length, part, words.iloc[part].tolist()


def build_filter(words: DataFrame, shards: Shards, turn: int) -> np.ndarray:
    """The blocks of all filters of one pass."""

    def hashed(batches):
        for batch in batches:
            for length, _, own in by_length(batch["word"]):
                block, bits, turns = shards.keys(hash_words(characters(own)), length)
                mine = turns == turn
                yield pd.DataFrame({"block": block[mine].astype(np.int64), "bits": bits[mine].view(np.int64)})

    found = words.select("word").mapInPandas(hashed, "block bigint, bits bigint")
    table = found.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(sum(size for _, size in shards.blocks.values()), np.uint64)
    blocks[table["block"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return blocks


def likely_edits(words: DataFrame, shards: Shards, turn: int, letters: list[int]) -> DataFrame:
    """``(word, n, near)`` for the edits that the filters hold: deletions, and
    replacements by a greater letter.  Read both ways, they reach every near pair."""
    blocks = build_filter(words, shards, turn)

    def held(hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits, turns = shards.keys(hashes, length)
        return ((blocks[block] & bits) == bits) & (turns == turn)

    def probe(batches):
        for batch in batches:
            found = []
            for length, places, own in by_length(batch["word"]):
                chars, power = characters(own), powers(length)
                terms = chars * power
                whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
                if length - 1 in shards.blocks:
                    upto = np.cumsum(terms, axis=1, dtype=np.uint64)
                    shorter = (upto - terms) * np.uint64(INVERSE) + whole - upto
                    fresh = np.ones(chars.shape, bool)  # equal neighbours give equal deletions
                    fresh[:, 1:] = chars[:, 1:] != chars[:, :-1]
                    for row, at in zip(*np.nonzero(held(shorter, length - 1) & fresh)):
                        found.append((places[row], own[row][:at] + own[row][at + 1 :]))
                for letter in letters:
                    replaced = whole + (np.uint64(letter) - chars) * power
                    for row, at in zip(*np.nonzero((chars < letter) & held(replaced, length))):
                        found.append((places[row], own[row][:at] + chr(letter) + own[row][at + 1 :]))
            rows = batch.iloc[[place for place, _ in found]]
            yield rows.assign(near=[near for _, near in found])

    return words.mapInPandas(probe, "word string, n bigint, near string")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of near words in ``(word, n)``."""
    shards = shards_for(words)
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    letters = sorted(ord(r["letter"]) for r in letters.where("letter <> ''").collect())
    exact = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).where("false")
    for turn in range(shards.passes):
        edits = likely_edits(words, shards, turn, letters).join(exact, "near")
        both = F.array(
            F.struct("word", "near", "near_n"),
            F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
        )
        pairs = pairs.unionByName(edits.select(F.inline(both)))
    return pairs


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` at the end of each chain of ``(word, form)``.

    Every round doubles the steps taken; forms are many times more frequent
    than their words, so chains are short and never closed.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        moved = roots.join(ahead, F.col("root") == F.col("_at"), "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")
        ).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_spellings(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO
) -> DataFrame:
    """Every word of the vocabulary of ``words`` with the spelling it is likely meant to be.

    ``words`` has one row per occurrence in column ``word``.  Returns word, n
    (occurrences), n_near (its near words), form, form_n and root.  ``form`` is
    the most frequent near word (the first by code point on a tie) if it occurs
    at least ``ratio`` times as often as the word; ``root`` follows forms to
    the last one and is the word itself without any.  Null, short and rare words
    are left out.
    """
    known = vocabulary(words, min_chars, min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(known).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    enough = F.col("form_n") >= ratio * F.col("n")
    found = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(enough, F.col("form")).alias("form"), F.when(enough, F.col("form_n")).alias("form_n"),
    ).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
