"""Language identification by compression.

Each language is represented by a raw-content zstandard dictionary made of
sample texts.  A text belongs to the language whose dictionary compresses it
into the fewest bytes: shared words and word parts become references into the
dictionary.  When the runner-up comes within a narrow margin, the decision is
marked unreliable.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import id_fold, read_corpus

UNDETERMINED = "und"
SAMPLES_PER_LANGUAGE = 400
EXCERPT_CHARS = 512
DICTIONARY_BYTES = 64 * 1024
# Texts are compressed in pieces of this size, so that a long text keeps
# drawing on the dictionary instead of on its own earlier words.
PIECE_BYTES = 4096
MIN_MARGIN = 0.02


def train_dictionaries(
    labelled: DataFrame, samples: int = SAMPLES_PER_LANGUAGE, max_bytes: int = DICTIONARY_BYTES
) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from a bounded sample of ``text``.

    About ``samples`` distinct texts per language are drawn by a hash of the
    text (the same ones on every run), each giving an excerpt, up to
    ``max_bytes`` in all.  Rows with a null text or language teach nothing.
    Languages come most frequent first, which settles ties.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not counts:
        return {}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(samples / n)).otherwise(share)
    # Anywhere in the text, so that long texts do not teach their openings only.
    places = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text", F.lit("excerpt")), places) + 1).cast("int")
    drawn = (
        known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
        .select("lang", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt"), F.xxhash64("text").alias("order"))
        .distinct()
    )
    texts: dict[str, list[bytes]] = {lang: [] for lang in sorted(counts, key=lambda k: (-counts[k], k))}
    for row in sorted(drawn.collect(), key=lambda r: (r["order"], r["lang"])):
        texts[row["lang"]].append(row["excerpt"].encode().lower())
    return {lang: b"\n".join(parts)[:max_bytes] for lang, parts in texts.items() if parts}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    params = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=15, search_log=5, min_match=3, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    made = []
    for content in dictionaries:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=params)
        made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params))
    return made


def compressed_sizes(text: str, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Bytes that the whole text takes with each dictionary."""
    data = text.encode("utf-8", "replace").lower()
    pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in _compressors(dictionaries)])


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """``struct<lang, score, reliable>`` of a text column.

    ``score`` is the winner's share when every further byte halves a
    language's weight.  ``reliable`` is false when the second-best encoding is
    less than ``min_margin`` larger.  Null texts, texts without a letter and
    every text when no language was learned are ``und`` with score 0.
    """
    names, contents = list(dictionaries), tuple(dictionaries.values())

    def judge(value: str | None) -> tuple[str, float, bool]:
        if not names or value is None or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0, False
        sizes = compressed_sizes(value, contents)
        best, *others = np.sort(sizes)
        score = 1.0 / np.sum(0.5 ** np.minimum(sizes - best, 60))
        return names[int(np.argmin(sizes))], score, not others or others[0] - best >= min_margin * best

    @F.pandas_udf("lang string, score double, reliable boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=["lang", "score", "reliable"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Returns doc_id, held_out (true for the third that taught nothing),
    lang_pred, score and reliable.
    """
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_fold(F.col("doc_id"), 3) == 1, F.lit(False))
    dictionaries = train_dictionaries(documents.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("found")
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")
