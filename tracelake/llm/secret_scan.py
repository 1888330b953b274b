"""Finding credentials in texts.

An Aho-Corasick automaton passes over each text once and reports where a
keyword occurs.  Only there is a regular expression tried, anchored at the
hit, so the slow part of the work depends on the number of hits and not on the
length of the text.  Token formats that embed a checksum count only if it is
right.

Kinds: ``assign`` (a value assigned to a name like ``password``), ``access``
(cloud access key ids), ``hex`` (long lower-case hexadecimal strings),
``github`` and ``npm`` (tokens ending in a base-62 CRC-32 of their body).
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "github", "npm")

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[opsur]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
}
KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "api_key", "apikey"],
    "access": ["akia"],
    # Every place inside a hexadecimal string starts one of these.
    "hex": ["".join(digits) for digits in product("0123456789abcdef", repeat=4)],
    "github": ["gho_", "ghp_", "ghs_", "ghu_", "ghr_"],
    "npm": ["npm_"],
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
REPLACEMENT = "[secret]"


def has_valid_checksum(token: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of the rest after the prefix."""
    body, given = token[4:-6], token[-6:]
    value = 0
    for char in given:
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(body.encode())


ACCEPTS = {
    "assign": lambda m: len(m[2]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "hex": lambda m: len(m[0]) >= 32,
    "github": lambda m: has_valid_checksum(m[0]),
    "npm": lambda m: has_valid_checksum(m[0]),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _lower_in_place(text: str) -> str:
    lowered = text.lower()
    if len(lowered) == len(text):
        return lowered
    return "".join(c.lower() if c < "\x80" else c for c in text)  # rare: a letter that grows


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, by start, then in the order of ``KINDS``.

    Matches of one kind do not overlap; the leftmost counts.  Null: none.
    """
    if not text:
        return []
    found, free_from = [], dict.fromkeys(KINDS, 0)
    hits = ((last - n + 1, kind) for last, (kind, n) in _automaton().iter(_lower_in_place(text)))
    for start, kind in sorted(hits):
        if start < free_from[kind]:
            continue
        match = PATTERNS[kind].match(text, start)
        if match:
            free_from[kind] = match.end()
            if ACCEPTS[kind](match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def redact(text: str | None) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by ``[secret]``."""
    parts, kept_from = [], 0
    for start, _, end in find_secrets(text):
        if start >= kept_from:
            parts += [text[kept_from:start], REPLACEMENT]
        kept_from = max(kept_from, end)
    return "".join(parts) + text[kept_from:] if parts else text


def secret_spans(text: Column) -> Column:
    """``array<struct<start, kind, end>>`` in code points, end exclusive."""

    @F.pandas_udf("array<struct<start: bigint, kind: string, end: bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in find_secrets(t)] for t in texts])

    return spans(text)


def redacted(text: Column) -> Column:
    """The text without its secrets; null stays null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return clean(text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per base kind, a digest of the base spans, and all spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("s"))

    def written(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    base = F.filter("s", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("s", lambda s: s["kind"])
    return documents.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.array_join(F.transform(base, written), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("s", written), ",").alias("spans"),
    )
