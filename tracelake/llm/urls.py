"""URL filtering with Bloom filter cascades.

A cascade answers "is this key on the list?" exactly for every key of a known
universe, without a join.  Level 1 is a Bloom filter of the listed keys; level
2 holds the universe's keys that level 1 wrongly accepts; level 3 the listed
keys that level 2 wrongly accepts; and so on until nothing is wrong.  A key
that first fails at an even level is listed, at an odd level it is not.

Everything is built and tested with SQL functions.  The filters travel inside
the query plan, so a list is limited to ``MAX_LISTED`` keys (about 2 MB).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.llm.tables import read_corpus

MAX_LISTED = 1_000_000
BITS_PER_KEY = 12
HASHES = 5
MAX_LEVELS = 64

# Host and path prefix, without scheme; a rule also covers all subdomains.
URL_RULES = {
    "block": ["net/", "example.com/de/"],
    "allow": ["example.net/en/", "org/fr/"],
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomLevel:
    """One filter: 64-bit words, and the salt of its hash functions."""

    words: tuple[int, ...]
    salt: int

    def contains(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = []
        for bit in bit_positions(key, self.salt, 64 * len(self.words)):
            word = F.element_at(words, (F.floor(bit / 64) + 1).cast("int"))
            tests.append(F.getbit(word, (bit % 64).cast("int")) == 1)
        return reduce(lambda a, b: a & b, tests)


def bit_positions(key: Column, salt: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(salt * HASHES + i)), F.lit(n_bits)) for i in range(HASHES)]


def build_level(keys: DataFrame, n_keys: int, salt: int) -> BloomLevel:
    """A Bloom filter over the column ``key``; the driver receives only its words."""
    n_words = max(1, -(-n_keys * BITS_PER_KEY // 64))
    bits = keys.select(F.explode(F.array(*bit_positions(F.col("key"), salt, 64 * n_words))).alias("bit"))
    words = bits.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("value")
    )
    filled = {r["word"]: r["value"] for r in words.collect()}
    return BloomLevel(tuple(filled.get(i, 0) for i in range(n_words)), salt)


@dataclass(frozen=True)
class Cascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Exact membership for keys of the universe; null for a null key."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(~self.levels[i].contains(key), F.lit(i % 2 == 1)).otherwise(answer)
        return F.when(key.isNotNull(), answer)


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade for the keys of ``listed`` against all keys of ``universe``.

    Both have one column ``key``; nulls and repeats do not matter.  Only keys
    that a level wrongly accepts are carried on, a few in a thousand.
    """
    inside = listed.where("key IS NOT NULL").distinct()
    if inside.count() > MAX_LISTED:
        raise ValueError(f"a URL list may hold at most {MAX_LISTED} keys")
    levels: list[BloomLevel] = []
    current, others = inside, universe.where("key IS NOT NULL")
    while len(levels) < MAX_LEVELS:
        n_keys = current.count()
        if not n_keys:
            return Cascade(tuple(levels))
        levels.append(build_level(current, n_keys, salt=len(levels)))
        accepted = others.where(levels[-1].contains(F.col("key"))).distinct()
        if len(levels) == 1:  # the universe holds the listed keys as well
            accepted = accepted.join(inside, "key", "left_anti")
        current, others = accepted.checkpoint(), current
    raise RuntimeError("the cascade does not end; its hash functions are too weak for these keys")


def url_parts(url: Column) -> Column:
    """``struct<host, path>``: the host with A-Z in lower case, and the path up
    to a query or fragment.  Both are empty for null or without ``://``."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.struct(F.translate(host, UPPER, LOWER).alias("host"), path.alias("path"))


def rule_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every host suffix + path prefix of a URL that has the shape of some rule.

    A shape is a rule's number of host labels and length of path, so the
    number of keys depends on the rules' shapes, not on the URL.
    """
    shapes = sorted({(rule.split("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules})
    keys = [
        F.when(
            (F.length(path) >= length) & (F.size(F.split(host, r"\.")) >= labels),
            F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)),
        )
        for labels, length in shapes
    ]
    return F.array_compact(F.array(*keys))


def judge_urls(pages: DataFrame, rules: dict[str, list[str]]) -> DataFrame:
    """Add host, path, rule and verdict to rows of (page_id, url).

    ``rules`` lists rules to ``block`` and to ``allow``.  The longest rule that
    fits decides (block, should a rule be in both); a URL that none fits is
    allowed.  Each list becomes one cascade over all keys of all pages.
    """
    every = sorted({r for listed in rules.values() for r in listed})
    parts = pages.select("page_id", url_parts(F.col("url")).alias("u")).select("page_id", "u.host", "u.path")
    parts = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), every))
    universe = parts.select(F.explode("keys").alias("key"))

    def fitting_rules(verdict: str) -> Column:
        listed = pages.sparkSession.createDataFrame([(r,) for r in rules.get(verdict, [])], "key string")
        cascade = build_cascade(listed, universe)
        return F.transform(
            F.filter("keys", lambda key: cascade.contains(key)),
            lambda key: F.struct(F.length(key).alias("n"), F.lit(verdict).alias("verdict"), key.alias("rule")),
        )

    # 'block' sorts after 'allow', so array_max also settles equal rules.
    return parts.withColumn("best", F.array_max(F.concat(fitting_rules("block"), fitting_rules("allow")))).select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: page_id, host, path, rule, verdict."""
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES)
