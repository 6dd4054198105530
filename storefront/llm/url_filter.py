"""Verdicts on urls by a list of host and path rules, without joins.

Every host suffix and path prefix of a url that could be a rule is a key. A cascade of
Bloom filters tells which keys are listed: the first filter holds the listed keys, the
next one the corpus's keys that the first takes for listed by mistake, the next one the
listed keys that this one catches, and so on until a filter makes no mistake. Over the
keys of the corpus the answer is exact. The filters are short arrays in the query's plan;
everything else is built-in functions over the urls. A long list is dealt to several cascades,
of which a plan holds only a few at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.staging import saved

#: Most listed keys of one cascade. A filter takes under 50 bits a key, so it stays below 1 MB in any corpus.
MOST_KEYS = 1 << 17
#: Cascades in one plan; the verdicts so far are saved in between.
CASCADES = 4
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """``key`` is a host and a path, like ``example.com/en/``; it fits the host's subdomains too."""

    verdict: str
    key: str


RULES = (
    Rule("allow", "com/"),
    Rule("block", "example.com/en/"),
    Rule("allow", "www.example.com/en/"),
    Rule("block", "net/es/"),
    Rule("block", "net/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def keys_of(host: Column, path: Column, lengths: list[int]) -> Column:
    """All host suffixes, each with the path's prefixes of the given lengths."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*(F.substring(path, 1, n) for n in lengths)), lambda prefix: F.length(prefix) > 0)
    return F.array_distinct(F.flatten(F.transform(suffixes, lambda host: F.transform(prefixes, lambda p: F.concat(host, p)))))


@dataclass(frozen=True)
class BloomFilter:
    """Bits as 64-bit words, tested at ``hashes`` places for each key."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    @classmethod
    def build(cls, keys: DataFrame, count: int, others: int, salt: int) -> BloomFilter:
        """A filter of the column ``key`` that takes about ``count`` of ``others`` other keys for its own."""
        per_key = 2 + 1.44 * log2(1 + others / count)
        bits = 64 * ceil(count * per_key / 64)
        hashes = max(1, round(0.69 * per_key))
        places = F.explode(F.array(*(cls._place(F.col("key"), bits, salt, i) for i in range(hashes))))
        rows = (keys.select(places.alias("place")).select(F.expr("place div 64").alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
        found = {row["word"]: row["bits"] for row in rows}
        return cls(tuple(found.get(i, 0) for i in range(bits // 64)), hashes, salt)

    @staticmethod
    def _place(key: Column, bits: int, salt: int, i: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(salt * 64 + i)), F.lit(bits))

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        places = [self._place(key, 64 * len(self.words), self.salt, i) for i in range(self.hashes)]
        return reduce(Column.__and__, (F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in places))


def cascade(listed: list[str], universe: DataFrame, universe_size: int) -> list[BloomFilter]:
    """Filters that tell the ``listed`` keys from all others in the column ``key`` of ``universe``."""
    listed = sorted(set(listed))
    inside = universe.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(listed)), "array<string>")).alias("key"))
    outside, filters = universe, []
    own, own_size, other, other_size = inside, len(listed), None, universe_size
    while own_size:
        filters.append(BloomFilter.build(own, own_size, other_size, salt=len(filters)))
        if other is None:
            mistaken = outside.where(filters[-1].holds(F.col("key"))).distinct().join(inside, "key", "left_anti")
        else:
            mistaken = other.where(filters[-1].holds(F.col("key")))
        mistaken = saved(mistaken)
        own, own_size, other, other_size = mistaken, mistaken.count(), own, own_size
    return filters


def is_listed(key: Column, filters: list[BloomFilter]) -> Column:
    """Whether a key of the universe is listed: the odd filters say yes, the even ones take it back."""
    answer = F.lit(True)
    for level in range(len(filters) - 1, -1, -1):
        answer = filters[level].holds(key) & (answer if level == len(filters) - 1 else ~answer)
    return answer


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, otherwise: str = "allow", most_keys: int = MOST_KEYS) -> DataFrame:
    """The longest rule that fits each url, and its verdict.

    A rule fits its host and all subdomains if the url's path starts with the rule's.
    ``pages`` needs ``page_id`` and ``url``; other columns are left out. Returns
    ``page_id, host, path, rule, verdict`` for every row. A url that no rule fits, or that
    is null or has no ``://``, has a null rule and the verdict ``otherwise``. A cascade holds up to
    ``most_keys`` rules; a longer list takes more of them.
    """
    lengths = sorted({len(rule.key) - rule.key.index("/") for rule in rules})
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    universe = urls.select(F.explode(keys_of(F.col("host"), F.col("path"), lengths)).alias("key"))
    size = universe.agg(F.approx_count_distinct("key")).first()[0]

    def fitting(listed: list[str], verdict: str) -> Column:
        """The longest of these rules that fits, with its length."""
        filters = cascade(listed, universe, size)
        return F.array_max(F.transform(F.filter("keys", lambda key: is_listed(key, filters)),
                                       lambda key: F.struct(F.length(key).alias("length"), key.alias("rule"), F.lit(verdict).alias("verdict"))))

    parts = []
    for verdict in sorted({rule.verdict for rule in rules}):
        listed = [rule.key for rule in rules if rule.verdict == verdict]
        parts += [(listed[k : k + most_keys], verdict) for k in range(0, len(listed), most_keys)]
    judged = urls.withColumn("keys", keys_of(F.col("host"), F.col("path"), lengths))
    best = F.lit(None).cast("struct<length: int, rule: string, verdict: string>")
    for k in range(0, len(parts), CASCADES):
        judged = judged.withColumn("best", F.array_max(F.array(best, *(fitting(*part) for part in parts[k : k + CASCADES]))))
        best = F.col("best")
        if k + CASCADES < len(parts):
            judged = saved(judged)
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce(F.col("best.verdict"), F.lit(otherwise)).alias("verdict"))


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page of the folder by the standard rules."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
