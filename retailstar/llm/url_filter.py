"""URL filtering by rules and by an exact host list held in Bloom filters.

A Bloom filter alone also matches hosts that are not listed.  A cascade mends
that for a known universe of hosts: the second filter holds the first one's
false positives over the universe, the third holds the listed hosts that the
second matches by mistake, and so on until no mistake is left.  Membership of
any host of the universe is then exact, without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import written
from retailstar.sources.tables import read_table

# Verdict, host and path start; a rule holds for the host and its subdomains.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
# Parts of host names under which only advertising is served.
SPAM_TERMS = ("spam", "casino", "bets", "pills", "porn", "loans", "jackpot", "viagra")
BITS_PER_KEY, HASHES = 12, 6
MAX_FILTER_BYTES = 32 << 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def rule_for(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else NULL."""
    text, verdict = F.when(F.lit(False), F.lit("")), F.when(F.lit(False), F.lit(""))
    for kind, domain, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + domain)) & F.startswith(path, F.lit(start))
        text, verdict = text.when(fits, F.lit(domain + start)), verdict.when(fits, F.lit(kind))
    return text, verdict


def _places(key: Column, level: int, words: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + k)), F.lit(64 * words)) for k in range(HASHES)]


def _bloom_filter(keys: DataFrame, level: int, words: int) -> DataFrame:
    """One row: the filter's bits as an array of ``words`` longs."""
    bits = (keys.select(F.explode(F.array(*_places(F.col("key"), level, words))).alias("bit"))
            .select(F.floor(F.col("bit") / 64).alias("word"), F.expr("shiftleft(1L, cast(bit % 64 as int))").alias("mask"))
            .union(keys.sparkSession.range(words).select("id", F.lit(0).cast("long"))))
    rows = bits.groupBy("word").agg(F.bit_or("mask").alias("mask"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "mask"))), lambda w: w["mask"]).alias("bits"))


class Cascade:
    """Exact membership in a list, for all keys of the universe.

    ``universe`` has distinct keys ``key`` and a flag ``listed``.  Lists whose
    first filter would exceed ``max_bytes`` are not packed; they stay a table
    and are joined.
    """

    def __init__(self, universe: DataFrame, max_bytes: int = MAX_FILTER_BYTES):
        spark = universe.sparkSession
        rows = written(spark, universe.where("key is not null").select("key", "listed"), "url-keys")
        self.listed, self.levels = rows.where("listed"), []
        side, fits = True, True
        while fits:
            count = rows.where(F.col("listed") == side).count()
            if not count:
                break
            words = -(-count * BITS_PER_KEY // 64)
            fits = words * 8 <= max_bytes
            level = len(self.levels)
            bits = written(spark, _bloom_filter(rows.where(F.col("listed") == side), level, words), "url-filter")
            self.levels.append((bits, words))
            # Next, the keys of the other side that this filter matches.
            rows = written(spark, rows.where((F.col("listed") == side) | self._matches(F.col("key"), level)), "url-keys")
            side = not side
        self.packed = fits

    def _matches(self, key: Column, level: int) -> Column:
        table, words = self.levels[level]
        bits, out = table.scalar(), F.lit(True)
        for place in _places(key, level, words):
            out = out & (F.getbit(F.get(bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1)
        return out

    def contains(self, key: Column) -> Column:
        """The first filter without a match decides; past the last, its own
        side does."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self._matches(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    def mark(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """``df`` with the boolean ``name``: whether ``key`` is listed."""
        if self.packed:
            return df.withColumn(name, F.coalesce(self.contains(F.col(key)), F.lit(False)))
        listed = self.listed.select(F.col("key").alias("_listed"))
        return df.join(listed, F.col(key) == F.col("_listed"), "left").withColumn(
            name, F.col("_listed").isNotNull()).drop("_listed")


def judge_urls(pages: DataFrame, listed_hosts: DataFrame, rules=RULES, max_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """Every page's host, path, deciding rule and verdict.

    Without a fitting rule a page is blocked if its host is in
    ``listed_hosts`` (column ``host``) and allowed otherwise.  URLs that are
    NULL or have no ``://`` have no host and are allowed.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = pages.select(F.col("host").alias("key"), F.lit(False).alias("listed")).union(
        listed_hosts.select("host", F.lit(True))).where("key != ''")
    cascade = Cascade(hosts.groupBy("key").agg(F.max("listed").alias("listed")), max_bytes)
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    return cascade.mark(pages, "host", "_blocked").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("_blocked"), "block").otherwise("allow")).alias("verdict"))


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages by the rules and the list of hosts named like spam."""
    pages = read_table(spark, root, "pages")
    host = url_parts(F.col("url"))[0]
    spam = pages.select(host.alias("host")).where(F.col("host").rlike("|".join(SPAM_TERMS))).distinct()
    return judge_urls(pages, spam)
