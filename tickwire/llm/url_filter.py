"""URL filters: path rules first, then exact membership in a host list by a cascade of Bloom filters."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwire.llm.storage import stored


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str


# The longest rule that fits decides.
RULES = (
    UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block"), UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"), UrlRule("com", "/de/", "block"),
)
# Hosts with one of these as a part of their name are unwanted.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam", "viagra")
# Spark's bitmaps have this many bits.
_BITMAP = 32768


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, in ASCII lower case, and path; both empty without ``://``."""
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


class Level(NamedTuple):
    table: DataFrame  # one row: all bits in order, as an array of 64-bit words
    size: int
    hashes: int
    number: int

    def might_hold(self, key: Column) -> Column:
        """Each bit is looked up in one value that Spark reads once for a query and that all hash functions share."""
        words, held = self.table.scalar(), F.lit(True)
        for position in _positions(key, self.size, self.hashes, self.number):
            word = F.element_at(words, (F.floor(position / 64) + 1).cast("int"))
            # Within a word the first byte is the highest, within a byte the first bit the lowest.
            bit = 56 - 8 * F.floor(position % 64 / 8) + position % 8
            held = held & (F.getbit(word, bit.cast("int")) == 1)
        return held


def _positions(key: Column, size: int, hashes: int, number: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(number), F.lit(k), key), F.lit(size)) for k in range(hashes)]


def _level(keys: DataFrame, count: int, number: int, bits_per_key: int, hashes: int) -> Level:
    """A Bloom filter of ``keys``."""
    bitmaps = -(-count * bits_per_key // _BITMAP)
    position = F.explode(F.array(*(p + 1 for p in _positions(F.col("key"), bitmaps * _BITMAP, hashes, number))))
    filled = (keys.select(position.alias("position")).groupBy(F.bitmap_bucket_number("position").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bits")))
    empty = keys.sparkSession.range(1, bitmaps + 1).select(F.col("id").alias("bucket"), F.lit(bytes(_BITMAP // 8)).alias("bits"))
    whole = filled.unionByName(empty).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    words = F.transform(F.sequence(F.lit(1), F.lit(_BITMAP // 8), F.lit(8)),
                        lambda place: F.conv(F.hex(F.substr("bits", place, F.lit(8))), 16, -10).cast("long"))
    in_order = F.array_sort(F.collect_list(F.struct("bucket", words.alias("words"))))
    return Level(stored(whole.agg(F.flatten(F.transform(in_order, lambda part: part["words"])).alias("words")), "url-filter"),
                 bitmaps * _BITMAP, hashes, number)


class Cascade:
    """Exact membership for every key of the universe it was built over; other keys may be taken for listed ones."""

    def __init__(self, levels: Sequence[Level]) -> None:
        self.levels = levels

    def holds(self, key: Column) -> Column:
        """The first level that doesn't hold the key decides: even levels encode listed keys, odd ones the others."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.might_hold(key), answer).otherwise(F.lit(level.number % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, bits_per_key: int = 7, hashes: int = 4) -> Cascade:
    """Encode the keys of ``listed`` (column ``key``) so that no key of ``universe`` is misjudged.

    Each level is a Bloom filter over the keys that the level before wrongly
    let through, until none is left; with 7 bits a key about one in twenty
    is. The filters travel with the query instead of a join, about a byte for
    each listed key: ``mark_listed`` bounds that for lists of any length. Null
    keys aren't listed.
    """
    include = stored(listed.select("key").dropna().distinct(), "url-listed")
    exclude = stored(universe.select("key").dropna().distinct().join(include, "key", "left_anti"), "url-others")
    levels: list[Level] = []
    while count := include.count():
        levels.append(_level(include, count, len(levels), bits_per_key, hashes))
        include, exclude = stored(exclude.filter(levels[-1].might_hold(F.col("key"))), "url-passed"), include
    return Cascade(levels)


def mark_listed(rows: DataFrame, column: str, listed: DataFrame, universe: DataFrame, max_keys: int = 50_000_000) -> DataFrame:
    """``rows`` with ``listed``: whether the list (column ``key``) holds ``column``, exact for all keys of ``universe``.

    A list of more than about ``max_keys`` keys is dealt over several
    cascades by hash, and the rows pass one after the other, so that a task
    never holds more than one. Null keys aren't listed.
    """
    parts = max(1, -(-listed.count() // max_keys))
    rows = rows.withColumn("listed", F.lit(False))
    for k in range(parts):
        def mine(key: str) -> Column:
            return F.pmod(F.xxhash64(key), F.lit(parts)) == k

        cascade = build_cascade(listed.filter(mine("key")), universe.filter(mine("key")))
        found = F.when(F.col(column).isNotNull() & mine(column), cascade.holds(F.col(column))).otherwise(F.col("listed"))
        rows = rows.withColumn("listed", found)
        if k + 1 < parts:
            rows = stored(rows, "url-marked")
    return rows


def unwanted_hosts(hosts: DataFrame, words: Sequence[str] = UNWANTED) -> DataFrame:
    """The hosts (column ``key``) that have an unwanted word between dots or hyphens."""
    return hosts.filter(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words))))


def link_hosts(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """The hosts (column ``key``) that serve links rather than text: most of their pages hold more links than paragraphs.

    Hosts with fewer than ``min_pages`` pages aren't judged. Pages without html hold neither.
    """
    links, paragraphs = (F.coalesce(F.regexp_count("html", F.lit(rf"(?i)<{tag}[\s>]")), F.lit(0)) for tag in ("a", "p"))
    return (pages.select(split_url(F.col("url"))[0].alias("key"), (links > paragraphs).cast("int").alias("linking"))
            .groupBy("key").agg(F.count("*").alias("n"), F.sum("linking").alias("linking"))
            .filter((F.col("key") != "") & (F.col("n") >= min_pages) & (2 * F.col("linking") > F.col("n"))).select("key"))


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: Sequence[UrlRule] = RULES, max_keys: int = 50_000_000) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    A rule fits its host and all subdomains, if the path starts with the
    rule's. Where none fits, the hosts in ``blocked`` (column ``key``, in lower
    case) are blocked and all others allowed; unwanted words in a host's name
    block it too. Null and malformed urls have an empty host, and are
    allowed unless the list holds it. Repeated rows return repeated.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = stored(parts.select(F.col("host").alias("key")).distinct(), "url-hosts")
    listed = stored(blocked.select("key").unionByName(unwanted_hosts(hosts)).distinct(), "url-blocked")
    parts = mark_listed(parts, "host", listed, hosts, max_keys)
    rule, verdict = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
