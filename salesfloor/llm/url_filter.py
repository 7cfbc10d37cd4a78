"""URL filtering by site rules and a list of canonical URLs.

A rule names a host and the start of a path, and holds for the host's
subdomains too; the longest rule that fits decides.  Other URLs are looked up
in a list of unwanted URLs of any length.  A blocked Bloom filter of the list,
whose size is bounded, lets most URLs pass at once; only possible hits take
part in the exact join that settles them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfloor.llm.common import unused_name


@dataclass(frozen=True)
class SiteRule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

#: The filter has one 64-bit word per block and at most this many blocks.
MOST_BLOCKS = 1 << 19
#: Listed URLs per block that the filter is laid out for, and bits set by each.
PER_BLOCK, BITS = 5, 5


def _after(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def lower(text: Column) -> Column:
    """Lower-case A to Z and leave other letters alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    return lower(_after(url, r"(?s)^.*?://([^/?#]*)"))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _after(url, r"(?s)^.*?://[^/?#]*([^?#]*)")


def canonical(url: Column) -> Column:
    """A URL without scheme, ``www.`` or ``m.``, query, fragment and last slash.

    Null if the URL has no host.
    """
    name = F.regexp_replace(host(url), r"^(www|m)\.|:(80|443)$|\.$", "")
    return F.when(name != "", F.concat(name, F.regexp_replace(path(url), r"/+$", "")))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits that a URL sets in its block's word."""
    mixed = F.xxhash64(key, F.lit("bits"))
    word = F.lit(0).cast("long")
    for i in range(BITS):
        place = F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(63).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return word


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """Words of a blocked Bloom filter over the column ``key``, and its blocks."""
    count = keys.count()
    blocks = min(MOST_BLOCKS, max(1, count // PER_BLOCK))
    rows = keys.select(_block(F.col("key"), blocks).alias("block"), _bits(F.col("key")).alias("bits"))
    return rows.groupBy("block").agg(F.bit_or("bits").alias("word")), blocks


def listed(urls: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``urls`` with a last column that tells whether column ``key`` is listed."""
    known = unwanted.select(F.col("key")).where("key is not null").distinct()
    words, blocks = bloom_filter(known)
    block, word, answer = (unused_name(urls, n) for n in ("_block", "_word", "_listed"))
    # The filter has MOST_BLOCKS rows at most, so it may be sent to every task.
    probed = urls.withColumn(block, _block(F.col(key), blocks)).join(
        F.broadcast(words.select(F.col("block").alias(block), F.col("word").alias(word))), block, "left"
    )
    maybe = F.coalesce(F.col(word).bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)), F.lit(False))
    passed = probed.where(~maybe | F.col(key).isNull()).drop(block, word).withColumn(answer, F.lit(False))
    exact = known.select(F.col("key").alias(key), F.lit(True).alias(answer))
    possible = probed.where(maybe & F.col(key).isNotNull()).drop(block, word).join(exact, key, "left")
    return passed.select(*urls.columns, answer).unionByName(
        possible.select(*urls.columns, F.coalesce(answer, F.lit(False)).alias(answer))
    )


def filter_urls(pages: DataFrame, unwanted: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """Judge the ``url`` of every page.

    Returns page_id, host, path, rule and verdict.  ``unwanted`` has the listed
    canonical URLs in a column ``key``.  Null URLs and URLs without ``://``
    have an empty host and path, fit no rule and are allowed.
    """
    parts = pages.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), canonical(F.col("url")).alias("key")
    )
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = listed(parts.withColumns({"rule": rule, "verdict": verdict}), unwanted, "key")
    own = F.when(F.col(judged.columns[-1]), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"))
