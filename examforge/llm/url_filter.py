"""URL filter: host and path rules, then a list of canonical URLs behind a Bloom filter.

Most URLs are not listed. A blocked Bloom filter of fixed size drops them where they are
read, and only possible hits meet the exact list in a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examforge.llm import bloom
from examforge.llm.common import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Copies of each listed URL in the exact join, so that one very common URL is spread.
SPREAD = 8


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))
#: Terms anywhere in a host name whose pages are listed.
LISTED_TERMS = ("casino", "poker", "betting", "gambling", "jackpot", "sportsbook", "porn", "xxx", "hentai", "adserv",
                "doubleclick", "popunder", "viagra", "pharmacy", "pills", "linkfarm", "warez")
#: Words that do so only if they stand alone between dots, hyphens or digits: ordinary names hold them as parts.
LISTED_WORDS = {
    "gambling": "bet bets bingo blackjack gamble lotto lottery roulette slots wager",
    "adult": "adult adults camgirls erotic erotica escort escorts fetish milf naked nude nudes sex sexy",
    "advertising and tracking": "ads advert adverts advertising affiliate banners clicks telemetry track tracker trackers tracking",
    "pharmacy": "cialis levitra meds pharma pill tramadol xanax",
    "spam": "spam spammer spammers",
}


def _rest(url: Column) -> Column:
    """What follows the first "://", or an empty text."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty without "://"."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path up to a query or fragment; empty without "://"."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def canonical(host: Column, path: Column) -> Column:
    """One spelling for the variants of an address: no www. or m., index page, ending or slash."""
    page = F.regexp_replace(path, r"(?:/index)?(?:\.html?|\.php)?/*$", "")
    return F.concat(F.regexp_replace(host, r"^(?:www|m|amp)\.|:(?:80|443)$", ""), page)


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every row of ``pages`` (page_id, url).

    The longest rule that fits decides. Other URLs are blocked if their canonical form is in
    ``listed`` (url), else allowed. URLs that are null or have no "://" have an empty host
    and path, fit no rule and are allowed. Repeated rows each get a row.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    url = canonical(F.col("host"), F.col("path"))
    judged = split.withColumns({"rule": rule, "by_rule": verdict, "address": F.when(F.col("host") != "", url)})

    addresses = checkpointed(
        listed.select(canonical(host_of(F.col("url")), path_of(F.col("url"))).alias("listed_address"))
        .where("listed_address != ''").distinct().withColumn("h", F.xxhash64("listed_address")))
    passed = bloom.possible(judged.withColumn("h", F.xxhash64("address")), "h", bloom.build(addresses, "h"))
    # Only possible hits meet the exact list. All other rows stay where they were read.
    exact = addresses.select(F.col("listed_address").alias("address"), F.lit(True).alias("listed"),
                             F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("salt"))
    possible = (passed.where("bloom_hit").withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int"))
                .join(exact.hint("shuffle_hash"), ["address", "salt"], "left").withColumn("listed", F.coalesce("listed", F.lit(False))))
    columns = ["page_id", "host", "path", "rule", "by_rule", "listed"]
    found = possible.select(*columns).union(passed.where("not bloom_hit").withColumn("listed", F.lit(False)).select(*columns))
    return found.select("page_id", "host", "path", "rule", F.coalesce(
        "by_rule", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def pages_on_listed_hosts(pages: DataFrame, terms: Sequence[str] = LISTED_TERMS,
                          words: Iterable[str] = tuple(" ".join(LISTED_WORDS.values()).split())) -> DataFrame:
    """The URLs of ``pages`` whose host holds one of ``terms``, or one of ``words`` alone: a list to start from."""
    alone = rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"
    return pages.select("url").where(host_of(F.col("url")).rlike("|".join([*terms, alone])))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page, with the pages on spam hosts as the list."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, pages_on_listed_hosts(pages))
