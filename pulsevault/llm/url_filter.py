"""URL filter: host and path rules first, a weighted vocabulary for the rest.

Rules name a host and a path prefix and decide the urls they fit. Every other
url is judged by its words: an Aho-Corasick automaton finds all vocabulary terms,
terms inside longer words do not count, and a url is blocked by a single strict
term or by several different soft terms. Strict terms count in the whole url, soft terms
everywhere but in the names of parameters, where words such as "ads" or "track" are
common. Escaped characters (%20) are read as what they stand for.

Odd input: a null url, or one without "://", has an empty host and path, fits
no rule and is allowed unless its text holds blocked terms. Repeated rows are
judged alike; other columns of the pages are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsevault.sources.tables import read_table

#: (verdict, host, path prefix). A rule covers the host and all its subdomains.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: One of these words is enough to block a url.
STRICT_TERMS = (
    "camgirls", "casino", "casinos", "escorts", "gambling", "hardcore", "hentai", "malware", "phishing", "porn",
    "porno", "pornography", "roulette", "viagra", "warez", "xxx",
)

#: These words also occur in ordinary urls; several different ones together block.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "clicks", "cracked", "dating", "deals", "farm",
    "free", "jackpot", "loan", "loans", "nude", "payday", "pills", "poker", "promo", "replica", "sex", "sexy",
    "slots", "spam", "torrent", "track", "win", "winner",
)


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the next "/", "?" or "#", with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(ascii_lower(host), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to "?" or "#"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(prefix),
               F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
        for verdict, name, prefix in longest_first
    ]
    return F.coalesce(*fits)


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def without_parameter_names(url: str) -> str:
    """``url`` with only the values of the parameters after "?" and "#"; a part without "=" is plain text and stays."""
    start, *parts = re.split(r"[?#]", url)
    values = ["&".join(p.partition("=")[2] for p in re.split("[&;]", part)) if "=" in part else part for part in parts]
    return "?".join([start, *values])


def count_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Different strict and soft terms that stand as whole words in ``url``."""
    n_strict, n_soft = _count_words(url, strict, soft)
    if n_soft and ("?" in url or "#" in url):
        n_soft = _count_words(without_parameter_names(url), strict, soft)[1]
    return n_strict, n_soft


def _count_words(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    text = unquote(url).lower()
    hits = set()
    for last, (term, is_strict) in _automaton(strict, soft).iter(text):
        before, after = text[max(0, last - len(term)):last - len(term) + 1], text[last + 1:last + 2]
        if not before.isalnum() and not after.isalnum():
            hits.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in hits)
    return n_strict, len(hits) - n_strict


def term_counts(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """struct(n_strict, n_soft): different vocabulary terms in each url."""
    strict, soft = tuple(strict), tuple(soft)

    @F.pandas_udf("n_strict int, n_soft int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            rows = [count_terms(url or "", strict, soft) for url in urls]
            yield pd.DataFrame(rows, columns=["n_strict", "n_soft"])

    return count(url)


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = HOST_RULES,
                strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                soft_needed: int = 2) -> DataFrame:
    """Judge every page's url: host, path, rule, verdict and the terms found."""
    parts = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = parts.select(
        "page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        term_counts(F.col("url"), strict, soft).alias("terms"))
    blocked = (F.col("terms.n_strict") >= 1) | (F.col("terms.n_soft") >= soft_needed)
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce(F.col("fit.verdict"), F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.n_strict").alias("n_strict_terms"), F.col("terms.n_soft").alias("n_soft_terms"))


def filter_urls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict for every url of ``pages``."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
