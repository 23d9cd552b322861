"""URL filtering: host and path rules first, then pattern rules found by their rarest word.

Pattern rules are regular expressions, each with the words that any URL it
matches must contain.  A rule is filed under the one of its words that the
fewest URLs of the table hold.  A URL's own words fetch the rules filed under
them, and only those expressions run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlens.llm.common import lower_ascii


@dataclass(frozen=True)
class HostRule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PatternRule:
    """``pattern`` runs on the lower-cased URL; ``words`` are in every URL it matches."""

    verdict: str
    words: tuple[str, ...]
    pattern: str


#: Gambling and adult hosts, advertisement and tracking paths, and pages that hold forms, not text.
PATTERN_RULES = (
    PatternRule("block", ("casino",), r"://[^/?#]*\bcasino\b"),
    PatternRule("block", ("free", "bets"), r"://[^/?#]*\bfree-bets\b"),
    PatternRule("block", ("poker",), r"://[^/?#]*\bpoker\b"),
    PatternRule("block", ("xxx",), r"://[^/?#]*\bxxx\b"),
    PatternRule("block", ("porn",), r"://[^/?#]*\bporn\b"),
    PatternRule("block", ("ads",), r"(://|\.)ads\.|/ads/"),
    PatternRule("block", ("adserver",), r"\badserver\b"),
    PatternRule("block", ("doubleclick", "net"), r"\bdoubleclick\.net\b"),
    PatternRule("block", ("login",), r"/login\b"),
    PatternRule("block", ("signup",), r"/signup\b"),
    PatternRule("block", ("checkout",), r"/checkout\b"),
    PatternRule("block", ("wp", "admin"), r"/wp-admin\b"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty when it is null or holds no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _words(url: Column) -> Column:
    return F.split(F.lower(F.coalesce(url, F.lit(""))), "[^a-z0-9]+")


def index_rules(urls: DataFrame, rules: Sequence[PatternRule]) -> dict[str, list[PatternRule]]:
    """File each rule under its word that the fewest URLs hold.

    Only counts of the rules' own words reach the driver.
    """
    vocabulary = sorted({w for rule in rules for w in rule.words})
    counts = (
        urls.select(F.explode(F.array_intersect(_words(F.col("url")), F.array(*map(F.lit, vocabulary)))).alias("word"))
        .groupBy("word").count()
    )
    held = {row["word"]: row["count"] for row in counts.collect()}
    index: dict[str, list[PatternRule]] = {}
    for rule in rules:
        index.setdefault(min(rule.words, key=lambda w: (held.get(w, 0), w)), []).append(rule)
    return index


def filter_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule],
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    default: str = "allow",
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the longest host rule that fits, else null) and ``verdict``.  Without a
    host rule the pattern rules decide, blocking ones first, and ``default``
    holds where none matches, as for null and empty URLs.
    """
    urls = pages.select("page_id", "url")
    host, path = split_url(F.col("url"))
    rows = urls.select("page_id", "url", host.alias("host"), path.alias("path"))

    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(host_rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, F.lit(r.host + r.path)).otherwise(rule)
        verdict = F.when(fits, F.lit(r.verdict)).otherwise(verdict)

    matched = F.lit(None).cast("string")
    if pattern_rules:
        index = index_rules(urls, pattern_rules)
        postings = F.create_map(*[
            x for word, filed in index.items()
            for x in (F.lit(word), F.array(*[
                F.struct(F.lit(p.verdict).alias("verdict"), F.lit(p.pattern).alias("pattern")) for p in filed
            ]))
        ])
        fetched = F.flatten(F.transform(
            F.array_intersect(_words(F.col("url")), F.array(*map(F.lit, index))), lambda w: postings[w]
        ))
        hits = F.filter(fetched, lambda p: F.rlike(F.lower("url"), p["pattern"]))
        matched = F.array_max(F.transform(hits, lambda p: p["verdict"]))
    return rows.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, matched, F.lit(default)).alias("verdict"),
    )
