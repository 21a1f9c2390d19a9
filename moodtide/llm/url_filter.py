"""Classify URLs with allow and block rules, falling back to a weighted term blocklist when no rule matches."""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Terms that are sufficient on their own to flag adult, gambling, pharma and spam sites.
STRICT_TERMS = (
    "porn",
    "porno",
    "pornhub",
    "xxx",
    "xvideos",
    "hentai",
    "nsfw",
    "camgirl",
    "camgirls",
    "sex cam",
    "adult x",
    "online casino",
    "free bets",
    "free spins",
    "sportsbook",
    "viagra",
    "cialis",
    "no prescription",
    "warez",
    "keygen",
    "spam farm",
    "link farm",
)

# Terms that also have benign uses, weighted by how strongly they indicate such a site or an ad tracker.
SOFT_TERMS = {
    "adult": 0.6,
    "sex": 0.7,
    "sexy": 0.6,
    "nude": 0.7,
    "naked": 0.5,
    "escort": 0.7,
    "erotic": 0.8,
    "webcam": 0.4,
    "dating": 0.4,
    "girls": 0.3,
    "hot": 0.3,
    "casino": 0.8,
    "poker": 0.6,
    "slots": 0.6,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "jackpot": 0.7,
    "lottery": 0.5,
    "bonus": 0.4,
    "win": 0.3,
    "pills": 0.7,
    "pharmacy": 0.5,
    "cheap": 0.4,
    "free": 0.3,
    "replica": 0.6,
    "payday": 0.7,
    "loans": 0.4,
    "crack": 0.5,
    "torrent": 0.6,
    "spam": 0.6,
    "ads": 0.6,
    "adserver": 0.8,
    "track": 0.4,
    "tracker": 0.5,
    "click": 0.4,
    "popup": 0.5,
}

_HITS_TYPE = pa.struct(
    [
        ("strict_hits", pa.list_(pa.string())),
        ("soft_hits", pa.list_(pa.string())),
        ("soft_score", pa.float64()),
    ]
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks URLs with any ``strict`` term, or ``min_soft_hits`` distinct ``soft`` terms that reach ``min_score``.

    Terms must be lowercase. They match whole words only (no letter directly before or after), and a space in
    a term matches any single non-letter character.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_hits: int = 2
    min_score: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule``, the ``verdict`` and term hits for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is null and the
    blocklist is applied to the full percent-decoded URL. The host is everything between ``://`` and the path, with
    A-Z lowercased. A null URL, or one without ``://``, has an empty host and path; a null URL is allowed.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        _find_term_hits(url, vocabulary).alias("hits"),
    )
    is_blocklisted = (size("hits.strict_hits") > 0) | (
        (size("hits.soft_hits") >= vocabulary.min_soft_hits)
        & (col("hits.soft_score") >= vocabulary.min_score)
    )
    verdict = coalesce("fit.verdict", when(is_blocklisted, BLOCK).otherwise(ALLOW))
    with_rule = parsed.withColumn("fit", _longest_matching_rule(rules))
    return with_rule.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "hits.*"
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _find_term_hits(url: Column, vocabulary: TermBlocklist) -> Column:
    """Find the distinct blocklist terms in a URL with a single Aho-Corasick pass."""
    strict = frozenset(vocabulary.strict)
    soft = dict(vocabulary.soft)

    def scan_urls(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict | soft.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def find_hits(raw_url: str) -> dict:
            normalized = "".join(
                c if c.isalpha() else " " for c in f" {unquote(raw_url).lower()} "
            )
            matches = automaton.iter(normalized) if len(automaton) else ()
            terms = {
                term
                for end, term in matches
                if normalized[end + 1] == " " == normalized[end - len(term)]
            }
            soft_hits = sorted(terms & soft.keys())
            score = round(sum(soft[term] for term in soft_hits), 9)
            return {
                "strict_hits": sorted(terms & strict),
                "soft_hits": soft_hits,
                "soft_score": score,
            }

        for urls in batches:
            yield pa.array(map(find_hits, urls.to_pylist()), _HITS_TYPE)

    return arrow_udf(
        scan_urls,
        "strict_hits array<string>, soft_hits array<string>, soft_score double",
    )(url)
