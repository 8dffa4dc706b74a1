"""URL filtering using explicit rules, with a weighted term blocklist as the fallback. No shuffle is required."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from tillbook.llm.documents import with_struct_fields
from tillbook.llm.workers import Fields, apply_arrow_udf

STRICT, SOFT, FAINT = 6, 3, 2

# Terms associated with gambling, adult, pharmacy and link-spam sites, grouped by individual signal strength.
STRICT_TERMS = (
    "casino",
    "casinos",
    "cialis",
    "escorts",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)
SOFT_TERMS = (
    *(
        "ads",
        "adult",
        "backlinks",
        "bet",
        "bets",
        "betting",
        "bonus",
        "cheap",
        "crack",
        "dating",
        "farm",
        "free",
    ),
    *(
        "jackpot",
        "loans",
        "lottery",
        "nude",
        "payday",
        "pharmacy",
        "pills",
        "poker",
        "replica",
        "sex",
        "slots",
    ),
    *("spam", "torrent", "track", "tracker", "webcam", "win"),
)
WEAK_TERMS = (
    "best",
    "buy",
    "cash",
    "click",
    "deal",
    "discount",
    "hot",
    "offer",
    "online",
    "prize",
)


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class TermBlocklist:
    """Terms with integer weights. A URL is blocked when the total weight of its distinct terms reaches ``limit``."""

    def __init__(self, weights: Mapping[str, int], limit: int = STRICT) -> None:
        self.weights = {
            term.casefold(): weight for term, weight in weights.items() if term
        }
        self.limit = limit

    @classmethod
    def of(
        cls,
        strict: Iterable[str] = (),
        soft: Iterable[str] = (),
        weak: Iterable[str] = (),
    ) -> TermBlocklist:
        """Build a blocklist that blocks on one strict term, two soft terms or three weak terms."""
        return cls(
            dict.fromkeys(weak, FAINT)
            | dict.fromkeys(soft, SOFT)
            | dict.fromkeys(strict, STRICT)
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in self.weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton

    def terms_in(self, url: str) -> list[str]:
        """Return the distinct terms in the percent-decoded URL that have no letter on either side, ignoring case."""
        text = f" {unquote(url).casefold()} "
        matches = self._automaton.iter(text) if self.weights else ()
        return sorted(
            {
                term
                for end_idx, term in matches
                if not (
                    text[end_idx - len(term)].isalpha() or text[end_idx + 1].isalpha()
                )
            }
        )

    def weigh(self, urls: pa.Array) -> Fields:
        """Return the matched ``terms`` and their total ``weight`` for each URL."""
        terms = [self.terms_in(url or "") for url in urls.to_pylist()]
        return {
            "terms": terms,
            "weight": [
                sum(self.weights[term] for term in url_terms) for url_terms in terms
            ],
        }


DEFAULT_TERM_BLOCKLIST = TermBlocklist.of(STRICT_TERMS, SOFT_TERMS, WEAK_TERMS)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = DEFAULT_TERM_BLOCKLIST,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url`` column. Adds:

    - ``host``: the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased;
    - ``path``: the text after the host up to ``?``, ``#`` or the end. Both are empty if the URL is null or lacks ``://``;
    - ``rule``: the host and path of the longest matching rule, or null. Ties go to the first rule listed;
    - ``terms`` and ``weight``: the distinct blocklist terms found anywhere in the URL, and their total weight;
    - ``verdict``: ``allow`` or ``block``, from the matching rule if there is one and otherwise from the weight.

    Rules are inlined into the query plan, so keep them to a short list of exceptions. The blocklist may be large:
    an Aho-Corasick automaton matches all its terms in a single pass over each URL.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    spark = pages.sparkSession
    broadcast_blocklist = spark.sparkContext.broadcast(blocklist)
    term_matches = apply_arrow_udf(
        spark,
        lambda urls: broadcast_blocklist.value.weigh(urls),
        "terms array<string>, weight int",
        "url",
    )

    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        when(_matches_rule(rule), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [when(_matches_rule(rule), rule.verdict) for rule in sorted_rules]
    blocklist_verdict = when(col("weight") >= blocklist.limit, "block").otherwise(
        "allow"
    )
    return (
        with_struct_fields(pages, term_matches)
        .withColumns(
            {
                "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
                "path": path,
            }
        )
        .withColumns(
            {
                "rule": coalesce(*rule_names, lit(None).cast("string")),
                "verdict": coalesce(*rule_verdicts, blocklist_verdict),
            }
        )
    )


def _matches_rule(rule: UrlRule) -> Column:
    return concat(lit("."), "host").endswith(f".{rule.host}") & col("path").startswith(
        rule.path
    )
