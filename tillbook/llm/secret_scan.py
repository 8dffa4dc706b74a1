"""Credential detection and redaction using only built-in Spark functions.

Each part of a credential has a role: an *identifier* names the account, a *secret* authenticates it, and an
*endpoint* locates the service. Strong candidates are always reported. Weak candidates, such as usernames, short
passwords and URLs, are common in harmless text, so they are reported only when an interval join finds a
complementary part nearby in the same scope. A scope is a paragraph or a ``[section]`` of a config file.

Only offsets are shuffled, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.llm.documents import document_key, let, join_findings
from tillbook.session import apply_defaults, shuffle_cleanup_enabled


class Detector(NamedTuple):
    """A regex detector that matches ``value`` right after the prefix ``lead``. Neither may have a capturing group.

    Matches are leftmost and non-overlapping; values shorter than ``min_chars`` are filtered out afterwards. If
    ``clues`` are given, every match must contain one of them. This prefilter skips the regex for most texts.
    """

    kind: str
    role: str
    value: str
    lead: str = ""
    min_chars: int = 1
    weak: bool = False
    clues: tuple[str, ...] = ()


def _key_value_detector(
    kind: str,
    role: str,
    key_pattern: str,
    value_pattern: str,
    min_chars: int,
    weak: bool = False,
) -> Detector:
    """Build a detector for ``key = value`` and ``key: value``, with case-insensitive keys and optional quotes."""
    return Detector(
        kind,
        role,
        value_pattern,
        rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?""",
        min_chars,
        weak,
        (":", "="),
    )


_PASSWORD_NAMES = (
    "password|passwd|passphrase|pwd|secret|token|(?:api|access|account|private)_?key"
)
_ACCOUNT_NAMES = "user(?:_?name)?|login|account(?:_?name)?|(?:user|account|client|app|tenant|key)_?s?id"
_SCHEMES = "https?|s?ftp|ssh|smtps?|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3"

STRONG_DETECTORS = (
    _key_value_detector(
        "assign",
        "secret",
        "password|passwd|secret|token|api_?key",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    Detector("access", "identifier", "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    Detector("hex", "secret", "[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    _key_value_detector(
        "password", "secret", _PASSWORD_NAMES, r"""[^\s"',;]+""", 4, weak=True
    ),
    Detector(
        "base64", "secret", "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40,}={0,2}", weak=True
    ),
    _key_value_detector(
        "account", "identifier", _ACCOUNT_NAMES, "[A-Za-z0-9_.@-]+", 3, weak=True
    ),
    Detector(
        "session_access", "identifier", "ASIA[A-Z0-9]{16}", weak=True, clues=("ASIA",)
    ),
    Detector(
        "url",
        "endpoint",
        rf"""(?:{_SCHEMES})://[^\s"'<>]+""",
        weak=True,
        clues=("://",),
    ),
    _key_value_detector(
        "host",
        "endpoint",
        "host(?:name)?|server|endpoint",
        "[A-Za-z0-9.-]+(?::[0-9]+)?",
        3,
        weak=True,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_SCOPE_BREAK_DETECTOR = Detector("break", "break", r"\n(?=[\x20\t\r]*[\n\[])")
_SPANS_SCHEMA = "array<struct<kind: string, role: string, weak: boolean, start: long, end: long, match_start: long>>"


def find_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 300
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``role``, ``weak``, ``start``, ``end`` and ``match_start`` of each finding.

    In ``token = abc``, the value begins at ``start`` and the full match, including the key, at ``match_start``.

    Offsets are in code points and ``end`` is exclusive. Findings are sorted by start, then by detector order.
    Findings of different kinds may overlap, but a weak finding fully contained in an earlier one is dropped.
    A weak secret requires an identifier or endpoint within ``reach`` characters, and a weak identifier or
    endpoint requires a secret. Null or empty text yields an empty array.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        field_names = ("kind", "role", "weak", "start", "end", "match_start")
        spans = transform(
            findings["spans"],
            lambda span: struct(*(span[name].alias(name) for name in field_names)),
        )
        return {"secrets": coalesce(spans, array().cast(_SPANS_SCHEMA))}

    return join_findings(
        docs, _find_secret_spans(docs, detectors, reach), build_output_columns
    )


def redact_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 300,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Mask the spans of ``text`` that ``find_secrets`` detects, and add their count as ``n_secrets``.

    Overlapping findings are replaced by a single ``mask``. All other text, including nulls, is unchanged.
    """

    def mask_spans(text_bytes: Column, spans: Column) -> Column:
        def build_masked_segment(span: Column) -> Column:
            gap = F.substring(
                text_bytes,
                span["bytes_covered"] + 1,
                span["byte_start"] - span["bytes_covered"],
            )
            return when(
                span["byte_start"] >= span["bytes_covered"],
                concat(gap.cast("string"), lit(mask)),
            )

        tail = F.substring(
            text_bytes, array_max(spans["byte_end"]) + 1, length(text_bytes)
        )
        return concat(
            array_join(transform(spans, build_masked_segment), ""), tail.cast("string")
        )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        # Slice by byte offset, because seeking to the n-th character of a string is O(n) for every span.
        redacted_text = let(
            col("text").cast("binary"),
            lambda text_bytes: mask_spans(text_bytes, findings["spans"]),
        )
        return {
            "text": when(findings.isNull(), col("text")).otherwise(redacted_text),
            "n_secrets": coalesce(array_size(findings["spans"]), lit(0)).cast("long"),
        }

    return join_findings(
        docs, _find_secret_spans(docs, detectors, reach), build_output_columns
    )


def _find_secret_spans(
    docs: DataFrame, detectors: Sequence[Detector], reach: int
) -> DataFrame:
    """Return the sorted ``spans`` for each document with at least one finding."""
    spark = apply_defaults(docs.sparkSession)

    def build_spans() -> DataFrame:
        candidates = materialize(_find_candidates(docs, detectors))
        preceding_window = (
            Window.partitionBy("key")
            .orderBy("start", "rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        byte_offset_cols = ("byte_start", "byte_end", "bytes_covered")
        span = struct(
            "start",
            "rank",
            "end",
            "kind",
            "role",
            "weak",
            "match_start",
            *byte_offset_cols,
        )
        return (
            candidates.filter("NOT weak")
            .unionByName(_find_linked_candidates(candidates, reach))
            .withColumn(
                "bytes_covered",
                coalesce(F.max("byte_end").over(preceding_window), lit(0)),
            )
            .filter("NOT weak OR byte_end > bytes_covered")
            .groupBy("key")
            .agg(sort_array(collect_list(span)).alias("spans"))
        )

    with shuffle_cleanup_enabled(spark):
        return materialize_with_cleanup(spark, build_spans)


def _find_candidates(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate, with its offsets and scope index.

    Spark's regex functions do not return match offsets, so they are derived from running sums of match and gap lengths.
    """
    matches = concat(
        *(_extract_matches(detector, rank) for rank, detector in enumerate(detectors))
    )
    matches_with_breaks = let(
        matches,
        lambda arr: when(
            size(arr) > 0, concat(arr, _extract_matches(_SCOPE_BREAK_DETECTOR, -1))
        ),
    )
    detector_window = (
        Window.partitionBy("key", "rank")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    document_window = (
        Window.partitionBy("key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline(matches_with_breaks))
        .distinct()
        .repartition("key")
        .withColumns(
            {
                "end": F.sum("step").over(detector_window),
                "byte_end": F.sum("byte_step").over(detector_window).cast("int"),
            }
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "byte_start": col("byte_end") - col("byte_length"),
            }
        )
        .withColumn("scope", count_if(col("rank") < 0).over(document_window))
        .filter("long_enough AND rank >= 0")
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            "key",
            "scope",
            "rank",
            "kind",
            "role",
            "weak",
            "start",
            "end",
            "match_start",
            "byte_start",
            "byte_end",
        )
    )


def _extract_matches(detector: Detector, rank: int) -> Column:
    """Return an array of matches, each with its value's ``length`` and its end offset from the previous end (``step``)."""
    text = col("text")
    pattern = f"{detector.lead}({detector.value})"

    def build_match_struct(match: Column, gap: Column, match_index: Column) -> Column:
        value = regexp_extract(match, pattern, 1) if detector.lead else match
        return struct(
            lit(rank).alias("rank"),
            *(
                lit(getattr(detector, name)).alias(name)
                for name in ("kind", "role", "weak")
            ),
            match_index.alias("number"),
            (length(gap) + length(match)).alias("step"),
            (octet_length(gap) + octet_length(match)).alias("byte_step"),
            length(match).alias("match_length"),
            length(value).alias("length"),
            octet_length(value).alias("byte_length"),
            (length(value) >= detector.min_chars).alias("long_enough"),
        )

    def build_match_array(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: transform(
                matches, lambda match, i: build_match_struct(match, gaps[i], i)
            ),
        )

    may_match = lit(not detector.clues)
    for substring in detector.clues:
        may_match |= text.contains(substring)
    return let(
        coalesce(when(may_match, regexp_extract_all(text, lit(pattern), 0)), array()),
        build_match_array,
    )


def _find_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the weak candidates that have a complementary part within ``reach`` characters in the same scope.

    This is a binned range join. Bins are about ``reach`` wide, so each candidate is compared only with nearby ones.
    """

    def explode_bins(margin: int) -> str:
        return f"explode(sequence((start - {margin}) DIV {reach + 1}, (end + {margin}) DIV {reach + 1})) AS cell"

    weak_binned = (
        candidates.filter("weak").selectExpr("*", explode_bins(0)).alias("own")
    )
    all_binned = candidates.selectExpr(
        "key", "scope", "role", "start", "end", explode_bins(reach)
    ).alias("other")
    join_condition = expr(
        "own.key = other.key AND own.cell = other.cell AND own.scope = other.scope"
        " AND (own.role = 'secret') <> (other.role = 'secret')"
        f" AND own.start <= other.end + {reach} AND other.start <= own.end + {reach}"
    )
    # Force a sort-merge join: Spark's size estimates ignore the rows added by explode and would trigger a broadcast.
    return (
        weak_binned.join(all_binned.hint("merge"), join_condition, "left_semi")
        .drop("cell")
        .distinct()
    )
