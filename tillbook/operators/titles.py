"""Similarity self-join that finds a store's product titles within edit distance 2, without comparing every pair.

If the shorter title of a matching pair is split into three segments, two edits leave at least one
unchanged, and the longer title contains it at nearly the same offset (Pass-Join; Li, Deng, Wang and
Feng, VLDB 2011). Titles are therefore bucketed by segment and compared only within a bucket.

Catalogues are repetitive, so a common segment such as "cotton shirt" can produce an oversized bucket.
Two matching titles remain within two edits once their shared segment is removed, so oversized buckets
are stripped of the text common to all their titles and split recursively until every bucket is small.
The result is exact: no pairs are dropped and no buckets are truncated.
"""

from __future__ import annotations

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf, regexp_replace, trim

from tillbook.common.frames import keep_where, union_all
from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.functions.columns import named_exprs, sum_columns

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 1
_BUCKET_KEY = ["bucket", "store"]


def normalise_titles(lines: DataFrame) -> DataFrame:
    """Return each store's distinct normalised titles (NFC, lower case, single spaces) with their ``line_count``."""

    # Spark has no Unicode normalisation. The UDF processes each distinct title once, in Arrow batches.
    @pandas_udf("string")
    def to_lowercase_nfc(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFC").str.lower()

    title = trim(regexp_replace(to_lowercase_nfc("product_title"), r"[ \t\r\n]+", " "))
    return (
        lines.groupBy("store", "product_title")
        .agg(*named_exprs(line_count="count(*)"))
        .select("store", title.alias("title"), "line_count")
        .groupBy("store", "title")
        .agg(*sum_columns("line_count"))
    )


def fuzzy_match_titles(titles: DataFrame, bucket_size: int = 64) -> DataFrame:
    """Return each pair ``title_a < title_b`` of a store's distinct titles with an edit ``distance`` of 1 or 2.

    A bucket is split further while both of its join sides exceed ``bucket_size``.
    """
    # Emit each title once as the shorter side (null ``surplus``) and once per length difference as the longer side.
    length_diffs = (
        f"explode(array_append(sequence(0, {MAX_EDIT_DISTANCE}), NULL)) AS surplus"
    )
    pending = titles.selectExpr(
        "store", "0L AS bucket", "title", "title AS rest", length_diffs
    )
    final_buckets = []
    while True:
        bucketed = materialize_with_cleanup(
            titles.sparkSession,
            partial(_filter_candidate_buckets, _cut(pending), bucket_size),
        )
        final_buckets.append(bucketed.where("NOT is_crowded"))
        oversized = bucketed.where("is_crowded")
        if oversized.isEmpty():
            break
        pending = _strip_common_affixes(oversized)
    candidates = union_all(final_buckets)
    shorter_titles = candidates.where("surplus IS NULL").selectExpr(
        *_BUCKET_KEY, "title AS short_title", "rest AS short_rest"
    )
    return (
        shorter_titles.join(candidates.where("surplus IS NOT NULL"), _BUCKET_KEY)
        .where(
            f"(surplus > 0 OR short_title < title) AND levenshtein(short_rest, rest, {MAX_EDIT_DISTANCE}) >= 0"
        )
        .select(
            "store",
            *named_exprs(
                title_a="least(short_title, title)",
                title_b="greatest(short_title, title)",
            ),
        )
        .distinct()
        .select(
            "*",
            *named_exprs(
                distance=f"levenshtein(title_a, title_b, {MAX_EDIT_DISTANCE})"
            ),
        )
        .transform(keep_where, "distance > 0")
    )


def _strip_common_affixes(rows: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances."""

    def prefix_length_expr(text: str) -> str:
        # The common prefix of the lexicographic min and max is shared by every string between them.
        mismatches = f"zip_with(split(min({text}), ''), split(max({text}), ''), (low, high) -> NOT (low <=> high))"
        return f"int(array_position(array_append({mismatches}, true), true)) - 1"

    affix_lengths = rows.groupBy(*_BUCKET_KEY).agg(
        *named_exprs(
            head=prefix_length_expr("rest"),
            tail=prefix_length_expr("reverse(rest)"),
            shortest="min(length(rest))",
        )
    )
    stripped_text = (
        "substr(rest, head + 1, length(rest) - least(head + tail, shortest))"
    )
    return rows.join(materialize(affix_lengths), _BUCKET_KEY).withColumn(
        "rest", expr(stripped_text)
    )


def _cut(rows: DataFrame) -> DataFrame:
    """Assign each title to one sub-bucket per segment of its ``rest`` that a matching title could share."""
    # Some unchanged segment i has at most i edits before it and at most MAX_EDIT_DISTANCE - i after it.
    edits_after = f"({MAX_EDIT_DISTANCE} - piece)"
    shifts = f"sequence(greatest(-piece, surplus - {edits_after}), least(piece, surplus + {edits_after}))"
    segment_start, segment_end = (
        f"int({boundary} * span DIV {_NUM_SEGMENTS})"
        for boundary in ("piece", "(piece + 1)")
    )
    return (
        rows.select("*", *named_exprs(span="length(rest) - coalesce(surplus, 0)"))
        .where("span >= 0")
        .selectExpr("*", f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS piece")
        .selectExpr("*", f"explode(if(surplus IS NULL, array(0), {shifts})) AS shift")
        .select(
            "*",
            *named_exprs(
                start=f"{segment_start} + shift",
                size=f"{segment_end} - {segment_start}",
            ),
        )
        .where("start >= 0 AND start + size <= length(rest)")
        .select(
            *("store", "title", "surplus"),
            *named_exprs(
                bucket="xxhash64(bucket, span, piece, substr(rest, start + 1, size))",
                rest="concat(left(rest, start), substr(rest, start + size + 1))",
            ),
        )
    )


def _filter_candidate_buckets(rows: DataFrame, bucket_size: int) -> DataFrame:
    """Keep the buckets that can yield a pair, and flag oversized ones for further splitting."""
    rows = materialize(rows)
    is_oversized = (
        f"least(shorter, longer) > {bucket_size} AND shortest >= {_NUM_SEGMENTS}"
    )
    candidate_buckets = (
        rows.groupBy(*_BUCKET_KEY)
        .agg(
            *named_exprs(
                shorter="count_if(surplus IS NULL)",
                longer="count(surplus)",
                shortest="min(length(rest))",
            )
        )
        # A title always matches itself, so a pair requires at least two rows on the longer side.
        .where("shorter > 0 AND longer > 1")
        .select(*_BUCKET_KEY, *named_exprs(is_crowded=is_oversized))
    )
    return rows.join(materialize(candidate_buckets), _BUCKET_KEY)


def find_similar_titles(lines: DataFrame) -> DataFrame:
    """Return each store's near-duplicate title pairs (likely typos), with the line count of each title."""
    titles = materialize(normalise_titles(lines)).where("title <> ''")
    pairs = fuzzy_match_titles(titles)
    for side in ("a", "b"):
        pairs = pairs.join(
            titles.toDF("store", f"title_{side}", f"{side}_lines"),
            ["store", f"title_{side}"],
        )
    return pairs.select("store", "title_a", "title_b", "distance", "a_lines", "b_lines")
