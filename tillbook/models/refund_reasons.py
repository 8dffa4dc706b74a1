"""Extract recurring reasons from free-text refund notes without a language-specific vocabulary.

Staff reuse phrases, so phrases that are adjacent far more often than expected by chance are clustered
into one reason. Introductory phrases such as "customer says" never end a note and are ignored. Each note
is classified by a vote of its phrases. A note with no known reason phrase falls back to a vote of its
keywords, the words strongly associated with a single reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillbook.common.components import connected_components
from tillbook.common.frames import first_per_group, top_n_per_group, union_all
from tillbook.common.scratch import materialize
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.refunds import explode_refunds

NO_NOTE, NO_REASON = "(no note)", "(other)"

# Minimum support for a frequent phrase, as both a fraction and a number of notes.
_MIN_SHARE, _MIN_NOTES = 0.002, 3
# A phrase that ends less than this fraction of its notes is treated as introductory, not as a reason.
_MIN_ENDING_SHARE = 0.05
# Link adjacent phrases whose count exceeds the expected count by this factor and this many standard deviations.
_MIN_LIFT, _MIN_DEVIATIONS = 1.4, 3
# A word is a keyword if at least this fraction of the classified notes containing it have the same reason.
_MIN_PURITY = 0.8
_MAX_TOP_PHRASES = 5

_WORD_PATTERN = r"[\p{L}\p{M}]+"


def summarise_refund_reasons(orders: DataFrame) -> DataFrame:
    """Aggregate refund counts and amounts by reason and currency, with each reason's most common phrases.

    Every refund is counted once, so the amounts reconcile with the reported refunds.
    """
    refunds = materialize(
        explode_refunds(orders)
        .groupBy("currency", "note")
        .agg(
            *named_exprs(
                refund_count="count(*)",
                refund_amount="sum(refund_money)",
                refunded_items="sum(refund_units)",
            )
        )
        .select("*", *named_exprs(phrases=_split_phrases_expr("note")))
        .selectExpr(
            "* EXCEPT (note)", "unhex(sha2(array_join(phrases, ';'), 256)) AS wording"
        )
    )
    notes = refunds.filter("size(phrases) > 0").select(
        "wording", "phrases", *named_exprs(notes="refund_count")
    )
    reason_phrases = _extract_reason_phrases(notes)
    top_phrases = top_n_per_group(
        reason_phrases, ["reason"], [desc("uses"), "phrase"], _MAX_TOP_PHRASES, "place"
    )
    sorted_phrases = "sort_array(collect_list(struct(place, phrase))).phrase"
    descriptions = top_phrases.groupBy("reason").agg(
        *named_exprs(typical_phrases=f"array_join({sorted_phrases}, '; ')")
    )
    reason_expr = f"coalesce(reason, if(size(phrases) = 0, '{NO_NOTE}', '{NO_REASON}'))"
    metric_columns = ("refund_count", "refund_amount", "refunded_items")
    return (
        refunds.join(_classify_notes(notes, reason_phrases), "wording", "left")
        .groupBy(*named_exprs(reason=reason_expr), "currency")
        .agg(*sum_columns(*metric_columns))
        .join(descriptions, "reason", "left")
        .select("reason", "typical_phrases", "currency", *metric_columns)
    )


def _split_phrases_expr(note: str) -> str:
    """Build a SQL expression that splits a note into clauses, each normalized to lowercase words."""
    clauses = rf"split(lower(coalesce({note}, '')), r'[;:,.!?\r\n]+')"
    normalized = f"transform({clauses}, clause -> array_join(regexp_extract_all(clause, r'{_WORD_PATTERN}', 0), ' '))"
    return f"array_remove({normalized}, '')"


def _explode_phrases(notes: DataFrame) -> DataFrame:
    with_last_phrase = notes.selectExpr("*", "element_at(phrases, -1) AS last_phrase")
    return with_last_phrase.selectExpr(
        "wording", "notes", "last_phrase", "explode(array_distinct(phrases)) AS phrase"
    )


def _extract_reason_phrases(notes: DataFrame) -> DataFrame:
    """Return each reason phrase with its frequency (``uses``) and its cluster's most common phrase (``reason``)."""
    total_notes = notes.selectExpr("coalesce(sum(notes), 1)").first()[0]
    is_frequent = f"uses >= {max(_MIN_NOTES, _MIN_SHARE * total_notes)}"
    phrases = materialize(
        _explode_phrases(notes)
        .groupBy("phrase")
        .agg(
            *named_exprs(
                uses="sum(notes)", endings="sum(if(phrase = last_phrase, notes, 0))"
            )
        )
        .filter(f"{is_frequent} AND endings >= {_MIN_ENDING_SHARE} * uses")
    )
    edges = _find_collocations(notes, phrases)
    # A phrase with no edges is still a reason if it is frequently the entire note.
    standalone_phrases = (
        _explode_phrases(notes.filter("size(phrases) = 1"))
        .groupBy("phrase")
        .agg(*named_exprs(uses="sum(notes)"))
        .filter(is_frequent)
    )
    components = union_all(
        [
            connected_components(edges),
            standalone_phrases.selectExpr("phrase AS node", "NULL AS root"),
        ]
    )
    members = materialize(
        components.groupBy(*named_exprs(phrase="node"))
        .agg(*named_exprs(root="coalesce(max(root), max(node))"))
        .join(phrases, "phrase")
    )
    labels = members.groupBy("root").agg(
        *named_exprs(reason="min(struct(-uses, phrase)).phrase")
    )
    return members.join(labels, "root").select("phrase", "uses", "reason")


def _find_collocations(notes: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the phrase pairs (``a``, ``b``) that are adjacent far more often than expected under independence."""
    bigrams = "zip_with(phrases, slice(phrases, 2, size(phrases)), (first, second) -> struct(first, second))"
    bigram_counts = materialize(
        notes.selectExpr("notes", f"inline(array_distinct({bigrams}))")
        .join(phrases.selectExpr("phrase AS first"), "first")
        .join(phrases.selectExpr("phrase AS second"), "second")
        .groupBy("first", "second")
        .agg(*named_exprs(together="sum(notes)"))
    )
    total_bigrams = bigram_counts.selectExpr("coalesce(sum(together), 1)").first()[0]
    # The minimum support bounds the number of frequent phrases, and therefore the size of these windows.
    first_total, second_total = (
        f"sum(together) OVER (PARTITION BY {column})" for column in ("first", "second")
    )
    return (
        bigram_counts.select(
            "*",
            *named_exprs(chance=f"{first_total} * ({second_total} / {total_bigrams})"),
        )
        .groupBy(*named_exprs(a="least(first, second)", b="greatest(first, second)"))
        .agg(*sum_columns("together", "chance"))
        .filter(
            f"together >= greatest({_MIN_NOTES}, {_MIN_LIFT} * chance, chance + {_MIN_DEVIATIONS} * sqrt(chance))"
        )
    )


def _classify_notes(notes: DataFrame, reason_phrases: DataFrame) -> DataFrame:
    """Assign a ``reason`` to each distinct note (``wording``) by phrase match, falling back to keyword match."""
    phrase_matches = materialize(
        _select_top_reason(_explode_phrases(notes).join(reason_phrases, "phrase"))
    )
    distinct_words = "array_distinct(split(array_join(phrases, ' '), ' '))"
    words = notes.selectExpr("wording", "notes", f"explode({distinct_words}) AS word")
    keywords = (
        words.join(phrase_matches, "wording")
        .groupBy("word", "reason")
        .agg(*named_exprs(uses="sum(notes)"))
        .groupBy("word")
        .agg(
            *named_exprs(
                reason="max_by(reason, uses)", uses="max(uses)", all_uses="sum(uses)"
            )
        )
        .filter(f"uses >= greatest({_MIN_NOTES}, {_MIN_PURITY} * all_uses)")
    )
    unmatched_note_words = words.join(phrase_matches, "wording", "left_anti")
    return union_all(
        [
            phrase_matches,
            _select_top_reason(
                unmatched_note_words.join(materialize(keywords), "word")
            ),
        ]
    )


def _select_top_reason(votes: DataFrame) -> DataFrame:
    vote_counts = votes.groupBy("wording", "reason").count()
    return first_per_group(vote_counts, ["wording"], [desc("count"), "reason"]).drop(
        "count"
    )
