"""Tests for secret detection and redaction. All keys, passwords and addresses are fake."""

from __future__ import annotations

import re
from random import Random

from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    sha256,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.secret_scan import DETECTORS, find_secrets, redact_secrets

ACCESS_ID = "AKIA" + "MADEUP00" * 2
KEY = "madeUp/0" * 5
STRONG_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
)


def expected_strong_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(1))
        for kind, pattern, min_chars in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_strong_matches(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (kind, *match.span())
        for kind, pattern, min_chars in STRONG_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_chars
    ]
    return sorted(matches, key=lambda span: span[1])


def brute_force_spans(
    text: str | None, max_distance: int
) -> list[tuple[str, int, int]]:
    """Compute the expected secret spans by comparing all pairs of candidate matches."""
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n(?=[ \t\r]*[\n\[])", text or "")
    ]
    candidates = sorted(
        (
            match.start(1),
            rank,
            match.end(1),
            detector,
            sum(pos <= match.start(1) for pos in scope_boundaries),
        )
        for rank, detector in enumerate(DETECTORS)
        for match in re.finditer(
            f"{detector.lead}({detector.value})", text or "", re.ASCII
        )
        if len(match[1]) >= detector.min_chars
    )
    spans = []
    for start, _, end, detector, scope in candidates:
        is_linked = any(
            scope == other_scope
            and (detector.role == "secret") != (other_detector.role == "secret")
            and max(start - other_end, other_start - end) <= max_distance
            for other_start, _, other_end, other_detector, other_scope in candidates
        )
        if not detector.weak or (
            is_linked and all(end > prev_end for _, _, prev_end in spans)
        ):
            spans.append((detector.kind, start, end))
    return spans


def get_secret_spans(row: dict) -> list[tuple[str, int, int]]:
    return [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]


def generate_fuzz_texts() -> list[str | None]:
    rng = Random(3)
    fragments = [
        *(
            ACCESS_ID,
            ACCESS_ID[:17],
            KEY,
            "0123456789abcdef",
            "abcdef012345678",
            "TOKEN",
            "ſecret",
            "api_key",
            "user",
            "host",
        ),
        *(
            "=",
            " : ",
            '"',
            "= '",
            " ",
            " ",
            " ",
            "\n",
            "\n\n",
            "\n[",
            "é😀",
            "pw12",
            "https://made.example/x",
            "word " * 8,
        ),
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)),
    ]


def test_sample_spans_match_regex_reference(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_records(sample_dir)}
    result_df = queries.secret_findings(spark, str(sample_dir))
    rows = collect_records(result_df)
    assert len(rows) == len(texts) and sum(row["n_assign"] for row in rows) > 10
    for row in rows:
        strong_spans = expected_strong_matches(texts[row["doc_id"]])
        weak_spans = [
            span
            for span in brute_force_spans(texts[row["doc_id"]], 300)
            if span[0] not in ("assign", "access", "hex")
        ]
        assert [row[f"n_{kind}"] for kind, _, _ in STRONG_PATTERNS] == [
            sum(span[0] == kind for span in strong_spans)
            for kind, _, _ in STRONG_PATTERNS
        ]
        assert row["base_sha256"] == sha256(
            ",".join("{}:{}:{}".format(*span) for span in strong_spans)
        )
        all_spans = sorted(strong_spans + weak_spans, key=lambda span: span[1])
        assert row["spans"] == ",".join("{}:{}:{}".format(*span) for span in all_spans)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs_df = make_corpus_df(spark, [(1, '😀 Token = "0123456789abcdef" user=ann')])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    (row,) = collect_records(queries.secret_findings(spark, str(tmp_path)))
    assert row["base_sha256"] == sha256("assign:2:27,hex:11:27")
    assert row["spans"] == "assign:2:27,hex:11:27,account:34:37"
    assert (
        collect_records(redact_secrets(docs_df, mask="█"))[0]["text"]
        == '😀 Token = "█" user=█'
    )


def test_fuzzed_edge_case_and_duplicate_rows_match_brute_force(spark):
    rows = [(i % 300 or None, text) for i, text in enumerate(generate_fuzz_texts())] * 2
    results = collect_and_check_conflicting_columns(
        find_secrets(with_conflicting_columns(make_corpus_df(spark, rows)), reach=25)
    )
    assert len(results) == len(rows)
    for row in results:
        assert get_secret_spans(row) == brute_force_spans(row["text"], 25)
        assert [
            span
            for span in get_secret_spans(row)
            if span[0] in ("assign", "access", "hex")
        ] == expected_strong_spans(row["text"])
    assert {span["weak"] for row in results for span in row["secrets"]} == {True, False}


def test_weak_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        f"{ACCESS_ID} and {KEY}": ["access", "base64"],
        f"just {KEY}": [],
        f"{ACCESS_ID}\n\n{KEY}": ["access"],
        f"{ACCESS_ID}{' ' * 300}{KEY}": ["access", "base64"],
        f"{ACCESS_ID}{' ' * 301}{KEY}": ["access"],
        "[db]\nhost = db.example\nuser = ann\npwd = pw12\n[mail]\nuser = bob": [
            "host",
            "account",
            "password",
        ],
        "user = ann at https://made.example": [],
        "token=secret: notfoundbecauseconsumed": [],
    }
    results = collect_records(find_secrets(make_corpus_df(spark, enumerate(cases))))
    assert {
        row["text"]: [kind for kind, _, _ in get_secret_spans(row)] for row in results
    } == cases


def test_redacts_exactly_the_detected_spans_even_with_many_secrets(spark):
    secrets_dump = "é 0123456789abcdef " * 30_000
    texts = [*generate_fuzz_texts(), secrets_dump]
    redacted_by_id = {
        row["doc_id"]: row
        for row in collect_records(
            redact_secrets(make_corpus_df(spark, enumerate(texts)), mask="█")
        )
    }
    assert redacted_by_id[len(texts) - 1] == {
        "doc_id": len(texts) - 1,
        "text": "é █ " * 30_000,
        "n_secrets": 30_000,
    }
    for doc_id, text in enumerate(texts[:-1]):
        spans = brute_force_spans(text, 300)
        redacted_positions = {
            pos for _, start, end in spans for pos in range(start, end)
        }
        retained_text = text and "".join(
            char for pos, char in enumerate(text) if pos not in redacted_positions
        )
        assert (
            text and redacted_by_id[doc_id]["text"].replace("█", "")
        ) == retained_text
        assert redacted_by_id[doc_id]["n_secrets"] == len(spans)
        assert spans or redacted_by_id[doc_id]["text"] == text


def test_empty_input_preserves_columns(spark):
    result_df = redact_secrets(make_corpus_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "text", "n_secrets"],
        0,
    )
