"""Test the similarity join against a brute-force pairwise comparison. All texts are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    collect_records,
    collect_and_check_conflicting_columns,
    read_sample_records,
    with_conflicting_columns,
    split_words,
)
from tillbook.llm import jaccard, minhash, queries
from tillbook.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    with_similarity_clusters,
)


def brute_force_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    def get_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingles = {
        doc_id: get_shingles(split_words(text)) for doc_id, text in texts.items()
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in texts}, dict.fromkeys(
        texts, 0
    )
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            link_counts[left] += 1
            link_counts[right] += 1
            if clusters[left] is not clusters[right]:
                merged = clusters[left] | clusters[right]
                clusters |= dict.fromkeys(merged, merged)
    return {doc_id: (min(clusters[doc_id]), link_counts[doc_id]) for doc_id in texts}


def clusters_by_doc_id(rows: list[dict]) -> dict[int, tuple[int, int]]:
    return {row["doc_id"]: (row["class_id"], row["n_links"]) for row in rows}


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in read_sample_records(sample_dir)}
    )
    assert (
        clusters_by_doc_id(
            collect_records(queries.similar_documents(spark, str(sample_dir)))
        )
        == expected
    )
    assert sum(num_links > 0 for _, num_links in expected.values()) > 100


def test_multi_block_clusters_chains_and_edge_cases_match_brute_force(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(2)
    base_words = random_words(rng, 300)
    chain_words = random_words(rng, 600)
    long_doc_words = random_words(rng, 60_000)
    threshold_words = random_words(rng, 104)
    word_lists = [
        replace_random_words(rng, base_words, rng.choice([0, 1, 1, 1, 3, 5, 9]))
        for _ in range(150)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 500, 10)]
    word_lists += [
        long_doc_words,
        replace_random_words(rng, long_doc_words, 500),
        long_doc_words[:30_000],
        threshold_words,
        threshold_words[:84],
        threshold_words[21:],
        ["one"],
        ["one", "two"],
    ]
    rng.shuffle(word_lists)
    texts = dict(
        enumerate(
            [
                " ".join(base_words),
                *EDGE_CASE_TEXTS,
                *map(" ".join, word_lists),
                "\n".join(base_words),
            ]
        )
    )
    rows = [*texts.items(), *list(texts.items())[:40]]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    actual = collect_and_check_conflicting_columns(
        with_similarity_clusters(docs, SimilarityConfig(block_size=16))
    )
    assert len(actual) == len(rows)
    assert clusters_by_doc_id(actual) == brute_force_clusters(texts)
    assert all(row["is_first"] == (row["doc_id"] == row["class_id"]) for row in actual)


@pytest.mark.parametrize(("count_links", "edits"), [(True, 2), (False, 5)])
def test_clusters_near_duplicates_without_pairwise_comparison(
    spark, monkeypatch, count_links, edits
):
    def visits_spy(*dfs):
        visit_counts.append((visits_df := original_visits(*dfs)).count())
        return visits_df

    original_visits = jaccard._visits
    visit_counts = []
    monkeypatch.setattr(jaccard, "_visits", visits_spy)
    rng = Random(edits)
    base_words = random_words(rng, 250)
    docs = make_corpus_df(
        spark,
        enumerate(
            map(
                " ".join,
                [
                    *(
                        replace_random_words(rng, base_words, edits)
                        for _ in range(2999)
                    ),
                    base_words,
                ],
            )
        ),
    )
    result = with_similarity_clusters(
        docs, SimilarityConfig(count_links=count_links)
    ).drop("doc_id", "text", "is_first")
    assert collect_records(result.distinct()) == [
        {"class_id": 0, "n_links": 2999} if count_links else {"class_id": 0}
    ]
    assert visit_counts == [0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    first, second, third = (
        " ".join(random_words(Random(seed), 50)) for seed in range(3)
    )
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (7, second),
        (8, f"{second} more"),
        (None, third),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = [
        (row["doc_id"], row["text"])
        for row in collect_and_check_conflicting_columns(deduplicated_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        [(7, first), (7, second), (None, third), (3, None)], key=repr
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    result = with_similarity_clusters(make_corpus_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "class_id", "n_links", "is_first"],
        0,
    )
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(threshold=1.5)


@pytest.mark.parametrize(("shared", "least", "most"), [(80, 1000, 1000), (50, 0, 5)])
def test_pruning_keeps_pairs_at_the_threshold_and_drops_those_well_below(
    shared, least, most
):
    rng = Random(shared)
    texts = [
        " ".join(words[:length])
        for words in (random_words(rng, 104) for _ in range(1000))
        for length in (104, shared + 4)
    ]
    signatures = np.array(
        [
            list(signature)
            for signature in minhash.sketch(pa.array(texts), 5)["signature"]
        ],
        np.uint8,
    )
    left = np.arange(0, len(texts), 2)
    assert (signatures[left] == signatures[left + 1]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    assert (
        least
        <= len(
            minhash.SequentialPruner.at(0.8, 1e-5).survivors(
                signatures, left, left + 1
            )[0]
        )
        <= most
    )
