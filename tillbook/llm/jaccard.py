"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Texts with identical word sequences are deduplicated to a single representative.
2. Texts that share an LSH band of their MinHash signatures are candidates. Neighbours are grouped into *blocks* of
   bounded size, and a *tile* compares one block with itself or another. A text is shuffled only to the tiles in
   which it has a candidate, and pairs exist only as arrays inside a tile, never as rows.
3. The first pass over the tiles reads only signatures. It compares them a few values at a time, and prunes a pair
   as soon as it is unlikely to reach the threshold.
4. The second pass joins in the texts of the remaining pairs and computes their exact similarity. It returns each
   text's link count and one edge of a spanning forest, whose connected components are the clusters.

In a neighbourhood that spans several blocks, the texts very close to its *pivot* (most central text) form its *core*.
Jaccard distance obeys the triangle inequality, so they are all linked without pairwise comparison. A page that
occurs a billion times with a different date therefore takes linear time. When link counts are not needed, every
text that is linked to the pivot belongs to the core.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tillbook.common.components import connected_components
from tillbook.common.frames import top_n_per_group
from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.llm import flat, minhash
from tillbook.llm.documents import (
    document_key,
    unique_column_name,
    with_struct_fields,
    join_findings,
)
from tillbook.llm.workers import Fields, map_groups, apply_arrow_udf
from tillbook.session import apply_defaults, shuffle_cleanup_enabled

# A text occupies ceil(shingles / _SHINGLES_PER_SLOT) slots in its block.
_SHINGLES_PER_SLOT = 1024
_TILE_KEYS = ["low", "high"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for the similarity join.

    ``tolerance`` bounds the probability that a pair exactly at the threshold shares no band, and is the posterior
    probability below which a candidate is pruned. ``block_size`` bounds task memory without affecting recall.
    If ``count_links`` is false, texts already known to be in the same cluster are not compared.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    block_size: int = 1024
    count_links: bool = True

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
            and self.block_size > 0
        ):
            raise ValueError(f"out of range: {self}")


def with_similarity_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets meet the Jaccard similarity threshold. Adds:

    - ``class_id``: the minimum id in the document's cluster (connected component), including its own;
    - ``n_links``, if ``count_links`` is set: the number of other directly linked documents, including exact duplicates;
    - ``is_first``: whether it is the first document of its cluster.

    A text with fewer words than a shingle is linked only to texts with the same words. Null, empty and blank
    texts are duplicates of one another. Rows with the same id and text count as one document.
    """
    spark = apply_defaults(docs.sparkSession)
    with shuffle_cleanup_enabled(spark):
        clusters = materialize_with_cleanup(
            spark, lambda: _compute_clusters(docs, similarity)
        )
    return join_findings(
        docs,
        clusters if similarity.count_links else clusters.drop("n_links"),
        lambda result: result,
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the first document of each ``with_similarity_clusters`` cluster, preserving the schema."""
    spark = apply_defaults(docs.sparkSession)
    key = unique_column_name(docs, "_key")
    rank = unique_column_name(docs, "_rank")
    config = replace(similarity, count_links=False)
    with shuffle_cleanup_enabled(spark):
        first_keys = materialize_with_cleanup(
            spark,
            lambda: _compute_clusters(docs, config).filter("is_first").select("key"),
        )
    deduplicated = top_n_per_group(
        docs.withColumn(key, document_key()), [key], [col("text").isNull()], 1, rank
    )
    return deduplicated.join(first_keys.toDF(key), key, "left_semi").drop(key, rank)


def _compute_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the cluster and link count for each document ``key``."""
    texts = docs.select(document_key().alias("key"), col("doc_id").cast("long"), "text")
    sketch_fn = partial(minhash.sketch, size=similarity.shingle_words)
    fields = apply_arrow_udf(
        docs.sparkSession,
        sketch_fn,
        "shingles long, digest binary, signature binary",
        "text",
    )
    sketches = materialize(with_struct_fields(texts, fields).drop("text").distinct())
    unique_sketches = materialize(
        sketches.groupBy("digest")
        .agg(
            F.min(struct("key", "doc_id", "shingles", "signature")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("digest", "first.*", "copies")
    )
    links = materialize(_find_links(unique_sketches, texts, similarity))
    roots = connected_components(links.selectExpr("key AS a", "root AS b")).toDF(
        "key", "root"
    )
    clustered = materialize(
        unique_sketches.join(
            links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left"
        )
        .join(roots, "key", "left")
        .selectExpr(
            "digest",
            "key",
            "doc_id",
            "coalesce(root, key) AS root",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    # Materialize so that Spark can split the skewed join when one cluster is very large.
    first_docs = materialize(
        clustered.groupBy("root").agg(F.min(struct("key", "doc_id")).alias("first"))
    )
    return sketches.join(
        clustered.drop("key", "doc_id").join(first_docs, "root"), "digest"
    ).selectExpr(
        "key", "first.doc_id AS class_id", "n_links", "key = first.key AS is_first"
    )


def _find_links(
    unique_sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return partial counts of each text's ``links``, excluding exact duplicates, with a ``root`` in its cluster."""
    members = materialize(_bucket_members(unique_sketches, similarity))
    # Materialize so that Spark can split the skewed join when one row has many duplicates.
    with_pivots = materialize(
        unique_sketches.join(_assign_pivots(members), "key")
        .withColumn("places", ceil(col("shingles") / _SHINGLES_PER_SLOT))
        .select("key", "home", "copies", "places", "signature")
    )
    candidates = materialize(
        texts.select("key", "text")
        .join(with_pivots.hint("merge"), "key")
        .dropDuplicates(["key"])
    )
    placed = materialize(_assign_blocks(candidates, similarity))
    tile_members = _visits(members, placed).join(
        candidates.select("key", "signature"), "key"
    )
    pruner = minhash.SequentialPruner.at(similarity.threshold, similarity.tolerance)
    remaining_candidates = map_groups(
        tile_members,
        _TILE_KEYS,
        partial(_prune_tile, pruner),
        "low long, high long, key binary, partners binary",
    )
    with_texts = remaining_candidates.join(
        candidates.select("key", "copies", "text"), "key"
    )
    verified = map_groups(
        with_texts,
        _TILE_KEYS,
        partial(_verify_tile, similarity),
        "key binary, root binary, links long",
    )
    return verified.union(
        placed.filter("is_core").selectExpr("key", "home", "group_copies - copies")
    )


def _bucket_members(
    unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per text and LSH ``bucket``, with the bucket's ``size``. Singleton buckets are dropped."""
    band_size = minhash.band_size(similarity.threshold, similarity.tolerance)
    starts = range(1, minhash.SIGNATURE_SIZE - band_size + 2, band_size)
    bands = array(
        *(
            xxhash64(lit(start), substring("signature", start, band_size))
            for start in starts
        )
    )
    buckets = unique_sketches.select("key", explode(bands).alias("bucket"))
    shared_buckets = materialize(
        buckets.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return buckets.join(shared_buckets, "bucket")


def _assign_pivots(members: DataFrame) -> DataFrame:
    """Assign each text a pivot (``home``): the member of any of its buckets with the largest total bucket size.

    Any pivot gives the same links. This choice groups near-duplicates around their original, so they need few tiles.
    """
    ranks = materialize(
        members.groupBy("key").agg(struct(F.sum("size"), "key").alias("rank"))
    )
    bucket_pivots = materialize(
        members.join(ranks, "key").groupBy("bucket").agg(F.max("rank").alias("rank"))
    )
    return (
        members.join(bucket_pivots, "bucket")
        .groupBy("key")
        .agg(F.max("rank")["key"].alias("home"))
    )


def _assign_blocks(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text a ``group`` (the core or the rest of its neighbourhood) and a ``block`` within that group."""
    grouped = materialize(
        candidates.select("key", "home", "copies", "places")
        .join(_find_core_members(candidates, similarity), "key", "left")
        .fillna({"is_core": False})
        .withColumn(
            "group", concat("home", col("is_core").cast("string").cast("binary"))
        )
    )
    group_sizes = materialize(
        grouped.groupBy("group").agg(
            ceil(F.sum("places") / similarity.block_size).alias("blocks"),
            F.sum("copies").alias("group_copies"),
        )
    )
    return grouped.join(group_sizes, "group").withColumn(
        "block", _block_id(pmod(xxhash64("key"), col("blocks")))
    )


def _block_id(number: Column) -> Column:
    return xxhash64("group", number)


def _find_core_members(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find texts in multi-block neighbourhoods that are close enough to their pivot to skip pairwise comparison."""
    oversized = (
        candidates.groupBy("home")
        .agg(F.sum("places").alias("places"))
        .filter(f"places > {similarity.block_size}")
    )
    pivots = materialize(
        candidates.selectExpr("key AS home", "text AS home_text").join(
            oversized, "home", "left_semi"
        )
    )

    def compare_to_pivot(texts: pa.Array, pivot_texts: pa.Array) -> Fields:
        return {
            "likeness": minhash.row_similarities(
                texts, pivot_texts, similarity.shingle_words
            )
        }

    scores = apply_arrow_udf(
        candidates.sparkSession,
        compare_to_pivot,
        "likeness double",
        "text",
        "home_text",
    )
    # Stay strictly within half the allowed distance, so that rounding cannot link a pair just below the threshold.
    min_similarity = (
        (1 + similarity.threshold) / 2 + 1e-12
        if similarity.count_links
        else similarity.threshold
    )
    core = with_struct_fields(candidates.join(pivots, "home"), scores).filter(
        col("likeness") >= min_similarity
    )
    return core.selectExpr("key", "true AS is_core")


def _visits(members: DataFrame, placed: DataFrame) -> DataFrame:
    """Assign each text to every tile that pairs its block with a block of a group it shares a bucket with."""
    member_blocks = materialize(
        members.join(placed, "key").select("bucket", "key", "block", "group", "blocks")
    )
    bucket_groups = materialize(
        member_blocks.select("bucket", "group", "blocks").distinct()
    )
    cross_group = (
        member_blocks.selectExpr("bucket", "key", "block", "group AS own_group")
        .join(bucket_groups, "bucket")
        .filter("group <> own_group")
        .select("key", "block", "group", "blocks")
        .distinct()
    )
    within_group = placed.filter("NOT is_core").select(*cross_group.columns)
    return (
        cross_group.union(within_group)
        .withColumn("number", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("other", _block_id(col("number")))
        .selectExpr(
            "key",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
        )
    )


def _prune_tile(pruning: minhash.SequentialPruner, tile: pa.RecordBatch) -> Fields:
    """Return the texts still paired after pruning, by key. Bit j of ``partners`` marks a pair with output row j."""
    tile = tile.sort_by("key")
    low, high, block = (tile[name].to_numpy() for name in (*_TILE_KEYS, "block"))
    candidate_mask = np.outer(block == low, block == high)
    left, right = np.nonzero(
        np.triu(candidate_mask, 1) if low[0] == high[0] else candidate_mask
    )
    left, right = pruning.survivors(
        flat.flatten_bytes(tile["signature"])[0].reshape(len(tile), -1), left, right
    )
    pair_mask = np.zeros_like(candidate_mask)
    pair_mask[left, right] = True
    rows = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    partners = [
        bits.tobytes() for bits in np.packbits(pair_mask[rows][:, rows], axis=1)
    ]
    return {
        "low": low[rows],
        "high": high[rows],
        "key": tile["key"].take(rows),
        "partners": partners,
    }


def _verify_tile(similarity: SimilarityConfig, tile: pa.RecordBatch) -> Fields:
    """Verify a tile's pairs by exact similarity, and return each linked text's link count and component root."""
    tile = tile.sort_by("key")
    left, right = np.nonzero(
        np.unpackbits(
            flat.flatten_bytes(tile["partners"])[0].reshape(len(tile), -1), axis=1
        )
    )
    is_linked = (
        minhash.exact_similarities(tile["text"], similarity.shingle_words, left, right)
        >= similarity.threshold
    )
    sources = np.append(left[is_linked], right[is_linked])
    partners = np.append(right[is_linked], left[is_linked])
    link_counts = np.bincount(
        sources, tile["copies"].to_numpy()[partners], len(tile)
    ).astype(np.int64)
    rows = np.flatnonzero(link_counts)
    roots = _component_roots(len(tile), sources, partners)[rows]
    return {
        "key": tile["key"].take(rows),
        "root": tile["key"].take(roots),
        "links": link_counts[rows],
    }


def _component_roots(
    count: int, sources: np.ndarray, partners: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with the minimum node in its component. Edges must be given in both directions."""
    roots = np.arange(count)
    while (roots[sources] != roots[partners]).any():
        np.minimum.at(roots, sources, roots[partners])
        roots = roots[roots]
    return roots
