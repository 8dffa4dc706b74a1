"""FracMinHash document sketches (Irber et al., 2022), implemented with built-in Spark functions only.

A sketch retains every shingle hash in the lowest ``fraction`` of the hash space. Unlike a fixed-size sketch, it
grows with the text, and a shingle is sampled independently of its context. The sketch of an excerpt is therefore
a subset of the sketch of its source, and the union of two sketches is the sketch of both texts.
A short text with no hash under the threshold gets a fallback hash, which is checked against the full other text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    array_union,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillbook.common.scratch import materialize
from tillbook.llm.documents import (
    document_key,
    let,
    text_or_empty,
    join_findings,
    split_into_words,
)


@dataclass(frozen=True)
class Sketcher:
    """Builds FracMinHash sketches. Only sketches built with the same settings can be compared or merged."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.fraction <= 1 and self.shingle_words > 0):
            raise ValueError(f"out of range: {self}")

    @property
    def largest_hash(self) -> int:
        """The inclusive sampling threshold in the 63-bit hash space."""
        return int(self.fraction * 2**63) - 1

    def sketch(self, text: Column) -> Column:
        """Return the sampled shingle hashes of a text, deduplicated and sorted in ascending order.

        A text shorter than a shingle is treated as one shingle. If no hash is under the threshold, the minimum hash
        is used as a fallback so short texts stay distinguishable. Null, empty or blank text yields an empty sketch.
        """
        return let(self.hashes(text), self._kept)

    def hashes(self, text: Column) -> Column:
        """Return the hash of every shingle in a text, before sampling."""

        def hash_shingles(words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(words) - self.shingle_words + 1, lit(1))
            )
            shingle_hashes = transform(
                starts,
                lambda start: shiftrightunsigned(
                    xxhash64(F.slice(words, start, self.shingle_words)), 1
                ),
            )
            return when(size(words) > 0, shingle_hashes).otherwise(array())

        return let(split_into_words(text), hash_shingles)

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into a sketch of the union of their texts' shingles."""
        return let(concat(left, right), self._kept)

    def _kept(self, hashes: Column) -> Column:
        def filter_hashes(threshold: Column) -> Column:
            return sort_array(
                array_distinct(F.filter(hashes, lambda value: value <= threshold))
            )

        return let(greatest(lit(self.largest_hash), array_min(hashes)), filter_hashes)


def estimate_containment(
    query: Column,
    reference: Column,
    text: Column | None = None,
    sketcher: Sketcher = Sketcher(),
) -> Column:
    """Estimate the fraction of query shingles present in the reference, from sketches built by ``sketcher``.

    A regular sketch never contains a fallback hash, so fallbacks are checked against all shingles of ``text``, the
    source text of ``reference``. An excerpt of at least one shingle is then always fully contained. Without ``text``,
    the containment of a fallback in a regular sketch is null (unknown), and two fallbacks are only tested for
    equality. With default settings, 34% of 12-word texts use a fallback, 12% at 20 words and 0.2% at 50.

    An empty sketch is considered contained only in another empty sketch.
    """
    containment = try_divide(
        array_size(array_intersect(query, reference)), array_size(query)
    )
    containment = coalesce(containment, (array_size(reference) == 0).cast("double"))
    is_fallback = get(query, 0) > sketcher.largest_hash
    if text is None:
        return when(
            is_fallback & (get(reference, 0) <= sketcher.largest_hash), None
        ).otherwise(containment)
    return when(
        is_fallback, arrays_overlap(query, sketcher.hashes(text)).cast("double")
    ).otherwise(containment)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches. Two empty sketches score 1."""
    similarity = try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )
    return coalesce(similarity, lit(1.0))


def with_sketches(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``. No shuffle is required."""
    return docs.withColumn("sketch", sketcher.sketch(text_or_empty()))


def corpus_sketch(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Return the merged sketch of all texts as one row per ``hash``, since it may be too large for a single row."""
    return docs.select(
        explode(sketcher.sketch(text_or_empty())).alias("hash")
    ).distinct()


def with_containment_in(
    docs: DataFrame,
    corpus: DataFrame,
    sketcher: Sketcher = Sketcher(),
    texts: DataFrame | None = None,
) -> DataFrame:
    """Add ``containment``: the estimated fraction of each text's shingles present in a ``corpus_sketch``.

    Texts with no words score 0. A fallback hash missing from the sketch is checked against all shingles of
    ``texts``, the corpus documents. If ``texts`` is omitted, its containment is null (unknown).
    """
    is_fallback = col("hash") > sketcher.largest_hash
    keyed_docs = docs.select(document_key().alias("key"), "text")
    query_hashes = keyed_docs.select(
        "key", explode(sketcher.sketch(text_or_empty())).alias("hash")
    )
    corpus_hashes = corpus.select("hash")
    if texts is None:
        unmatched_score = when(~is_fallback, 0.0)
    else:
        query_hashes = materialize(query_hashes)
        unmatched_score = lit(0.0)
        all_hashes = texts.select(
            explode(sketcher.hashes(text_or_empty())).alias("hash")
        )
        corpus_hashes = corpus_hashes.union(
            all_hashes.join(query_hashes.filter(is_fallback), "hash", "left_semi")
        )
    # Materialize so that Spark can split skewed join partitions when one hash is very common.
    corpus_hashes = materialize(corpus_hashes.distinct()).withColumn("known", lit(1.0))
    scores = (
        query_hashes.join(corpus_hashes, "hash", "left")
        .groupBy("key")
        .agg(avg(coalesce("known", unmatched_score)).alias("share"))
    )
    return join_findings(
        docs,
        materialize(scores),
        lambda result: {
            "containment": when(result.isNull(), 0.0).otherwise(result["share"])
        },
    )
