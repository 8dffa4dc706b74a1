"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored
slot by slot, one bit per language, so three lookups and two ANDs give the bitmask of all languages that contain
an n-gram, regardless of the number of languages. A text's filter hits are counted per language, each count is
corrected for that filter's false positive rate, and the language with the highest count is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize, scratch_scope
from tillbook.llm import flat
from tillbook.llm.documents import with_struct_fields
from tillbook.llm.flat import Words
from tillbook.llm.workers import Fields, map_slices, apply_arrow_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (2, 3, 4)
_SLOT_BITS = 20
_NUM_HASHES = 3
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages``. Bit j of row i of ``masks`` is slot i of the filter for language j."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def holding(
        cls, languages: tuple[str, ...], lang_ids: np.ndarray, ngram_hashes: np.ndarray
    ) -> LanguageFilters:
        """Build the filters by inserting each ``ngram_hashes[i]`` into the filter for language ``lang_ids[i]``."""
        masks = np.zeros((1 << _SLOT_BITS, (len(languages) + 7) // 8), np.uint8)
        for slots in _slots(ngram_hashes):
            np.bitwise_or.at(
                masks, (slots, lang_ids // 8), (1 << lang_ids % 8).astype(np.uint8)
            )
        return cls(languages, masks)

    @cached_property
    def false_positive_rates(self) -> list[float]:
        """The false positive rate of each language's filter."""
        return [
            _is_bit_set(self.masks, lang_id).mean() ** _NUM_HASHES
            for lang_id in range(len(self.languages))
        ]

    def lookup(self, ngram_hashes: np.ndarray) -> np.ndarray:
        """Return the bitmask of matching languages for each n-gram."""
        return np.bitwise_and.reduce(
            [self.masks.take(slots, axis=0) for slots in _slots(ngram_hashes)]
        )

    def predict(self, texts: pa.Array) -> Fields:
        """Return each text's most likely language, scored by its share of the corrected hit counts."""
        words = Words.of(texts)
        word_ids, vocab = words.numbered()
        ngram_hashes, ngram_word_ids = _letter_ngrams(vocab)
        masks = self.lookup(ngram_hashes)

        def count_per_text(selected_word_ids: np.ndarray) -> np.ndarray:
            return flat.segment_sums(
                np.bincount(selected_word_ids, minlength=len(vocab))[word_ids],
                words.bounds,
            )

        totals = count_per_text(ngram_word_ids)
        # The last column represents UNDETERMINED and stays 0, so argmax selects it only if there are no languages.
        counts = np.zeros((len(texts), len(self.languages) + 1))
        for lang_id, fp_rate in enumerate(self.false_positive_rates):
            hits = count_per_text(ngram_word_ids[_is_bit_set(masks, lang_id)])
            counts[:, lang_id] = np.maximum(hits - fp_rate * totals, 0) / (1 - fp_rate)
        predicted_ids = np.where(totals > 0, counts.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(predicted_ids),
            "score": counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1),
        }


def fit_language_filters(
    examples: DataFrame, min_share: float = 1e-5, min_ratio: float = 0.25
) -> LanguageFilters:
    """Fit filters on the ``text`` of all rows with a non-null ``lang``.

    An n-gram is typical of a language if it makes up at least ``min_share`` of that language's n-grams, and is at least
    ``min_ratio`` times as frequent there as in any other. This keeps quotations and label noise from saturating the
    filters as the corpus grows, and caps each filter at ``1 / min_share`` n-grams. The model takes 128 KiB per
    language. Languages whose examples contain no letters are skipped.
    """
    spark = examples.sparkSession
    labelled = examples.filter(col("lang").isNotNull()).select("lang", "text")
    with scratch_scope():
        counts = materialize(
            map_slices(labelled, _count_ngrams, "lang string, gram long, count long")
            .groupBy("gram", "lang")
            .agg(F.sum("count").alias("count"))
        )
        totals = (
            counts.groupBy("lang")
            .agg(F.sum("count").alias("total"))
            .orderBy(desc("total"), "lang")
        )
        lang_rows = totals.take(MAX_LANGUAGES + 1)
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
        languages = create_local_df(
            spark,
            [(*row, lang_id) for lang_id, row in enumerate(lang_rows)],
            "lang string, total long, number int",
        )
        ngrams = (
            counts.join(broadcast(languages), "lang")
            .withColumn("share", col("count") / col("total"))
            .filter(col("share") >= min_share)
            .withColumn("top_share", F.max("share").over(Window.partitionBy("gram")))
            .filter(col("share") >= min_ratio * col("top_share"))
            .select("number", "gram")
            .toArrow()
        )
    lang_names = tuple(row.lang for row in lang_rows)
    return LanguageFilters.holding(
        lang_names,
        ngrams["number"].to_numpy(),
        ngrams["gram"].to_numpy().view(np.uint64),
    )


def with_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on ``text``. Requires no shuffle.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if no language was fitted.
    Ties, such as for a script not seen in training, resolve to the language with the most training text.
    """
    spark = docs.sparkSession
    filters_bc = spark.sparkContext.broadcast(filters)
    return with_struct_fields(
        docs,
        apply_arrow_udf(
            spark,
            lambda texts: filters_bc.value.predict(texts),
            "lang_pred string, score double",
            "text",
        ),
    )


def _count_ngrams(examples: pa.RecordBatch) -> Fields:
    """Count n-gram occurrences per language, extracting n-grams only once per distinct word."""
    batches = []
    for lang in examples["lang"].unique():
        word_ids, vocab = Words.of(
            examples["text"].filter(pc.equal(examples["lang"], lang))
        ).numbered()
        ngram_hashes, ngram_word_ids = _letter_ngrams(vocab)
        encoded = pa.array(ngram_hashes.view(np.int64)).dictionary_encode()
        counts = np.bincount(
            encoded.indices.to_numpy(), np.bincount(word_ids)[ngram_word_ids]
        ).astype(np.int64)
        batches.append(
            pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": encoded.dictionary,
                    "count": counts,
                }
            )
        )
    return dict(zip(batches[0].column_names, pa.concat_batches(batches).columns))


def _letter_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of each lowercased, space-padded run of letters, and each n-gram's word index."""
    joined_text = (
        b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
    char_word_ids = np.cumsum(code_points == _SPACE, dtype=np.int32) - 1
    is_letter = _letter_mask()[code_points]
    char_hashes = flat.mix64(np.where(is_letter, code_points, _SPACE).astype(np.uint64))
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    )
    ngram_hashes, ngram_word_ids = [], []
    for size in _NGRAM_SIZES:
        starts = flat.concat_ranges(
            run_starts - 1, np.maximum(run_ends - run_starts + 3 - size, 0)
        )
        ngram_hashes.append(flat.ngram_hashes(char_hashes, size)[starts])
        ngram_word_ids.append(char_word_ids[starts])
    return np.concatenate(ngram_hashes), np.concatenate(ngram_word_ids)


@cache
def _letter_mask() -> np.ndarray:
    """Return a boolean lookup table marking the Unicode code points that are letters."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    """Return each n-gram's filter slots, taken from disjoint bit fields of its hash."""
    return [
        (hashes.view(np.int64) >> probe * _SLOT_BITS) & ((1 << _SLOT_BITS) - 1)
        for probe in range(_NUM_HASHES)
    ]


def _is_bit_set(masks: np.ndarray, bit_index: int) -> np.ndarray:
    return masks[:, bit_index // 8] & (1 << bit_index % 8) != 0
