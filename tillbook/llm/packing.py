"""Pack documents into training sequences by concatenating them and splitting at a fixed length.

The first pass tokenizes and records each document's offset within its partition. A prefix sum over the partition
totals then gives each document's offset in a global token stream, which the second pass splits. Tokens are never
shuffled, and only the final sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tillbook.common.frames import create_local_df
from tillbook.common.scratch import materialize
from tillbook.llm import flat
from tillbook.llm.bpe import broadcast_codec
from tillbook.llm.codec import ID_TYPE
from tillbook.llm.documents import let
from tillbook.llm.workers import prepare_workers, slice_batches

_ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Return one row per *piece*, the part of a document that falls into one sequence of ``length`` tokens.

    - ``doc_id`` and ``doc_tokens``: the document id and its token count, including the trailing ``end_id``;
    - ``start`` and ``length``: the piece's token offset within the document, and its token count;
    - ``sequence_id`` and ``offset``: the piece's sequence and position in it. Both are zero-based, without gaps;
    - ``ids``: the piece's token ids, as little-endian unsigned 32-bit integers.

    Every input row is packed, including duplicates, and other columns are dropped. A null or empty text yields only
    ``end_id``. Documents are concatenated in input partition order. That order is materialized with the tokens,
    so task retries cannot change it.
    """
    if length < 1:
        raise ValueError("length must be positive")
    tokens = materialize(_tokenize_documents(docs, tokenizer, end_id))
    # Safe to collect: one row per input partition is less than Spark itself keeps for each task.
    totals = sorted(tokens.groupBy("part").agg(F.sum("doc_tokens")).collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    joined = tokens.join(
        broadcast(
            create_local_df(docs.sparkSession, list(offsets), "part int, base long")
        ),
        "part",
    )
    pieces = let(
        col("ids"),
        lambda ids: _split_into_pieces(ids, col("base") + col("place"), length),
    )
    return joined.select("doc_id", "doc_tokens", inline(pieces))


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Group ``pack_documents`` output into one row per sequence with ``ids``, unpadded ``n_tokens`` and ``boundaries``.

    Each boundary holds a piece's ``offset``, ``length``, ``doc_id`` and ``start``, as needed to build an attention
    mask. A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    boundary_cols = ("offset", "length", "doc_id", "start")
    sorted_pieces = sort_array(collect_list(struct(*boundary_cols, "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(length - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array([pad_id], ID_TYPE).tobytes().hex()), pad_length)
    )
    return sequences.select(
        "sequence_id",
        concat(
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)),
            padding,
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )


def _tokenize_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Return each document's token ids, partition id (``part``) and token offset within the partition (``place``)."""
    prepare_workers(docs.sparkSession)
    get_codec = broadcast_codec(docs.sparkSession, tokenizer)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches):
            ids, bounds = get_codec().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": token_offset + bounds[:-1],
                    "doc_tokens": np.diff(bounds),
                    "ids": flat.to_binary_array(ids, bounds * _ID_BYTES).cast(
                        pa.binary()
                    ),
                }
            )
            token_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, part int, place long, doc_tokens long, ids binary",
    )


def _split_into_pieces(ids: Column, doc_start: Column, length: int) -> Column:
    """Split a document at sequence boundaries, given its offset ``doc_start`` in the global token stream."""
    doc_end = doc_start + col("doc_tokens")

    def build_piece(seq_id: Column) -> Column:
        global_start = greatest(doc_start, seq_id * length)
        global_end = least(doc_end, (seq_id + 1) * length)
        start = global_start - doc_start
        size = global_end - global_start
        return struct(
            start.alias("start"),
            size.alias("length"),
            seq_id.alias("sequence_id"),
            (global_start - seq_id * length).alias("offset"),
            substring(
                ids, (start * _ID_BYTES + 1).cast("int"), (size * _ID_BYTES).cast("int")
            ).alias("ids"),
        )

    first_seq_id, last_seq_id = (
        call_function("div", offset, lit(length)) for offset in (doc_start, doc_end - 1)
    )
    return transform(sequence(first_seq_id, last_seq_id), build_piece)
