"""BPE encoding and decoding for DataFrames. No shuffle is required.

``tokenizer_path`` is a driver-local path or a URI to a byte-level BPE file in the JSON format of the
``tokenizers`` library. The file's contents are broadcast, so executors do not need access to it.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.common.files import HadoopFileSystem
from tillbook.llm.codec import Codec, codec_of
from tillbook.llm.documents import with_struct_fields
from tillbook.llm.workers import Fields, apply_arrow_udf

_MAX_TOKENIZER_BYTES = 64 << 20


def broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    """Broadcast a tokenizer file and return a codec getter for tasks. Unsupported files fail fast on the driver."""
    content = (
        HadoopFileSystem(spark, tokenizer_path).read(tokenizer_path)
        if "://" in tokenizer_path
        else Path(tokenizer_path).read_bytes()
    )
    if len(content) > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_path} is too large to be a tokenizer file")
    codec_of(content.decode())
    broadcast_json = spark.sparkContext.broadcast(content.decode())
    return lambda: codec_of(broadcast_json.value)


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, recognizing special tokens. Null or empty text yields no IDs."""
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> Fields:
        return {"ids": _encode_to_list_array(get_codec(), texts)}

    return with_struct_fields(
        docs, apply_arrow_udf(docs.sparkSession, encode_batch, "ids array<int>", "text")
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, keeping special tokens. Nulls and unknown IDs are skipped."""
    get_codec = broadcast_codec(df.sparkSession, tokenizer_path)

    def decode_batch(ids: pa.Array) -> Fields:
        return {"decoded": get_codec().decode(ids)}

    return with_struct_fields(
        df, apply_arrow_udf(df.sparkSession, decode_batch, "decoded string", "ids")
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in a single pass to show what the tokenizer preserves of each text."""
    get_codec = broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> Fields:
        ids = _encode_to_list_array(get_codec(), texts)
        return {"ids": ids, "decoded": get_codec().decode(ids)}

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            docs.sparkSession,
            round_trip_batch,
            "ids array<int>, decoded string",
            "text",
        ),
    )


def _encode_to_list_array(codec: Codec, texts: pa.Array) -> pa.Array:
    ids, offsets = codec.encode(texts)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
