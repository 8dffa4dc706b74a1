"""Shared helpers for corpus operators: building document keys and joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    lpad,
    regexp_extract_all,
    struct,
    transform,
    unhex,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SIGN_BIT = -(1 << 63)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_into_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalizing them."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def document_key() -> Column:
    """Build a 12-byte document key that sorts in ``doc_id`` order: the ID followed by a checksum of the text."""
    unsigned_id = coalesce(
        col("doc_id").cast("long").bitwiseXOR(_SIGN_BIT), lit(-1).cast("long")
    )
    checksum = crc32(text_or_empty().cast("binary"))
    return unhex(
        concat(lpad(F.hex(unsigned_id), 16, "0"), lpad(F.hex(checksum), 8, "0"))
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Compute a struct once per row, and add each of its fields as a column."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, fields)
    return struct_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_findings(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Column | dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns that ``derive_columns`` returns as a dict or struct.

    ``results`` must have at most one row per join ``key`` (default: ``document_key``). ``derive_columns`` receives
    the matching row as a struct, or null if there is none. Text is shuffled only if it is used downstream.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    result_structs = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    keyed_docs = docs.withColumn(key_col, document_key() if key is None else key)
    # Force a sort-merge join, never a broadcast: results grow with the corpus and are far larger in memory than on disk.
    joined_df = keyed_docs.join(result_structs.hint("merge"), key_col, "left")
    derived = derive_columns(col(result_col))
    enriched_df = (
        joined_df.withColumns(derived)
        if isinstance(derived, dict)
        else with_struct_fields(joined_df, derived)
    )
    return enriched_df.drop(key_col, result_col)


def rewrite_text(
    docs: DataFrame, rewrite: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that rewrites ``text``, and return only the original columns of ``docs``.

    The other columns keep their values even if the operator adds a column of the same name. The exception is
    ``n_chars``, which is recomputed if present.
    """
    temp_names = [f"c{index}" for index in range(len(docs.columns))]
    input_cols = dict(zip(docs.columns, map(col, temp_names)))
    rewritten_df = rewrite(
        docs.toDF(*temp_names).withColumns(
            {"doc_id": input_cols["doc_id"], "text": input_cols["text"]}
        )
    )
    updated_cols = {"text": col("text")}
    if "n_chars" in input_cols:
        updated_cols["n_chars"] = length("text").cast(docs.schema["n_chars"].dataType)
    return rewritten_df.select(
        *(
            updated_cols.get(name, col(temp_name)).alias(name)
            for name, temp_name in zip(docs.columns, temp_names)
        )
    )
