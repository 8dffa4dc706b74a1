"""Read and parse downloaded order pages (``{"orders": [...]}`` bodies) from table rows or landed files."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, lit

from tillbook.common.files import HadoopFileSystem
from tillbook.common.frames import create_local_df, union_all
from tillbook.functions.columns import named_exprs
from tillbook.functions.values import has_valid_sentinel, wrap_json_with_sentinel
from tillbook.schemas import ORDER, array_of_structs

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_PAGE = {"orders": array_of_structs(ORDER), "_seal": "STRING"}


class PageContent(NamedTuple):
    """Documents parsed from valid pages, and the corrupt pages with their ``raw_text``."""

    documents: DataFrame
    corrupt_pages: DataFrame


def filter_page_responses(responses: DataFrame) -> DataFrame:
    """Keep only HTTP 200 responses. Throttled and failed requests contain no orders."""
    return responses.filter("http_status = 200")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``orders``, setting ``is_corrupt`` unless it is a single JSON object matching the schema.

    Trailing content, including a second page, makes a page corrupt. JSON numbers are read as their literal text.
    """
    wrapped_json = expr(
        f"""concat('{{"entries":', {wrap_json_with_sentinel("body")}, '}}')"""
    )
    is_valid = f"""_parsed.malformed IS NULL
        AND get(_parsed.entries, 0) IS NOT NULL
        AND {has_valid_sentinel("_parsed.entries", "body")}"""
    return (
        pages.withColumn(
            "_parsed",
            from_json(
                wrapped_json,
                f"entries {array_of_structs(_PAGE)}, malformed STRING",
                _STRICT_JSON_OPTIONS,
            ),
        )
        .select("*", *named_exprs(is_corrupt=f"NOT ({is_valid})"))
        .select(
            "*", *named_exprs(orders="if(is_corrupt, NULL, _parsed.entries[0].orders)")
        )
        .drop("_parsed")
    )


def explode_pages(pages: DataFrame) -> DataFrame:
    """Return one row per document and one per corrupt page, so that both come from a single parse.

    Other page columns are preserved. Write or cache the result before passing it to ``split_page_content``.
    """
    metadata_cols = [column for column in pages.columns if column != "body"]
    return (
        parse_pages(pages)
        .selectExpr(
            *metadata_cols,
            "is_corrupt",
            "if(is_corrupt, body, NULL) AS raw_text",
            "orders",
        )
        .selectExpr(
            *metadata_cols,
            "is_corrupt",
            "raw_text",
            "inline(if(is_corrupt, array(NULL), orders))",
        )
    )


def split_page_content(exploded_df: DataFrame) -> PageContent:
    """Split the output of ``explode_pages`` into documents and corrupt pages."""
    return PageContent(
        documents=exploded_df.filter("NOT is_corrupt").drop("is_corrupt", "raw_text"),
        corrupt_pages=exploded_df.filter("is_corrupt").drop("is_corrupt", *ORDER),
    )


def land_pages(pages: DataFrame, path: str) -> None:
    """Write page bodies as JSON Lines files to a new ``path/store=<name>/`` partition for each store.

    Many pages share one splittable file. Line breaks are replaced with tabs. JSON allows both between
    values and forbids both inside strings, so the replacement does not change a page's validity.
    """
    single_line_body = r"replace(replace(coalesce(body, ''), '\r', '\t'), '\n', '\t')"
    pages.select("store", *named_exprs(value=single_line_body)).write.partitionBy(
        "store"
    ).text(path)


def read_landed_pages(
    spark: SparkSession, path: str, page_per_file: bool = False
) -> DataFrame:
    """Read pages from ``path/store=<name>/``: one per line, or one per file if ``page_per_file`` is set."""
    if not any(
        name.startswith("store=")
        for name in HadoopFileSystem(spark, path).names_in(path, missing_ok=False)
    ):
        return create_local_df(
            spark, [], "store STRING, source_file STRING, body STRING"
        )
    raw_df = spark.read.schema("value STRING, store STRING").text(
        path, wholetext=page_per_file
    )
    return raw_df.select(
        *named_exprs(
            store="coalesce(store, '')", source_file="_metadata.file_path", body="value"
        )
    )


def read_store_folders(
    spark: SparkSession, store_paths: Mapping[str, str], page_per_file: bool = False
) -> DataFrame:
    """Read pages like ``read_landed_pages``, but from an arbitrary directory for each store."""
    return union_all(
        spark.read.text(path, wholetext=page_per_file).select(
            lit(store).alias("store"),
            *named_exprs(source_file="_metadata.file_path", body="value"),
        )
        for store, path in store_paths.items()
    )
