"""Data quality checks for paginated downloads. A pull is one store's sequence of cursor-linked pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook import schemas
from tillbook.common.scratch import materialize
from tillbook.functions.columns import named_exprs
from tillbook.functions.lists import flatten_null_safe, list_size, coalesce_to_empty
from tillbook.sources.pages import filter_page_responses, parse_pages

PULL_KEY = ["store", "pull_id"]

# HTTP status codes that trigger a download retry.
RATE_LIMITED = 429
SERVER_ERRORS = (500, 502, 503, 504)

# Maps each object level in a page to its parent level, the JSON key of its array, and its declared fields.
_OBJECT_LEVELS = {
    "order": ("page", "orders", schemas.ORDER),
    "line_item": ("order", "line_items", schemas.LINE_ITEM),
    "refund": ("order", "refunds", schemas.REFUND),
    "transaction": ("refund", "transactions", schemas.TRANSACTION),
    "refund_line_item": ("refund", "refund_line_items", schemas.REFUND_LINE_ITEM),
}


def check_pull_completeness(responses: DataFrame) -> DataFrame:
    """Check whether each pull has a first page and a page for every referenced cursor."""
    cursor_refs = """array(
        named_struct('token', CAST(NULL AS STRING), 'arrived', false),
        named_struct('token', if(http_status = 200, next_token, NULL), 'arrived', false),
        named_struct('token', if(http_status = 200, page_token, NULL), 'arrived', http_status = 200))"""
    return (
        responses.selectExpr(*PULL_KEY, f"inline({cursor_refs})")
        .groupBy(*PULL_KEY, "token")
        .agg(*named_exprs(arrived="bool_or(arrived)"))
        .groupBy(*PULL_KEY)
        .agg(*named_exprs(is_complete="bool_and(arrived)"))
    )


def summarise_fetch_health(responses: DataFrame) -> DataFrame:
    """Count each store's pulls, incomplete pulls, responses by outcome, corrupt pages and documents.

    Responses are deduplicated after parsing to avoid shuffling their bodies.
    """
    pull_counts = (
        check_pull_completeness(responses)
        .groupBy("store")
        .agg(
            *named_exprs(pulls="count(*)", incomplete_pulls="count_if(NOT is_complete)")
        )
    )
    response_stats = (
        parse_pages(responses)
        .select(
            "store",
            "response_id",
            "attempt",
            "http_status",
            "is_corrupt",
            *named_exprs(documents=list_size("orders")),
        )
        .distinct()
        .groupBy("store")
        .agg(
            *named_exprs(
                responses="count(*)",
                ok_pages="count_if(http_status = 200)",
                rate_limited=f"count_if(http_status = {RATE_LIMITED})",
                server_errors=f"count_if(http_status IN {SERVER_ERRORS})",
                other_responses=f"count_if(http_status NOT IN {(200, RATE_LIMITED, *SERVER_ERRORS)})",
                corrupt_pages="count_if(http_status = 200 AND is_corrupt)",
                documents="sum(if(http_status = 200, documents, 0))",
                max_attempt="max(attempt)",
            )
        )
    )
    return pull_counts.join(response_stats, "store")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report each key and JSON type per object level in valid pages, when it was seen, and whether it is in the schema.

    Keys are counted per response and divided by its number of copies to avoid shuffling response bodies.
    """
    pages = filter_page_responses(responses)
    copy_counts = pages.groupBy("response_id", "store", "fetched_at").agg(
        *named_exprs(copies="count(*)")
    )
    json_type = """CASE left(schema_of_variant(value), 3)
        WHEN 'VOI' THEN 'null' WHEN 'BOO' THEN 'boolean' WHEN 'STR' THEN 'string'
        WHEN 'ARR' THEN 'array' WHEN 'OBJ' THEN 'object' ELSE 'number'
    END"""
    is_declared = " OR ".join(
        f"(object_level = '{level}' AND key_name IN {tuple(fields)})"
        for level, (_, _, fields) in _OBJECT_LEVELS.items()
    )
    return (
        _explode_page_objects(pages)
        .selectExpr(
            "response_id", "object_level", "explode(object) AS (key_name, value)"
        )
        .groupBy(
            "response_id", "object_level", "key_name", *named_exprs(json_type=json_type)
        )
        .count()
        .join(copy_counts, "response_id")
        .groupBy("object_level", "key_name", "json_type")
        .agg(
            *named_exprs(
                occurrences="sum(count DIV copies)",
                store_count="count(DISTINCT store)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
                is_declared=f"({is_declared})",
            )
        )
    )


def _explode_page_objects(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per JSON object, represented as a map of keys to VARIANT values."""
    objects = parse_pages(pages).selectExpr(
        "response_id",
        "array(CAST(try_parse_json(if(is_corrupt, NULL, body)) AS MAP<STRING, VARIANT>)) AS page_objects",
    )
    for level, (parent, key, _) in _OBJECT_LEVELS.items():
        child_arrays = f"transform({parent}_objects, holder -> CAST(holder['{key}'] AS ARRAY<MAP<STRING, VARIANT>>))"
        objects = objects.selectExpr(
            "*", f"{flatten_null_safe(child_arrays)} AS {level}_objects"
        )
    stack_args = ", ".join(f"'{level}', {level}_objects" for level in _OBJECT_LEVELS)
    return objects.selectExpr(
        "response_id",
        f"stack({len(_OBJECT_LEVELS)}, {stack_args}) AS (object_level, objects)",
    ).selectExpr(
        "response_id",
        "object_level",
        f"explode({coalesce_to_empty('objects')}) AS object",
    )


def resolve_cursor_chains(responses: DataFrame) -> DataFrame:
    """Number each pull's pages by following cursors from the first page; unreachable pages get null.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n pages takes log2(n)
    iterations of page-level joins, and no pull is ever collected into a single task.
    """
    pages = materialize(
        filter_page_responses(responses)
        .groupBy(*PULL_KEY, "page_token")
        .agg(
            *named_exprs(
                response_id="max(response_id)",
                next_token="max_by(next_token, response_id)",
            )
        )
    )
    max_pages = (
        pages.groupBy(*PULL_KEY).count().selectExpr("max(count)").first()[0] or 1
    )
    next_pages = pages.selectExpr(
        *PULL_KEY, "page_token AS next_token", "response_id AS ahead"
    )
    pointers = pages.join(next_pages, [*PULL_KEY, "next_token"]).select(
        "response_id", "ahead"
    )
    numbered_pages = pages.filter("page_token IS NULL").selectExpr(
        "response_id", "1L AS page_number"
    )
    for iteration in range((max_pages - 1).bit_length()):
        pointers = materialize(pointers)
        numbered_pages = _propagate_page_numbers(numbered_pages, pointers, 2**iteration)
        next_hops = pointers.toDF("ahead", "further")
        pointers = pointers.join(next_hops, "ahead").selectExpr(
            "response_id", "further AS ahead"
        )
    chains = materialize(pages.join(numbered_pages, "response_id", "left"))
    chain_status = chains.groupBy(*PULL_KEY).agg(
        *named_exprs(
            chain_complete="bool_or(page_number IS NOT NULL AND next_token IS NULL)"
        )
    )
    return chains.join(materialize(chain_status), PULL_KEY).select(
        *PULL_KEY, "page_token", "response_id", "page_number", "chain_complete"
    )


def _propagate_page_numbers(
    numbered_pages: DataFrame, pointers: DataFrame, distance: int
) -> DataFrame:
    """Extend the numbering to pages ``distance`` hops ahead. Pages in a cycle keep their lowest number."""
    stack_expr = f"stack(2, response_id, page_number, ahead, page_number + {distance}) AS (response_id, page_number)"
    return (
        numbered_pages.join(pointers, "response_id", "left")
        .selectExpr(stack_expr)
        .filter("response_id IS NOT NULL")
        .groupBy("response_id")
        .agg(*named_exprs(page_number="min(page_number)"))
    )
