"""Product entity resolution for order lines whose SKU or title has changed or is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.common.components import connected_components
from tillbook.common.running import running_max, with_running_aggregates
from tillbook.common.scratch import materialize
from tillbook.functions import dates
from tillbook.functions.columns import named_exprs, sum_columns
from tillbook.operators.lines import LABEL_COLUMNS
from tillbook.operators.reports import WEEK_KEY

_SKU_KEY = ["store", "sku"]
_TITLE_KEY = ["store", "product_title", "variant_title"]


def _get_distinct_labels(lines: DataFrame) -> DataFrame:
    """Return each store's distinct combinations of SKU and titles. The latest sold has the lowest ``staleness``."""
    return materialize(
        lines.groupBy("store", *LABEL_COLUMNS).agg(
            *named_exprs(
                line_count="count(*)",
                first_week="min(week)",
                last_week="max(week)",
                staleness="-unix_micros(max(created_ts))",
            )
        )
    )


def build_label_history(lines: DataFrame) -> DataFrame:
    """List the product and variant title pairs of SKUs that have had several, flagging the latest as current."""
    labels = _get_distinct_labels(lines.filter("sku <> ''"))
    recency = "struct(staleness, product_title, variant_title)"
    relabelled_skus = (
        labels.groupBy(*_SKU_KEY)
        .agg(*named_exprs(pairs="count(*)", latest=f"min({recency})"))
        .filter("pairs > 1")
    )
    return (
        labels.join(materialize(relabelled_skus), _SKU_KEY)
        .select("*", *named_exprs(is_current=f"{recency} = latest"))
        .drop("staleness", "pairs", "latest")
    )


def _resolve_sku_groups(labels: DataFrame) -> DataFrame:
    """Map each SKU to its group's smallest SKU, size and latest labels.

    SKUs that share titles each get an edge to the smallest of them, which connects them without generating all pairs.
    """
    titled_skus = labels.filter("sku <> '' AND product_title <> ''")
    hubs = (
        titled_skus.groupBy(*_TITLE_KEY)
        .agg(*named_exprs(a="min(sku)", skus="count(*)"))
        .filter("skus > 1")
    )
    components = connected_components(
        titled_skus.join(materialize(hubs), _TITLE_KEY).withColumnRenamed("sku", "b"),
        ["store"],
    )
    members = materialize(
        labels.groupBy(*_SKU_KEY)
        .agg(*named_exprs(latest="min(struct(staleness, sku, product_title))"))
        .join(components.withColumnRenamed("node", "sku"), _SKU_KEY, "left")
        .selectExpr(*_SKU_KEY, "latest", "coalesce(root, sku) AS root")
    )
    groups = members.groupBy("store", "root").agg(
        *named_exprs(
            group_sku="min(sku)",
            group_size="count(*)",
            latest_sku="min(latest).sku",
            latest_title="min(latest).product_title",
        )
    )
    return members.join(materialize(groups), ["store", "root"]).drop("root", "latest")


def build_identity_groups(lines: DataFrame) -> DataFrame:
    """Group each store's SKUs into connected components linked by shared titles."""
    return _resolve_sku_groups(_get_distinct_labels(lines.filter("sku <> ''"))).select(
        *_SKU_KEY, "group_sku", "group_size"
    )


def build_unified_weekly_detail(lines: DataFrame) -> DataFrame:
    """Aggregate weekly orders, net units and net sales per SKU group, labelled with its latest SKU and title."""
    return (
        lines.join(_resolve_sku_groups(_get_distinct_labels(lines)), _SKU_KEY)
        .groupBy(*WEEK_KEY, "group_sku", "latest_sku", "latest_title")
        .agg(
            *named_exprs(order_count="count(DISTINCT order_id)"),
            *sum_columns("net_quantity", "estimated_net_line_sales"),
        )
    )


def impute_missing_skus(lines: DataFrame) -> DataFrame:
    """For each line without a SKU, propose the SKU last sold under the same titles as of that line's timestamp.

    The as-of join uses a running maximum over each product's sales, which avoids joining a line to all earlier ones.
    """
    as_of_key = [*_TITLE_KEY, "created_ts"]
    sale_lines = materialize(
        lines.select(*as_of_key, "sku", "order_id", "line_item_id")
    )
    sku_history = sale_lines.filter("product_title <> ''").groupBy(*as_of_key)
    sku_history = sku_history.agg(
        *named_exprs(code="min(nullif(sku, ''))", is_wanted="bool_or(sku = '')")
    )
    last_known_sku = running_max("if(code IS NULL, NULL, struct(created_ts, code))")
    donors = with_running_aggregates(
        materialize(sku_history), _TITLE_KEY, ["created_ts"], donor=last_known_sku
    ).filter("is_wanted")
    return (
        sale_lines.filter("sku = ''")
        .join(donors, as_of_key, "left")
        .select(
            *("store", "order_id", "line_item_id", "product_title", "variant_title"),
            *named_exprs(
                proposed_sku="donor.code",
                donor_age_seconds=dates.seconds_between(
                    "donor.created_ts", "created_ts"
                ),
            ),
        )
    )
