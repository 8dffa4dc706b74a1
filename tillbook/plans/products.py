"""Product queries: sales, pricing, catalogue quality and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.common.frames import cast_decimals_to_double
from tillbook.common.scratch import create_scratch_dir, write_table
from tillbook.operators import baskets, catalogue, prices, products, sketches, titles
from tillbook.plans import inputs


def top_skus_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling SKUs per store, week and currency."""
    return cast_decimals_to_double(products.get_top_skus(inputs.lines(spark, data_dir)))


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign SKUs to ABC classes (top 80% of sales, next 15%, remainder) to prioritise inventory control."""
    return cast_decimals_to_double(
        products.assign_abc_classes(inputs.lines(spark, data_dir))
    )


def variant_refund_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify variants (sizes and colours) with a higher refund rate than their product overall."""
    return products.compute_variant_refund_rates(inputs.lines(spark, data_dir))


def sku_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely stock-outs and estimate the lost unit sales."""
    return products.find_sales_gaps(inputs.lines(spark, data_dir))


def sku_quarter_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot net units per SKU into a planning table with one column per quarter."""
    return products.pivot_units_by_quarter(
        inputs.lines(spark, data_dir), inputs.period(spark)
    )


def discount_depth_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise units, sales and returns by discount band."""
    return cast_decimals_to_double(
        prices.summarise_discount_bands(inputs.lines(spark, data_dir))
    )


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly sales changes into volume, price and assortment effects."""
    return cast_decimals_to_double(
        prices.build_price_volume_bridge(
            inputs.lines(spark, data_dir), inputs.period(spark)
        )
    )


def sku_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each SKU's price history from its order lines."""
    return cast_decimals_to_double(
        prices.build_price_periods(inputs.lines(spark, data_dir))
    )


def sku_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each SKU's share of weekly units."""
    return cast_decimals_to_double(
        prices.estimate_price_elasticity(inputs.lines(spark, data_dir))
    )


def sku_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify SKUs that span multiple report rows because their titles changed."""
    return catalogue.build_label_history(inputs.lines(spark, data_dir))


def fill_missing_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a candidate SKU for each order line that is missing one."""
    return catalogue.impute_missing_skus(inputs.lines(spark, data_dir))


def similar_product_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles that differ only by a typo and split rows in the SKU report."""
    return titles.find_similar_titles(inputs.lines(spark, data_dir))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKU codes that identify the same article, following title and code changes transitively."""
    return catalogue.build_identity_groups(inputs.lines(spark, data_dir))


def unified_article_weekly_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly SKU report with each article's historical codes and titles merged into one row."""
    return cast_decimals_to_double(
        catalogue.build_unified_weekly_detail(inputs.lines(spark, data_dir))
    )


def sku_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for co-purchased SKU pairs."""
    return baskets.compute_pair_affinity(
        baskets.build_basket_items(inputs.lines(spark, data_dir))
    )


def frequent_sku_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four SKUs as bundle candidates."""
    return baskets.mine_frequent_bundles(
        baskets.build_basket_items(inputs.lines(spark, data_dir))
    )


def sku_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on each store's co-purchase graph to identify SKUs that drive cross-sales."""
    return baskets.compute_copurchase_pagerank(
        baskets.build_basket_items(inputs.lines(spark, data_dir))
    )


def approx_sku_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per SKU without shuffling order IDs."""
    return sketches.estimate_sku_orders(inputs.lines(spark, data_dir))


def approx_product_order_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate orders per product and quarter from stored weekly sketches; summing weekly counts would overcount."""
    weekly = sketches.build_weekly_order_sketches(inputs.lines(spark, data_dir))
    return sketches.roll_up_product_orders(
        write_table(weekly, f"{output or create_scratch_dir(spark)}/weekly_sketches")
    )


def approx_heavy_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter SKUs (at least 1% of a store's lines) in bounded memory, regardless of SKU cardinality."""
    return sketches.find_heavy_hitter_skus(inputs.lines(spark, data_dir))
