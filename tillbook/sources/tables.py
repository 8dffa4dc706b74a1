"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.schemas import TABLES, to_ddl
from tillbook.session import apply_defaults


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES`` with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(to_ddl(TABLES[name]))
        .parquet(f"{data_dir}/{name}.parquet")
    )


def get_store_names(df: DataFrame) -> list[str]:
    """Return the sorted distinct store names. Safe to collect, as their count does not grow with order volume."""
    return sorted(row.store for row in df.select("store").distinct().collect())


def output_names(stores: DataFrame) -> dict[str, str]:
    """Map each store in the stores table to its export label."""
    return dict(stores.select("store", "output_name").collect())
