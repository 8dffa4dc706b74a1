"""Tables partitioned by store, so that each store's data can be delivered separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Partition by a copy of the store column so that the original stays in the data files.
STORE_PARTITION_COLUMN = "for_store"


def write_by_store(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table with one ``for_store=<name>`` partition per store, and read it back."""
    keyed_df = df.selectExpr("*", f"store AS {STORE_PARTITION_COLUMN}")
    keyed_df.hint("rebalance", STORE_PARTITION_COLUMN).write.partitionBy(
        STORE_PARTITION_COLUMN
    ).parquet(path)
    return (
        df.sparkSession.read.schema(keyed_df.schema)
        .parquet(path)
        .drop(STORE_PARTITION_COLUMN)
    )
