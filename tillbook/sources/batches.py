"""Split a stored table into batches by arrival time, to backfill an incremental job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame


def split_into_arrival_batches(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split all rows into ``num_batches`` equal time intervals of the non-null timestamp ``arrival_col``."""
    return [
        df.filter(predicate)
        for predicate in _build_batch_predicates(df, arrival_col, num_batches)
    ]


def with_arrival_batch(
    df: DataFrame, arrival_col: str, num_batches: int, output_col: str
) -> DataFrame:
    """Add each row's batch index, as assigned by ``split_into_arrival_batches``."""
    cases = " ".join(
        f"WHEN {predicate} THEN {i}"
        for i, predicate in enumerate(
            _build_batch_predicates(df, arrival_col, num_batches)
        )
    )
    return df.selectExpr("*", f"CASE {cases} END AS {output_col}")


def _build_batch_predicates(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[str]:
    min_micros, max_micros = df.selectExpr(
        f"unix_micros(min({arrival_col}))", f"unix_micros(max({arrival_col}))"
    ).first()
    if min_micros is None:
        return ["true"] * num_batches
    bounds = [
        f"timestamp_micros({min_micros + (max_micros + 1 - min_micros) * i // num_batches})"
        for i in range(num_batches + 1)
    ]
    return [
        f"{arrival_col} >= {start} AND {arrival_col} < {end}"
        for start, end in pairwise(bounds)
    ]
