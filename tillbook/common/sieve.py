"""A Bloom filter for identifying the few rows that need to be shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillbook.functions.columns import named_exprs

_SLOTS = 2**20


def mark_listed(df: DataFrame, key_hash: str, lookup_df: DataFrame) -> DataFrame:
    """Add a ``maybe_listed`` flag for rows whose 64-bit ``key_hash`` may be in ``lookup_df``, without shuffling ``df``.

    Each hash in the ``key_hash`` column of ``lookup_df`` sets three bits in a Bloom filter, broadcast as a table of at
    most 2^20 rows. There are no false negatives, but false positives are possible, so an exact check must follow.
    Above roughly ten million hashes, the rising false positive rate hurts performance but not correctness.
    """

    def slot_index(hash_expr: str) -> str:
        return f"pmod({hash_expr}, {_SLOTS})"

    def bitmask(hash_expr: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )

    bloom_filter = lookup_df.groupBy(*named_exprs(_slot=slot_index("key_hash"))).agg(
        *named_exprs(_bits=f"bit_or({bitmask('key_hash')})")
    )
    return (
        df.join(
            broadcast(bloom_filter), expr(f"_slot = {slot_index(key_hash)}"), "left"
        )
        .withColumn(
            "maybe_listed", expr(f"(({bitmask(key_hash)}) & ~coalesce(_bits, 0L)) = 0")
        )
        .drop("_slot", "_bits")
    )
