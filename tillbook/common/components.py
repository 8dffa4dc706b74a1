"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours.
The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of
iterations, and the total work is linear. No component has to be collected on a single machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.common.scratch import materialize, materialize_with_cleanup
from tillbook.functions.columns import named_exprs


def connected_components(
    edges_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` in ``edges_df`` (columns ``a`` and ``b``) to a ``root`` that identifies its component.

    Self-loops are ignored. Components are computed separately per group, and the ``group_keys`` columns must
    be non-null. The result is materialized and the intermediate tables are cleaned up.
    """
    return materialize_with_cleanup(
        edges_df.sparkSession, lambda: _find_roots(edges_df, group_keys)
    )


def _find_roots(input_edges_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    mappings = []
    edges_df = materialize(
        input_edges_df.filter("a <> b").select(*group_keys, "a", "b")
    )
    while not edges_df.isEmpty():
        mapping_df = materialize(
            _merge_targets(edges_df, group_keys, seed=len(mappings))
        )
        mappings.append(mapping_df)
        edges_df = materialize(_contract_edges(edges_df, mapping_df, group_keys))
    roots_df = (
        mappings.pop() if mappings else edges_df.toDF(*group_keys, "node", "root")
    )
    for mapping_df in reversed(mappings):
        roots_df = mapping_df.join(
            roots_df.toDF(*group_keys, "root", "final"), [*group_keys, "root"], "left"
        ).selectExpr(*group_keys, "node", "coalesce(final, root) AS root")
    return roots_df


def _merge_targets(
    edges_df: DataFrame, group_keys: Sequence[str], seed: int
) -> DataFrame:
    min_endpoint_expr = f"least(struct(xxhash64({seed}, a) AS hash, a AS node), struct(xxhash64({seed}, b) AS hash, b AS node))"
    return (
        edges_df.selectExpr(
            *group_keys,
            "explode(array(a, b)) AS node",
            f"{min_endpoint_expr} AS lesser",
        )
        .groupBy(*group_keys, "node")
        .agg(*named_exprs(root="min(lesser).node"))
    )


def _contract_edges(
    edges_df: DataFrame, mapping_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = edges_df.join(
            mapping_df.toDF(*group_keys, endpoint, f"{endpoint}_root"),
            [*group_keys, endpoint],
        )
    return (
        edges_df.filter("a_root <> b_root")
        .selectExpr(
            *group_keys, "least(a_root, b_root) AS a", "greatest(a_root, b_root) AS b"
        )
        .distinct()
    )
