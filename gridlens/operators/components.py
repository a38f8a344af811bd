"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from gridlens.functions.expressions import aliased_columns
from gridlens.sources.scratch import Scratch


def connected_components(
    edges: DataFrame, scratch: Scratch, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Assign a ``component`` to every ``node`` in an edge list (``node``, ``neighbour``), per group of ``keys``.

    A component is identified by one of its nodes. Each iteration merges every node into the node with the lowest hash
    among itself and its neighbours. This shrinks any graph, including a long chain, by a constant expected factor, so
    the iteration count is logarithmic. Adjacency lists are never collected, so high-degree nodes need no extra memory.
    """

    def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        lookup = mapping.selectExpr(*keys, f"node AS {column}", "component AS _merged")
        joined = df.join(lookup, [*keys, column], "left")
        return joined.selectExpr(
            *(
                f"coalesce(_merged, {c}) AS {c}" if c == column else c
                for c in df.columns
            )
        )

    mappings = []
    for iteration in count():
        min_hash_node = (
            f"least(struct(xxhash64(node, {iteration}) AS draw, node AS target), "
        )
        min_hash_node += (
            f"struct(xxhash64(neighbour, {iteration}) AS draw, neighbour AS target))"
        )
        mapping = scratch.table(
            edges.selectExpr(
                *keys,
                f"{min_hash_node} AS _lowest",
                "explode(array(node, neighbour)) AS _end",
            )
            .groupBy(*keys, *aliased_columns(node="_end"))
            .agg(*aliased_columns(component="min(_lowest).target"))
        )
        mappings.append(mapping)
        contracted = relabel(relabel(edges, "node", mapping), "neighbour", mapping)
        edges = scratch.table(contracted.filter("node <> neighbour").distinct())
        if edges.isEmpty():
            break

    # Compose the mappings in reverse, starting from the smallest graph, to keep all but the last join small.
    components = mappings.pop()
    while mappings:
        components = relabel(mappings.pop(), "component", components)
    return components
