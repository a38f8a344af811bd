"""Ordered window operations for groups that are too large for a single task.

A regular window sends an entire group to one task. These operators split the ordered rows into ranges, process the
ranges in parallel, and combine only one or two rows per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from gridlens.functions.expressions import aliased_columns, over
from gridlens.operators.sizing import spread
from gridlens.sources.scratch import Scratch

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_neighbours(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: str,
    carry: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Add ``previous`` (lag), ``next`` (lead) and a one-based ``position`` (row number) within each group.

    The neighbours are structs of the ``carry`` columns, null at group boundaries. ``order`` must be unique within a
    group, and ``block`` must be a non-null expression that is non-decreasing in that order, such as a timestamp
    truncated to the minute. The neighbours take two shuffles; the position takes a third, but only if it is used. The
    first is skipped if the input is already partitioned by keys and block, and ``partitions`` sets the partition count
    of the second.
    """
    block_window = over([*keys, "_block"], order)
    with_block_neighbours = df.selectExpr(
        "*", f"{block} AS _block", f"struct({', '.join(carry)}) AS _own"
    ).select(
        "*",
        *aliased_columns(
            _previous=f"lag(_own) {block_window}",
            _next=f"lead(_own) {block_window}",
            _nth=f"row_number() {block_window}",
        ),
    )

    # Co-locate the first and last rows of a group's blocks in one partition. Interior rows stay partitioned by block.
    partition_keys = [*keys, "_inside"]
    keyed = with_block_neighbours.selectExpr(
        "*", "IF(_previous IS NULL OR _next IS NULL, NULL, _block) AS _inside"
    )
    with_group_neighbours = spread(keyed, partitions, *partition_keys).select(
        "*",
        *aliased_columns(
            previous=f"coalesce(_previous, lag(_own) {over(partition_keys, order)})",
            next=f"coalesce(_next, lead(_own) {over(partition_keys, order)})",
            _earlier=f"sum(IF(_next IS NULL, _nth, 0)) {over(partition_keys, order, PRECEDING_ROWS_FRAME)}",
        ),
    )
    block_offset = f"coalesce(max(_earlier) {over([*keys, '_block'])}, 0)"
    return with_group_neighbours.select(
        *df.columns,
        "previous",
        "next",
        *aliased_columns(position=f"_nth + {block_offset}"),
    )


def with_offsets(
    df: DataFrame, scratch: Scratch, *, order: Sequence[str], size: str = "1"
) -> DataFrame:
    """Add ``offset``, the cumulative sum of ``size`` over all preceding rows. ``order`` must be unique.

    The rows are range-partitioned, and only one total per partition is collected. Spark resamples the range bounds on
    every evaluation, so the partitioned rows are materialised first.
    """
    partitioned = scratch.table(
        df.repartitionByRange(*order).withColumn("_slice", spark_partition_id())
    )
    totals = dict(
        partitioned.groupBy("_slice")
        .agg(*aliased_columns(total=f"sum({size})"))
        .collect()
    )
    start_offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = (
        f"array({', '.join(f'{start}L' for start in start_offsets)})[_slice]"
    )
    local_offset = (
        f"coalesce(sum({size}) {over(['_slice'], order, PRECEDING_ROWS_FRAME)}, 0)"
    )
    return partitioned.select(
        *df.columns, *aliased_columns(offset=f"{partition_offset} + {local_offset}")
    )
