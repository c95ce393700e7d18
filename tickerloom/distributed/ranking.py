"""Global row numbers without the single-partition bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tickerloom.workspace import materialize

# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "place"
) -> DataFrame:
    """Return the rows sorted by `order_by` with a 1-based row number. The ordering must have no ties.

    Rows are range-partitioned and numbered within each partition; only partition sizes are collected. Range
    boundaries use the full sort key, so any number of rows may share a value in its first column.
    """
    # Range partitioning samples the input, so materialize it to avoid computing it twice.
    partitioned = (
        materialize(df).repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )
    numbered = materialize(
        partitioned.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, ROW_BITS).cast("int")
    row_counts = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id
    ]
    return numbered.withColumn(
        output_column, partition_offset + col(output_column) % 2**ROW_BITS
    )
