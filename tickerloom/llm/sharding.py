"""Assign rows to balanced shards without splitting groups, using best-fit-decreasing bin packing.

Spark computes the group sizes and sorts all rows by them. Bin packing runs on a histogram of group sizes and returns
row ranges in that sort order. The histogram is small: n distinct sizes add up to at least n^2/2 bytes.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tickerloom.distributed.joins import lookup_join
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.llm.best_fit import best_fit, rebalance_bins, find_min_capacity
from tickerloom.llm.documents import row_as_struct
from tickerloom.workspace import materialize

# The range join runs as an equi-join on cells of this many row numbers, which avoids hot keys.
PLACES_PER_CELL = 1 << 16
RANGE_COLUMNS = ("weight", "copies", "first", "last", "shard", "first_slot")


def assign_shards(
    rows: DataFrame,
    group: Column,
    size: Column,
    shards: int | None = None,
    capacity: int | None = None,
) -> DataFrame:
    """Return each row as the struct `row`, with its `shard` and its `slot` in that shard, both contiguous from 0.

    Pass either a shard `capacity`, to heuristically minimize the shard count, or a number of `shards`, to use the
    smallest capacity that fits. In the latter case, whole groups are then rebalanced into shards left underfilled or
    empty by tied sizes. Rows with the same `group`, including null, stay together, and a group that exceeds the
    capacity gets its own shard. A `size` that is null or below 1 counts as 1. Slots are ordered by descending group
    size, then by group and row hash; duplicate rows each get their own slot.
    """
    limits = [value for value in (shards, capacity) if value is not None]
    if len(limits) != 1 or limits[0] < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    size = greatest(size.cast("long"), lit(1))
    members = rows.select(
        row_as_struct(rows),
        struct(group.alias("value")).alias("group"),
        size.alias("size"),
    )
    members = materialize(members.withColumn("draw", xxhash64(to_json("row"))))
    groups = materialize(
        members.groupBy("group").agg(
            F.sum("size").alias("weight"), count("*").alias("copies")
        )
    )
    members = lookup_join(members, groups.filter("copies > 1"), "group", "draw", "left")
    members = members.withColumns(
        {"weight": coalesce("weight", "size"), "copies": coalesce("copies", lit(1))}
    )

    cells = sequence(
        *(floor(col(name) / PLACES_PER_CELL) for name in ("first", "last"))
    )
    ranges = _plan_shards(groups, shards, capacity).withColumn("cell", explode(cells))
    ordered = with_global_row_number(
        members, [desc("weight"), "copies", "group", "draw"]
    )
    ordered = ordered.withColumn("cell", floor(col("place") / PLACES_PER_CELL))
    assigned = ordered.join(ranges, ["weight", "copies", "cell"]).filter(
        "place BETWEEN first AND last"
    )
    return assigned.selectExpr(
        "row", "CAST(shard AS int) AS shard", "first_slot + place - first AS slot"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Rows are range-partitioned and sorted by shard and slot, so even a shard with one huge group is written in parallel.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _plan_shards(
    groups: DataFrame, shards: int | None, capacity: int | None
) -> DataFrame:
    """Map inclusive row number ranges (`first` to `last`) to a shard and a starting slot."""
    histogram = groups.groupBy("weight", "copies").count().toArrow()
    histogram = histogram.sort_by([("weight", "descending"), ("copies", "ascending")])
    weights, rows_per_group, group_counts = (
        column.to_pylist() for column in histogram.columns
    )
    size_classes = list(zip(weights, group_counts))
    ranges, start, next_slot = [], 1, Counter()
    assignments = best_fit(
        size_classes, capacity or find_min_capacity(size_classes, shards)
    )
    for class_id, num_groups, shard in (
        rebalance_bins(size_classes, assignments, shards) if shards else assignments
    ):
        rows = num_groups * rows_per_group[class_id]
        ranges.append(
            (
                weights[class_id],
                rows_per_group[class_id],
                start,
                start + rows - 1,
                shard,
                next_slot[shard],
            )
        )
        start += rows
        next_slot[shard] += rows
    columns = np.array(ranges, np.int64).reshape(-1, len(RANGE_COLUMNS)).T
    return groups.sparkSession.createDataFrame(
        pa.table(dict(zip(RANGE_COLUMNS, columns)))
    )
