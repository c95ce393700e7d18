"""Apply NumPy functions to many groups of bounded size, such as one ticker's series or one matrix tile."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.workspace import task_count

ROWS_PER_OUTPUT_BATCH = 65_536

Columns = Mapping[str, object]
GroupFunction = Callable[[pa.RecordBatch], Columns | Iterator[Columns] | None]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: GroupFunction,
    schema: str,
    partition_id: Column | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Apply `func` to each group, sorted by `order_by`. It returns or yields columns by name, or None for no rows.

    `applyInArrow` leaves groups unsorted and opens a stream for each, which costs more than processing a small
    group, so this slices groups from one sorted stream. To balance a few expensive groups over at least
    `num_partitions` partitions, pass `partition_id`, an integer that depends only on the keys. Keys must be non-null.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_by_keys(batch, keys))
        for _, group in groupby(chunks, lambda chunk: [chunk[key][0] for key in keys]):
            result = func(pa.concat_batches(list(group)))
            for columns in [result] if isinstance(result, Mapping) else result or ():
                yield from pa.table(columns, schema=result_schema).to_batches(
                    ROWS_PER_OUTPUT_BATCH
                )

    if partition_id is None:
        partitioned = df.repartition(*keys)
    else:
        num_partitions = max(num_partitions, task_count(df.sparkSession))
        partitioned = df.repartitionById(
            num_partitions, pmod(partition_id, lit(num_partitions)).cast("int")
        )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInArrow(
        process_partition, schema
    )


def nan_to_null(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and the value of every element in a list column."""
    return pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def split_by_keys(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield slices of consecutive rows with equal keys."""
    is_group_start = np.arange(len(batch)) == 0
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, end in pairwise([*np.flatnonzero(is_group_start), len(batch)]):
        yield batch.slice(start, end - start)
