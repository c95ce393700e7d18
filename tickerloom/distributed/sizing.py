"""Task sizing based on row counts.

Spark sizes tasks by compressed bytes. Bars compress so well that sorting or grouping a partition may need twenty
times that much memory, so steps that buffer their rows are sized by row count instead.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickerloom.workspace import overriding

ROWS_PER_TASK = 250_000

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}


def tasks_for(row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows."""
    return math.ceil(row_count / ROWS_PER_TASK)


def limit_task_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily cap scan and shuffle partition sizes for `row_count` rows, preserving any stricter settings."""
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_configs = {
        key: str(min(limit, as_bytes(spark.conf.get(key))))
        for key, limit in MAX_TASK_BYTES.items()
    }
    num_partitions = max(
        tasks_for(row_count), int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    return overriding(spark, {**size_configs, SHUFFLE_PARTITIONS_KEY: num_partitions})


def repartition_for_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys` for about `row_count` rows. Spark picks the partition count if one per core is enough."""
    num_partitions = tasks_for(row_count)
    use_default = num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(*keys)
        if use_default
        else rows.repartition(num_partitions, *keys)
    )
