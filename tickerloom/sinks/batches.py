"""Append-only tables with one plain Parquet partition per batch: `batch=<number>/month=<first day>/`.

Files are never rewritten. An update appends a new row version and a delete appends a tombstone (`withdrawn`). The
current state is the latest row per key. Any Parquet reader can apply the same merge-on-read logic.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, trunc
from pyspark.sql.types import StructType

from tickerloom.distributed.sizing import limit_task_size
from tickerloom.workspace import Folder, materialize_with_metrics


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and the timestamp_ntz column for monthly partitions. Keys and timestamps are non-null."""

    schema: str
    keys: tuple[str, ...]
    timed: str | None = None


class TimeRange(NamedTuple):
    """An inclusive time range from `first` to `last`, open-ended if `last` is None."""

    first: Column
    last: Column | None = None


def materialize_with_time_range(
    df: DataFrame, time_col: Column | str
) -> tuple[DataFrame, TimeRange]:
    """Materialize `df` and collect the range of its timestamp_ntz column `time_col` in the same pass."""
    df, bounds = materialize_with_metrics(df, *_ends(time_col))
    return df, _to_time_range(bounds)


def compute_time_range(df: DataFrame, time_col: Column | str) -> TimeRange:
    """Compute the range of the timestamp_ntz column `time_col`, scanning only that column."""
    return _to_time_range(df.agg(*_ends(time_col)).first().asDict())


def _ends(time_col: Column | str) -> list[Column]:
    return [
        F.min(time_col).cast("string").alias("first"),
        F.max(time_col).cast("string").alias("last"),
    ]


def _to_time_range(bounds: dict) -> TimeRange:
    return TimeRange(
        *(lit(bounds[name]).cast("timestamp_ntz") for name in TimeRange._fields)
    )


class BatchTable:
    """An append-only table stored as a directory of batches. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self.layout = spec
        self.columns = StructType.fromDDL(spec.schema).names
        self._values = [name for name in self.columns if name not in spec.keys]
        self._folder = Folder(spark, path)
        self._folder.create()

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches in ascending order."""
        return sorted(int(name.removeprefix("batch=")) for name in self._folder.names())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> None:
        """Append a batch with at most one row per key. The write is atomic, and replaying it is a no-op.

        Without `rebalance` there is no shuffle, and each task writes one file per month in its partition.
        """
        if batch_id < (next_batch_id := self.next_batch()) - 1:
            raise ValueError(f"{self.path} is already past batch {batch_id}")
        if batch_id < next_batch_id:
            return
        is_deleted = col("withdrawn") if "withdrawn" in df.columns else lit(False)
        df = df.select(*self.columns, is_deleted.alias("withdrawn"))
        partition_cols = []
        if self.layout.timed:
            df = df.withColumn("month", _month(col(self.layout.timed)))
            partition_cols = ["month"]
        # Readers ignore names that start with an underscore.
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        df = df.hint("rebalance", *partition_cols) if rebalance else df
        df.write.partitionBy(*partition_cols).parquet(
            f"{self.path}/{staging_dir}", compression="zstd"
        )
        self._folder.move(staging_dir, f"batch={batch_id}")

    def history(
        self, before: int | None = None, span: TimeRange | None = None
    ) -> DataFrame:
        """Return all row versions, or only those `before` a batch ID and within `span`, using partition pruning."""
        schema = f"{self.layout.schema}, withdrawn boolean, batch bigint, month date"
        df = self.spark.read.schema(schema).parquet(self.path)
        if before is not None:
            df = df.filter(col("batch") < before) if before else df.limit(0)
        if span is not None:
            time_col = col(self.layout.timed)
            month_col = col("month")
            df = df.filter((month_col >= _month(span.first)) & (time_col >= span.first))
            df = (
                df
                if span.last is None
                else df.filter(
                    (month_col <= _month(span.last)) & (time_col <= span.last)
                )
            )
        return df

    def read(self, history: DataFrame | None = None) -> DataFrame:
        """Return the current rows of the table, or of a `history` subset that includes its keys' latest versions."""
        latest_values = (
            max_by(name, "batch").alias(name) for name in (*self._values, "withdrawn")
        )
        df = self.history() if history is None else history
        return (
            df.groupBy(*self.layout.keys)
            .agg(*latest_values)
            .filter("NOT withdrawn")
            .select(*self.columns)
        )

    def append_unseen(self, df: DataFrame, batch_id: int, span: TimeRange) -> DataFrame:
        """Append and return rows whose key is not in an earlier batch. Rows sharing a key must be exact duplicates."""
        keys = list(self.layout.keys)
        existing = self.history(batch_id, span)
        deduplicated = df.select(*self.columns).distinct()
        with limit_task_size(df.sparkSession, df.count() + existing.count()):
            self.append(deduplicated.join(existing, keys, "left_anti"), batch_id)
        return (
            self.spark.read.schema(self.layout.schema)
            .parquet(f"{self.path}/batch={batch_id}")
            .select(*self.columns)
        )

    def changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the upserts and tombstones that turn the current rows `old_df` into `new_df`, omitting equal rows."""
        values = struct(*self._values)
        null_col = lit(None)
        combined = old_df.select(
            *self.layout.keys, values.alias("old"), null_col.alias("new")
        )
        combined = combined.union(
            new_df.select(*self.layout.keys, null_col, values)
        ).groupBy(*self.layout.keys)
        changed = combined.agg(
            F.max("old").alias("old"), F.max("new").alias("new")
        ).filter("old IS DISTINCT FROM new")
        flagged = changed.withColumns(
            {"row": coalesce("new", "old"), "withdrawn": isnull("new")}
        )
        return flagged.select(*self.layout.keys, "row.*", "withdrawn")


def _month(time_col: Column) -> Column:
    return trunc(time_col.cast("date"), "month")
