"""Landed rows partitioned by the bar's UTC date, so a run reads only the files for its period.

In an unpartitioned table, finding a period's default end date requires scanning every timestamp. Here it comes
from the partition names.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.times import utc_day
from tickerloom.operators.selection import resolve_period_bounds
from tickerloom.sources.landed import SCHEMAS
from tickerloom.workspace import Folder

DAY_COLUMN = "bar_day"
# The partition Spark uses for rows with a null timestamp.
NULL_DAY_PARTITION = f"{DAY_COLUMN}=__HIVE_DEFAULT_PARTITION__"


class DayArchive:
    """An archive of `price_bars` rows, partitioned as `path/bar_day=<yyyy-MM-dd>/`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, landed: DataFrame) -> "DayArchive":
        """Append rows, including late arrivals. Re-appending rows only creates duplicates, which cleaning removes.

        A skewed day is split across several write tasks.
        """
        by_day = landed.withColumn(DAY_COLUMN, utc_day(landed.bar_time)).hint(
            "rebalance", DAY_COLUMN
        )
        by_day.sortWithinPartitions(DAY_COLUMN, "ticker").write.partitionBy(
            DAY_COLUMN
        ).parquet(self.path, mode="append")
        return self

    def days(self) -> list[dt.date]:
        """Return the sorted partition dates without opening or listing any data files."""
        if not (folder := Folder(self.spark, self.path)).exists():
            raise FileNotFoundError(f"There is no archive at {self.path}")
        return sorted(
            dt.date.fromisoformat(name.removeprefix(f"{DAY_COLUMN}="))
            for name in folder.names()
            if name != NULL_DAY_PARTITION
        )

    def read(
        self, period: str | None = None, as_of: dt.date | None = None
    ) -> DataFrame:
        """Read the rows that `filter_trailing_period` would return, without listing files in other partitions."""
        days = self.days()
        first_day, last_day = resolve_period_bounds(
            period, as_of, lambda: max(days, default=None)
        )
        partition_paths = [
            f"{self.path}/{DAY_COLUMN}={day}"
            for day in days
            if first_day <= day <= last_day
        ]
        if (
            period is None
            and as_of is None
            and Folder(
                self.spark, null_day_path := f"{self.path}/{NULL_DAY_PARTITION}"
            ).exists()
        ):
            partition_paths.append(null_day_path)
        return self.spark.read.schema(SCHEMAS["price_bars"]).parquet(*partition_paths)
