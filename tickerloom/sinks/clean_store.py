"""A write-once table of clean bars, bucketed by ticker and sorted by date so downstream jobs avoid shuffles.

Otherwise every report starts with two shuffles, to clean and to repartition the bars. With this table,
indicators, quality checks, summaries and joins between their results all run in the scan stage.

Spark stores bucketing metadata in its catalog. Here the bucket count is encoded in the directory name, and the
table is registered only long enough to plan a scan, so no persistent metastore is needed.
"""

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tickerloom.columns import BAR_COLUMNS, build_schema
from tickerloom.operators.selection import resolve_period_bounds, select_tickers
from tickerloom.workspace import Folder, task_count


class CleanStore:
    """A write-once bucketed table at `path`. Write each new version to a new directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).location()

    def write(self, bars: DataFrame, num_buckets: int | None = None) -> "CleanStore":
        """Write clean bars with all their columns. Each bucket is one file and one task, so target about 1 GB each."""
        if any(Folder(self.spark, self.path).names()):
            raise FileExistsError(f"{self.path} is not empty")
        num_buckets = num_buckets or task_count(self.spark)
        # Repartitioning and bucketing use the same hash function, so each task writes one complete bucket.
        writer = (
            bars.repartition(num_buckets, "ticker")
            .write.bucketBy(num_buckets, "ticker")
            .sortBy("ticker", "date")
        )
        with self._declared() as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=f"{self.path}/buckets={num_buckets}"
            )
        return self

    def read(self) -> DataFrame:
        """Read all bars as a bucketed table, so the planner treats them as partitioned by ticker."""
        bucket_dirs = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("buckets=")
        ]
        if (
            len(bucket_dirs) != 1
            or not Folder(self.spark, f"{self.path}/{bucket_dirs[0]}/_SUCCESS").exists()
        ):
            raise FileNotFoundError(
                f"{self.path} holds no complete store of clean bars"
            )
        location = f"{self.path}/{bucket_dirs[0]}"
        num_buckets = int(bucket_dirs[0].removeprefix("buckets="))
        has_files = any(Folder(self.spark, location).names())
        schema = (
            self.spark.read.parquet(location).schema.toDDL()
            if has_files
            else build_schema(*BAR_COLUMNS)
        )
        bucket_spec = (
            f"CLUSTERED BY (ticker) SORTED BY (ticker, date) INTO {num_buckets} BUCKETS"
        )
        with self._declared() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :at",
                {"at": location},
            )
            return self.spark.table(table_name)

    def select(
        self,
        tickers: Sequence[str] | None = None,
        period: str | None = None,
        as_of: dt.date | None = None,
    ) -> DataFrame:
        """Return the bars for the given tickers and period. Passing `tickers` enables bucket pruning."""
        bars = self.read()
        first_day, last_day = resolve_period_bounds(
            period, as_of, lambda: bars.agg(F.max("date").cast("date")).first()[0]
        )
        start, end = (
            lit(str(day)).cast("timestamp_ntz") for day in (first_day, last_day)
        )
        return select_tickers(
            bars.filter(
                (bars.date >= start) & (bars.date < end + expr("INTERVAL 1 DAY"))
            ),
            tickers,
        )

    @contextmanager
    def _declared(self) -> Iterator[str]:
        """Yield a unique external table name and drop the table on exit. Its files and existing plans stay valid."""
        table_name = f"clean_bars_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
