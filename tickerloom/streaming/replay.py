"""Backfill a streaming job by replaying landed tables in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.incremental import build_arrival_batch_filters
from tickerloom.sources.landed import read_table
from tickerloom.streaming.base import StreamJob, read_stream
from tickerloom.workspace import Folder, new_temp_path

ARRIVAL_TIME_COLUMNS = {
    "price_bars": "landed_at",
    "fetch_calls": "called_at",
    "bar_messages": "received_at",
}
DEFAULT_BATCH_COUNT = 3


def replay(
    spark: SparkSession,
    data_dir: str,
    job_cls: type[StreamJob],
    batch_count: int = DEFAULT_BATCH_COUNT,
    **job_kwargs,
) -> DataFrame:
    """Stream the tables in `data_dir` through a new job and return its output table.

    The job is stopped before the last batch and restarted from its checkpoint, simulating the cutover from a
    backfill to live processing. `job_kwargs` are passed to the job's constructor.
    """
    work_dir = new_temp_path(spark, "replay")
    publish_batch = _stage_batches(
        spark, data_dir, job_cls.sources, work_dir, batch_count
    )

    def run_batches(batch_ids: range) -> StreamJob:
        job = job_cls(spark, f"{work_dir}/job", **job_kwargs)
        query = job.start(
            *(
                read_stream(spark, f"{work_dir}/inbox/*/{table}", table)
                for table in job.sources
            )
        )
        try:
            for batch_id in batch_ids:
                publish_batch(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
        return job

    run_batches(range(batch_count - 1))
    return run_batches(range(batch_count - 1, batch_count)).result.read()


def _stage_batches(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[str, ...],
    work_dir: str,
    batch_count: int,
) -> Callable[[int], None]:
    """Stage the tables in batches and return a function that publishes one batch for all tables at once."""
    root = Folder(spark, work_dir)
    for subdir in (
        "inbox",
        *(f"waiting/{batch_id}" for batch_id in range(batch_count)),
    ):
        Folder(spark, f"{work_dir}/{subdir}").create()
    for table in tables:
        df = read_table(spark, data_dir, table)
        # Filter and write each batch separately to avoid the sort that a partitioned write would require.
        for batch_id, batch_filter in enumerate(
            build_arrival_batch_filters(df, ARRIVAL_TIME_COLUMNS[table], batch_count)
        ):
            if not (batch_df := df.filter(batch_filter)).isEmpty():
                batch_df.write.parquet(
                    f"{work_dir}/waiting/{batch_id}/{table}", compression="zstd"
                )
    return lambda batch_id: root.move(f"waiting/{batch_id}", f"inbox/{batch_id}")
