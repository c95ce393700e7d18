"""Storage for intermediate results, and the file system utilities that jobs need.

All intermediate data is stored in the shared folder set by `spark.checkpoint.dir`, so it can be reread or
recomputed if an executor is lost.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

PersistFn = Callable[[DataFrame], DataFrame]

# Stack of previous values for each overridden (session, setting) pair, oldest first.
_previous_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tickerloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def observe_metrics(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (as `rows`) and named aggregates on the next action."""
    observation = Observation()
    return rows.observe(observation, count("*").alias("rows"), *metrics), observation


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict]:
    """Return the materialized DataFrame and the metrics from `observe_metrics`, computed in a single job."""
    rows, observation = observe_metrics(rows, *metrics)
    return materialize(rows), observation.get


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[PersistFn]:
    """Yield a function that persists a DataFrame as a temporary Parquet table in the shared folder.

    Prefer this to `materialize` for large intermediate results: the data is compressed, downstream reads benefit
    from column pruning, and each step cleans up its shuffle files on completion. The tables are deleted when the
    context exits, so materialize any results that are needed afterwards.
    """
    parent, _, name = new_temp_path(spark, label).rpartition("/")

    def persist(rows: DataFrame) -> DataFrame:
        path = f"{parent}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        with overriding(spark, {SHUFFLE_CLEANUP_SETTING: "true"}):
            yield persist
    finally:
        Folder(spark, parent).remove(name)


@contextmanager
def overriding(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session-wide settings. If contexts overlap, the last to exit restores the originals."""
    with _settings_lock:
        for name, value in settings.items():
            _previous_settings.setdefault((spark, name), []).append(
                spark.conf.get(name)
            )
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                spark.conf.set(name, _previous_settings[spark, name].pop())
                if not _previous_settings[spark, name]:
                    del _previous_settings[spark, name]


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing parallelism to batch paths into tasks. The default is one task per path, up to 10,000."""
    return overriding(spark, {LISTING_TASKS_SETTING: task_count(spark)})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions within the context, preserving partitioning and sort order."""
    rows.persist()
    try:
        # Populate the cache eagerly: the planner only uses the partitioning and sort order of a materialized cache.
        rows.select().write.format("noop").mode("overwrite").save()
        yield rows
    finally:
        rows.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a stage that is compute-heavy for its input size, so must not be coalesced."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may still be scaling up, so its current core count is unreliable.
    return (
        cores
        if is_local_mode(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions concurrently. If one fails, wait for the others to finish before raising."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        futures = [pool.submit(inherit(action)) for action in actions]
    return [future.result() for future in futures]


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def no_checksum_options(spark: SparkSession) -> dict:
    """Return Hadoop options that disable checksum files on local or mounted disks, unless `fs.file.impl` is set."""
    if get_hadoop_conf(spark).get("fs.file.impl") is not None:
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": True,
    }


class Folder:
    """A folder on any Hadoop-compatible file system. Entry names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._root.getFileSystem(get_hadoop_conf(spark))

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def location(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._root).toString()

    def on_disk(self) -> str | None:
        """Return the OS path, or None if the folder is not on a local or mounted disk or `fs.file.impl` is set."""
        if (
            self._files.getUri().getScheme() != "file"
            or self._files.getConf().get("fs.file.impl") is not None
        ):
            return None
        return self._files.makeQualified(self._root).toUri().getPath()

    def names(self) -> Iterator[str]:
        """Lazily list the names of non-hidden entries, in no particular order."""
        entries = self._files.listStatusIterator(self._root) if self.exists() else None
        while entries is not None and entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith((".", "_")):
                yield name

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def move(self, name: str, new_name: str) -> None:
        target = self._path(new_name)
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(f"Cannot move {name} to {target.toString()}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Use only for subfolders that the caller created in this run."""
        self._files.delete(self._path(name), True)
