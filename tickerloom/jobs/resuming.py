"""Checkpoint tables that let a failed run resume on its next attempt.

The tables are stored as Parquet in the shared folder. The audit log records their location, row counts and input
fingerprint, so partially written, partially deleted or stale tables are never reused.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, shiftrightunsigned, xxhash64

from tickerloom.columns import quoted
from tickerloom.sinks.audit import AuditLog
from tickerloom.sinks.files import with_nested_as_json
from tickerloom.workspace import Folder, new_temp_path


class ResumeCheckpoint:
    """Checkpoint that reuses the previous failed attempt's tables if it `reached` this point with the same `rows`."""

    def __init__(self, audit: AuditLog, rows: DataFrame, folder: str):
        self._audit = audit
        self._input = _compute_fingerprint(rows)
        previous = json.loads(audit.unfinished_detail("resume", "all") or "{}")
        self.reached = previous.get("input") == self._input and self._is_whole(
            previous["folder"], previous["sizes"]
        )
        self._folder, self.sizes = (
            (previous["folder"], previous["sizes"]) if self.reached else (folder, {})
        )
        self.recorded = False

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame to the checkpoint and read it back, so it is computed only once."""
        df.write.parquet(f"{self._folder}/{name}")
        stored = self.read(name)
        self.sizes[name] = stored.count()
        return stored

    def read(self, name: str) -> DataFrame:
        return self._audit.spark.read.parquet(f"{self._folder}/{name}")

    def record(self) -> None:
        """Commit the checkpoint to the audit log so that the next attempt can resume from it."""
        detail = json.dumps(
            {"input": self._input, "folder": self._folder, "sizes": self.sizes}
        )
        self._audit.note("resume", "all", "tables", len(self.sizes), detail=detail)
        self.recorded = True

    def _is_whole(self, folder: str, row_counts: dict[str, int]) -> bool:
        try:
            return row_counts == {
                name: self._audit.spark.read.parquet(f"{folder}/{name}").count()
                for name in row_counts
            }
        except AnalysisException:
            return False


@contextmanager
def resume_point(audit: AuditLog, rows: DataFrame) -> Iterator[ResumeCheckpoint]:
    """Yield a checkpoint and delete its tables on exit, unless the block fails after recording them.

    Tables from an earlier attempt are only read, and remain in the shared folder.
    """
    parent, _, name = new_temp_path(audit.spark, "resume").rpartition("/")
    checkpoint = ResumeCheckpoint(audit, rows, f"{parent}/{name}")
    succeeded = False
    try:
        yield checkpoint
        succeeded = True
    finally:
        if succeeded or not checkpoint.recorded:
            Folder(audit.spark, parent).remove(name)


def _compute_fingerprint(rows: DataFrame) -> list:
    """Return the column names, row count and an order-independent checksum, using a single scan."""
    columns = [quoted(name) for name in rows.columns]
    # xxhash64 skips nulls, so include null flags to capture their positions.
    hashes = with_nested_as_json(rows).select(
        xxhash64(*columns, *map(isnull, columns)).alias("hash")
    )
    # Duplicate rows would cancel out under XOR, so sum the hashes, 22 bits at a time to avoid overflow.
    sums = (
        F.sum(shiftrightunsigned("hash", shift).bitwiseAND(2**22 - 1))
        for shift in (0, 22, 44)
    )
    return [rows.columns, *hashes.agg(count("*"), *sums).first()]
