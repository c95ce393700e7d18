"""Many small text files on a local or mounted disk, written by the tasks that hold their lines.

Without its native library, Hadoop starts a `chmod` process for every file and folder that it creates there. For an
export with a file per ticker or per watchlist, that takes longer than all the other work.
"""

import os
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, lead, lit, when

FILE_NAME = "part-00000.csv"
# Readers pass over a name that starts with a dot.
TEMP_FILE_PREFIX = ".draft-"


def build_file_write_plan(
    lines: DataFrame,
    folder: str,
    key: str,
    per_file: WindowSpec,
    header: str | None = None,
    name: Column | None = None,
) -> DataFrame:
    """A table without rows, whose evaluation writes each `line` to the one file in `<key>=<name>/`.

    `per_file` has a partition for each file and orders its lines. `name`, by default the column `key`, is never null,
    is safe in a path, and is worked out once for a file. A file appears whole under a fixed name, so a task that
    fails or runs twice leaves no line missing or doubled.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        pieces = (piece for batch in batches for piece in _join_lines_by_file(batch))
        for first in pieces:
            with open(
                draft := f"{folder}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}", "xb"
            ) as file:
                file.write(b"" if header is None else f"{header}\n".encode())
                for text, ended in chain([first], pieces):
                    file.writelines([text.as_buffer(), b"\n"])
                    if ended.is_valid:
                        break
                else:
                    # If an earlier step of the task fails, the batches simply end.
                    raise EOFError(f"The lines for {draft} broke off")
            os.makedirs(own := f"{folder}/{key}={ended.as_py()}", exist_ok=True)
            os.replace(draft, f"{own}/{FILE_NAME}")
        return iter(())

    marked = lines.withColumn("is_last", lead(lit(False), 1, True).over(per_file))
    texts = marked.select(
        "line", when(col("is_last"), col(key) if name is None else name).alias("ended")
    )
    return texts.mapInArrow(write, f"{key} string, line string")


def _join_lines_by_file(batch: pa.RecordBatch) -> Iterator[tuple[pa.Scalar, pa.Scalar]]:
    """Each file's lines in a batch as one text, with the file's name if its last line is among them."""
    bounds = np.union1d([0, len(batch)], np.flatnonzero(batch["ended"].is_valid()) + 1)
    files = pa.ListArray.from_arrays(bounds, batch["line"])
    return zip(
        pc.binary_join(files, pa.scalar("\n", batch["line"].type)),
        batch["ended"].take(bounds[1:] - 1),
    )


def has_other_files(folder: str, key: str) -> bool:
    """Whether a `<key>=<value>/` has a file that `filing_lines` would leave beside its own."""
    parts = (
        [part for part in os.scandir(folder) if part.name.startswith(f"{key}=")]
        if os.path.isdir(folder)
        else []
    )
    names = (
        name
        for part in parts
        for name in (os.listdir(part) if part.is_dir() else [part.name])
    )
    return any(
        name != FILE_NAME and not name.startswith(TEMP_FILE_PREFIX) for name in names
    )
