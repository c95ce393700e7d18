"""Schema discovery for reading Parquet and ORC files with different columns in a small number of scans.

Footers are first merged in a distributed job. A column type conflict fails the whole job without identifying the
files involved. Only then does the driver read those files' footers, without any row data, and group the files by
compatible schema. The number of jobs therefore scales with the number of conflicting schemas, not the number of files.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, timestamp_micros
from pyspark.sql.types import StructField, StructType

from tickerloom.columns import quoted
from tickerloom.functions.times import utc_time
from tickerloom.sources import listing
from tickerloom.sources.listing import ListedFile, Refusal
from tickerloom.workspace import get_hadoop_conf, no_checksum_options

# Maps a file's column names to their format-specific type descriptions, both lowercased.
Footer = Mapping[str, str]

NANOSECONDS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
# Parquet's two nanosecond timestamp annotations, mapped to whether each is an instant rather than a local time.
NANOSECOND_TYPES = {"(timestamp(nanos,true))": True, "(timestamp(nanos,false))": False}
# Field metadata key that marks a column as epoch nanoseconds. Its value is the instant flag above.
IS_INSTANT_KEY = "nanoseconds_are_instant"


def group_files_by_schema(
    spark: SparkSession,
    files: Sequence[ListedFile],
    file_format: str,
    rejected_files: list[Refusal],
) -> dict[StructType, list[ListedFile]]:
    """Group Parquet or ORC files by a merged schema that covers all their columns.

    Files with conflicting types go in separate groups. Files with unreadable footers are added to `rejected_files`.
    DataFrames read with these schemas must still be passed through `with_microsecond_times`.
    """
    files_by_schema = defaultdict(list)
    for group in listing.scan_groups(listing.committed(files, rejected_files)):
        try:
            schema_groups = [(group, _read_merged_schema(spark, file_format, group))]
        except (Py4JJavaError, PySparkException) as error:
            listing.file_fault(error)
            schema_groups = _merge_schemas_isolating_failures(
                spark, file_format, group, rejected_files
            )
        for subgroup, schema in schema_groups:
            files_by_schema[schema] += subgroup
    return files_by_schema


def read_footers(
    spark: SparkSession, files: Sequence[ListedFile], file_format: str
) -> dict[ListedFile, Footer]:
    """Read each file's columns from its footer, skipping unreadable ones. Identical footers share a cached mapping."""
    hadoop_conf = get_hadoop_conf(spark)
    footer_cache = {}
    for name, value in no_checksum_options(spark).items():
        hadoop_conf.set(name, str(value))
    reader = {"parquet": _ParquetFooters, "orc": _OrcFooters}[file_format](
        spark._jvm, hadoop_conf
    )
    to_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def read_footer(file: ListedFile) -> Footer | None:
        try:
            schema = reader.schema(to_hadoop_path(file.path))
            if (cache_key := schema.toString()) not in footer_cache:
                footer_cache[cache_key] = {
                    name.lower(): dtype.lower()
                    for name, dtype in reader.columns(schema)
                }
            return footer_cache[cache_key]
        except (Py4JJavaError, PySparkException):
            return None

    with ThreadPoolExecutor(listing.LISTING_THREADS) as pool:
        return {
            file: footer
            for file, footer in zip(files, pool.map(read_footer, files))
            if footer is not None
        }


def group_compatible_footers(
    footers: Mapping[ListedFile, Footer],
) -> list[tuple[list[ListedFile], Footer]]:
    """Assign each file to the first group with no type conflicts, and return the groups with their merged columns."""
    groups = []
    for file, footer in footers.items():
        for files, columns in groups:
            if all(columns.get(name, dtype) == dtype for name, dtype in footer.items()):
                files.append(file)
                columns.update(footer)
                break
        else:
            groups.append(([file], dict(footer)))
    return groups


def with_microsecond_times(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert columns marked in `schema` as epoch nanoseconds to timestamps, floored to Spark's microsecond precision.

    pandas has historically written nanosecond timestamps. Nested fields are left as integers.
    """

    def nanos_to_timestamp(field: StructField) -> Column:
        nanos = col(quoted(field.name))
        instant = timestamp_micros(
            floor(nanos.cast("decimal(19,0)") / 1000).cast("long")
        )
        return instant if field.metadata[IS_INSTANT_KEY] else utc_time(instant)

    return df.withColumns(
        {
            field.name: nanos_to_timestamp(field)
            for field in schema
            if IS_INSTANT_KEY in field.metadata
        }
    )


def _read_merged_schema(
    spark: SparkSession, file_format: str, files: Sequence[ListedFile]
) -> StructType:
    reader, load_targets = listing.reader_for(spark, files)
    return reader.load(
        listing.literal_paths(load_targets), file_format, mergeSchema=True
    ).schema


def _merge_schemas_isolating_failures(
    spark: SparkSession,
    file_format: str,
    files: Sequence[ListedFile],
    rejected_files: list[Refusal],
) -> Iterator[tuple[Sequence[ListedFile], StructType]]:
    """Yield groups of compatible files with their merged schemas, adding bad files to `rejected_files`.

    Every file is still validated by Spark, since only Spark can distinguish a bad file from a storage failure.
    """
    footers = read_footers(spark, files, file_format)
    # Set the config on a cloned session so that concurrent jobs are unaffected.
    cloned_spark = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cloned_spark.conf.set(NANOSECONDS_AS_LONG, True)
    for group, columns in [
        *group_compatible_footers(footers),
        *(([file], {}) for file in files if file not in footers),
    ]:
        for subgroup, schema in listing.isolating_faults(
            group,
            partial(_read_merged_schema, cloned_spark, file_format),
            rejected_files,
        ):
            yield subgroup, StructType(
                [
                    _with_nanosecond_metadata(
                        field, columns.get(field.name.lower(), "")
                    )
                    for field in schema
                ]
            )


def _with_nanosecond_metadata(field: StructField, dtype: str) -> StructField:
    instant_flags = (
        flag
        for annotation, flag in NANOSECOND_TYPES.items()
        if dtype.startswith("int64") and annotation in dtype
    )
    return StructField(
        field.name,
        field.dataType,
        metadata=field.metadata | {IS_INSTANT_KEY: flag for flag in instant_flags},
    )


class _ParquetFooters:
    def __init__(self, jvm, hadoop_conf):
        parquet = jvm.org.apache.parquet
        self._settings = hadoop_conf
        self._input = parquet.hadoop.util.HadoopInputFile.fromPath
        self._open = parquet.hadoop.ParquetFileReader.open
        schema_only = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
        self._options = (
            parquet.HadoopReadOptions.builder(hadoop_conf)
            .withMetadataFilter(schema_only)
            .build()
        )

    def schema(self, path):
        with closing(
            self._open(self._input(path, self._settings), self._options)
        ) as reader:
            return reader.getFileMetaData().getSchema()

    def columns(self, schema) -> Iterator[tuple[str, str]]:
        """Return (name, type description) pairs without the leading nullability keyword, which may vary by file."""
        fields = map(schema.getType, range(schema.getFieldCount()))
        return (
            (field.getName(), field.toString().partition(" ")[2]) for field in fields
        )


class _OrcFooters:
    def __init__(self, jvm, hadoop_conf):
        self._orc = jvm.org.apache.orc.OrcFile
        self._settings = hadoop_conf

    def schema(self, path):
        with closing(
            self._orc.createReader(path, self._orc.readerOptions(self._settings))
        ) as reader:
            return reader.getSchema()

    def columns(self, schema) -> Iterator[tuple[str, str]]:
        return zip(
            schema.getFieldNames().toArray(),
            (dtype.toString() for dtype in schema.getChildren().toArray()),
        )
