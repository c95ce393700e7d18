"""Date and timestamp helpers that do not depend on the session time zone.

Landing tables store instants (`timestamp`). All tables after cleaning store UTC times as `timestamp_ntz`.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_format,
    expr,
    extract,
    lit,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    year,
)

SECONDS_PER_DAY = 86_400

# IANA time zone IDs that Spark accepts but Java omits from its available zone IDs.
FIXED_OFFSET_ZONES = ("EST", "HST", "MST")


def _from_epoch_micros(micros: Column) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + micros * expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_time(instant: Column) -> Column:
    """Convert an instant to a UTC `timestamp_ntz`. A cast would use the session time zone instead."""
    return _from_epoch_micros(unix_micros(instant))


def as_instant(utc_timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to an instant; the inverse of `utc_time`."""
    since_epoch = utc_timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(
        call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))
    )


def utc_hour(instant: Column) -> Column:
    """Truncate an instant to its UTC hour, as a `timestamp_ntz`."""
    micros = unix_micros(instant)
    return _from_epoch_micros(micros - pmod(micros, lit(3_600_000_000)))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return utc_time(instant).cast("date")


def day_start(date: Column) -> Column:
    """Return the instant of midnight UTC on `date`."""
    return timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def local_day(utc_timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the local date in `time_zone`."""
    return convert_timezone(lit("UTC"), time_zone, utc_timestamp).cast("date")


def month_label(timestamp: Column) -> Column:
    """Format a date or `timestamp_ntz` as 'yyyy-MM'."""
    return date_format(timestamp.cast("date"), "yyyy-MM")


def month_number(timestamp: Column) -> Column:
    """Return the number of months since January of year 0 for a date or `timestamp_ntz`."""
    date = timestamp.cast("date")
    return year(date) * 12 + month(date) - 1


def full_days_between(start: Column, end: Column) -> Column:
    """Count the complete 24-hour days between two `timestamp_ntz` values."""
    return extract(lit("DAY"), end - start).cast("bigint")


def valid_zone_or_null(spark: SparkSession, column: str) -> Column:
    """Replace invalid time zone IDs with null, since converting with one would fail the job."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    quoted = ", ".join(
        f"'{zone_id}'" for zone_id in sorted({*zone_ids, *FIXED_OFFSET_ZONES})
    )
    return expr(f"CASE WHEN {column} IN ({quoted}) THEN {column} END")
