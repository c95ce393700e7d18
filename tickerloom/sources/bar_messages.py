"""Parsing and validation for the push feed: one JSON object per bar, timestamped in the exchange's local time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    convert_timezone,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    when,
    xxhash64,
)

from tickerloom.columns import BAR_KEY, EXTRAS_COLUMN, OHLCV, PRICE_COLUMNS
from tickerloom.functions.fields import other_members
from tickerloom.functions.parsing import parse_local_time, parse_price, parse_volume
from tickerloom.functions.times import valid_zone_or_null, utc_time
from tickerloom.operators.cleaning import deduplicate_by_arrival
from tickerloom.workspace import task_count

# Numbers may be quoted, so they are read as strings. The ticker is a variant to distinguish 123 from "123".
PAYLOAD_SCHEMA = (
    "struct<ticker: variant, date: string, tz: string, "
    "open: string, high: string, low: string, close: string, volume: string>"
)
MESSAGE_BAR_COLUMNS = (*BAR_KEY, *OHLCV, "message_id")


def parse_messages(messages_df: DataFrame, with_extras: bool = False) -> DataFrame:
    """Return one row per delivered message: its bar in UTC, or a rejection `reason` and the raw `payload`.

    `with_extras` adds an `extras` column with all other fields of an accepted message, with nested values as JSON.
    """
    # `from_json` ignores trailing content after the first value. To detect it, wrap the payload in an array, followed
    # by a sentinel that it cannot contain. The payload is one complete value if the sentinel is the second element.
    sentinel = xxhash64("payload").cast("string")
    json_array = concat(lit("["), "payload", lit(',{"date":"'), sentinel, lit('"}]'))
    values = from_json(
        json_array, f"array<{PAYLOAD_SCHEMA}>", {"allowSingleQuotes": "false"}
    )
    # Parsing costs far more than a shuffle, and the highly compressed feed files yield few input partitions.
    repartitioned_df = messages_df.repartition(task_count(messages_df.sparkSession))
    # The generator blocks predicate pushdown, so a filter on `reason` does not reparse the JSON for each field.
    parsed_df = repartitioned_df.select("*", explode(array(values)).alias("values"))
    parsed_df = parsed_df.withColumn(
        "bar", when(get("values", 1)["date"] == sentinel, get("values", 0))
    )

    is_string_ticker = schema_of_variant("bar.ticker") == "STRING"
    time_zone = valid_zone_or_null(messages_df.sparkSession, "bar.tz")
    parsed_df = parsed_df.withColumns(
        {
            "ticker": when(is_string_ticker, col("bar.ticker").cast("string")),
            "local": parse_local_time(col("bar.date")),
            "zone": when(col("bar.tz").isNull(), "UTC").otherwise(time_zone),
        }
    )
    reason = (
        when(col("bar").isNull(), "not_a_json_object")
        .when(coalesce("ticker", lit("")) == "", "bad_ticker")
        .when(col("local").isNull(), "bad_date")
        .when(col("zone").isNull(), "unknown_zone")
    )
    extras = other_members(
        when(reason.isNull(), col("payload")), (*BAR_KEY, "tz", *OHLCV)
    )
    return parsed_df.select(
        "message_id",
        utc_time(col("received_at")).alias("received_at"),
        "ticker",
        convert_timezone(col("zone"), lit("UTC"), "local").alias("date"),
        *(parse_price(col(f"bar.{name}")).alias(name) for name in PRICE_COLUMNS),
        parse_volume(col("bar.volume")).alias("volume"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("payload")).alias("payload"),
        *([extras.alias(EXTRAS_COLUMN)] if with_extras else []),
    )


def get_accepted_messages(parsed_df: DataFrame) -> DataFrame:
    """Return all accepted messages, including duplicates, with `extras` if present."""
    columns = (
        name
        for name in (*MESSAGE_BAR_COLUMNS, EXTRAS_COLUMN)
        if name in parsed_df.columns
    )
    return parsed_df.filter(col("reason").isNull()).select(*columns)


def get_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reasons."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        "message_id", "received_at", "reason", "payload"
    ).distinct()


def deduplicate_message_bars(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and date, keeping the accepted message with the lowest ID."""
    return deduplicate_by_arrival(
        get_accepted_messages(parsed_df), BAR_KEY, "message_id"
    )
