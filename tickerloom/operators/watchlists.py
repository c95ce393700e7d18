"""Operators that process all watchlists at once. A watchlist is a list of tickers and a period.

Popular tickers appear on many watchlists and skew the join key, so joins between watchlists and bars are
salted, unless the requests have been counted and are small enough to broadcast.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    explode,
    first,
    get,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from tickerloom.columns import WATCHLIST_KEY
from tickerloom.distributed.joins import MAX_BROADCAST_ROWS, lookup_join, salted_join
from tickerloom.functions.times import day_start
from tickerloom.operators.cleaning import clean_bars
from tickerloom.operators.selection import (
    period_start_day,
    get_latest_day,
    period_to_months,
)
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize, materialize_with_metrics


def list_length() -> Column:
    """Return the number of entries in a watchlist, including nulls and duplicates."""
    return zeroifnull(array_size("tickers")).cast("bigint")


def explode_tickers(watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and distinct non-null ticker, without normalising the ticker."""
    entries_df = watchlists.select(
        "watchlist_id", explode(array_distinct("tickers")).alias("ticker")
    )
    return entries_df.filter(col("ticker").isNotNull())


def build_ticker_requests(
    watchlists: DataFrame, default_as_of: dt.date | None
) -> DataFrame:
    """Return one request per watchlist and distinct entry, with its first list position and date range.

    The range is [`start`, `end`). An unknown period has a null start, so no bar matches.
    """
    last_day = coalesce("as_of", lit(default_as_of).cast("date"))
    months = period_to_months(col("period"))
    request_columns = {
        "start": period_start_day(last_day, months).cast("timestamp_ntz"),
        "end": date_add(last_day, 1).cast("timestamp_ntz"),
        "bad_period": months.isNull(),
        "tickers_requested": list_length(),
    }
    entries = transform(
        "tickers",
        lambda ticker, i: struct(
            ticker.alias("ticker"), (i + 1).alias("list_position")
        ),
    )
    # Sorting by ticker puts nulls first and duplicates right after their first occurrence, so this drops both.
    distinct_entries = F.filter(
        "entries",
        lambda entry, i: ~entry.ticker.eqNullSafe(get("entries", i - 1).ticker),
    )
    entries_df = watchlists.withColumns(
        {**request_columns, "entries": sort_array(entries)}
    )
    return entries_df.select("watchlist_id", *request_columns, inline(distinct_entries))


def estimate_requested_days(watchlists: DataFrame) -> int:
    """Estimate the total days requested across all entries, as a proxy for the daily bars they can select."""
    days = list_length() * period_to_months(col("period")) * 30
    return watchlists.agg(zeroifnull(F.sum(days))).first()[0]


def _in_period() -> Column:
    return (col("date") >= col("start")) & (col("date") < col("end"))


def select_bars(
    landed_df: DataFrame, watchlists: DataFrame, bars: DataFrame | None = None
) -> DataFrame:
    """Return each watchlist's clean bars within its period, with `list_position` and the period's `end`.

    Selects from `bars` if provided, which is required for values that depend on a ticker's full history.
    """
    requests_df = build_ticker_requests(watchlists, get_latest_day(landed_df)).drop(
        "bad_period", "tickers_requested"
    )
    requests_df, metrics = materialize_with_metrics(
        requests_df,
        *(
            unix_micros(bound).alias(name)
            for bound, name in zip(_request_bounds(), ("start", "end"))
        )
    )
    can_broadcast = metrics["rows"] <= MAX_BROADCAST_ROWS
    bounds = (metrics["start"], metrics["end"])
    if bars is None:
        # Push the overall date range down to the scan. If broadcastable, also apply per-ticker ranges before the shuffle.
        bar_time = col("bar_time")
        filtered_df = landed_df.filter(
            bar_time.between(
                *(timestamp_micros(lit(bound).cast("bigint")) for bound in bounds)
            )
        )
        ranges_df = (
            requests_df.groupBy("ticker")
            .agg(*_request_bounds())
            .toDF("wanted", "start", "end")
        )
        is_requested = (col("ticker") == col("wanted")) & bar_time.between(
            col("start"), col("end")
        )
        bars = clean_bars(
            filtered_df.join(broadcast(ranges_df), is_requested, "left_semi")
            if can_broadcast
            else filtered_df
        )
    joined_df = (
        bars.join(broadcast(requests_df), "ticker")
        if can_broadcast
        else salted_join(requests_df, bars, "ticker", "watchlist_id")
    )
    return joined_df.filter(_in_period()).drop("start")


def _request_bounds() -> list[Column]:
    """Return aggregates for the earliest start and latest end timestamps across requests."""
    return [
        day_start(F.min("start").cast("date")),
        day_start(F.max("end").cast("date")),
    ]


def compute_coverage(landed_df: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Report whether each requested ticker loaded, with the reason if it did not.

    Bars are counted once per distinct ticker and date range. The calendar bounds the number of ranges per
    ticker, which limits join fan-out.
    """
    requests_df = materialize(
        build_ticker_requests(watchlists, get_latest_day(landed_df))
    )
    requests_df = requests_df.withColumn("span", struct("ticker", "start", "end"))
    dates_df = clean_bars(landed_df).select("ticker", "date")
    counts_df = (
        requests_df.select("span", "span.*")
        .distinct()
        .join(
            dates_df.withColumnRenamed("ticker", "traded"),
            (col("ticker") == col("traded")) & _in_period(),
        )
        .groupBy("span")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    known_tickers_df = landed_df.select("ticker", lit(True).alias("known")).distinct()
    ranges_df = (
        requests_df.select("span", "ticker")
        .distinct()
        .join(counts_df, "span", "left")
        .join(known_tickers_df, "ticker", "left")
    )
    coverage_df = salted_join(
        requests_df, ranges_df.drop("ticker"), "span", spread_by="watchlist_id"
    ).fillna(0, ["row_count"])
    is_loaded = col("row_count") > 0
    reason = (
        when(col("bad_period"), "bad_period")
        .when(col("known").isNull(), "unknown_ticker")
        .when(~is_loaded, "no_bars_in_period")
    )
    return coverage_df.select(
        "watchlist_id",
        "ticker",
        is_loaded.alias("loaded"),
        "row_count",
        "first_date",
        "last_date",
        reason.alias("reason"),
        "tickers_requested",
        count_if(is_loaded)
        .over(Window.partitionBy("watchlist_id"))
        .alias("tickers_loaded"),
    )


def compute_load_status(
    requests_df: DataFrame,
    loaded_df: DataFrame,
    rows: DataFrame,
    files: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Derive each requested ticker's `status` in a file-based run from the `files`, their `rows` and `loaded_df`.

    The first matching status is used: 'bad_period', 'no_file', 'no_readable_bars', 'no_bars_in_period', 'loaded'.
    """
    join_keys = [*scope, "ticker"]
    readable_flags_df = files.select("ticker", lit(False).alias("readable")).union(
        rows.select("ticker", lit(True))
    )
    known_tickers_df, metrics = materialize_with_metrics(
        readable_flags_df.groupBy("ticker").agg(F.max("readable").alias("readable"))
    )
    status = (
        when(col("bad_period"), "bad_period")
        .when(isnull("readable"), "no_file")
        .when(~col("readable"), "no_readable_bars")
        .when(isnull("has_bars"), "no_bars_in_period")
        .otherwise("loaded")
    )
    file_status_df = lookup_join(
        requests_df,
        known_tickers_df,
        "ticker",
        join_keys[0],
        "left",
        at_most=metrics["rows"],
    )
    joined_df = file_status_df.join(
        loaded_df.select(*join_keys, lit(True).alias("has_bars")), join_keys, "left"
    )
    return joined_df.select(*join_keys, status.alias("status"))


def compute_equal_weight_index(bars: DataFrame) -> DataFrame:
    """Compute a daily equal-weight, buy-and-hold index per watchlist (base 100), from each ticker's first close.

    Each member's growth factor is forward-filled until its next bar, so a day's level is a plain sum. With a
    cumulative sum of changes, one extreme price would degrade floating-point precision on all later days.
    """
    series = Series(WATCHLIST_KEY)
    holdings_df = bars.filter("close > 0").select(
        "watchlist_id",
        col("date").cast("date").alias("traded_on"),
        date_sub(coalesce(series.following("date"), "end").cast("date"), 1).alias(
            "held_until"
        ),
        (col("close") / first("close").over(series.so_far)).alias("growth"),
    )
    daily_df = (
        holdings_df.filter("held_until >= traded_on")
        .withColumn(
            "utc_day",
            explode(sequence(unix_date("traded_on"), unix_date("held_until"))),
        )
        .withColumn("utc_day", date_from_unix_date("utc_day"))
        .groupBy("watchlist_id", "utc_day")
        .agg(
            F.sum("growth").alias("growth"),
            count("*").alias("started"),
            count_if(col("utc_day") == col("traded_on")).alias("members_traded"),
        )
        .withColumn(
            "members", F.max("started").over(Window.partitionBy("watchlist_id"))
        )
    )
    index_level = 100 * (
        (col("growth") + (col("members") - col("started"))) / col("members")
    )
    return daily_df.filter("members_traded > 0").select(
        "watchlist_id",
        "utc_day",
        index_level.alias("index_level"),
        "members",
        "members_traded",
    )
