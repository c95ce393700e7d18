"""Align a watchlist's tickers to a shared calendar: the union of their bar timestamps.

Only existing bars are shuffled; gaps are filled in the final stage. The input bars are read twice, so they
should be materialized or cached.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tickerloom.columns import WATCHLIST_KEY
from tickerloom.functions.times import month_number
from tickerloom.operators.series import Series
from tickerloom.workspace import materialize

# Watchlist entries per shard. The calendar is replicated to each shard so large watchlists are split across tasks.
ENTRIES_PER_SHARE = 256


def collect_in_list_order(*fields: str) -> Column:
    """Aggregate member fields into an array of structs in list order. Its size is bounded by the watchlist's."""
    return sort_array(collect_list(struct("list_position", *fields)))


def collect_watchlist_members(df: DataFrame) -> DataFrame:
    """Return one row per watchlist with its distinct `tickers` in the input, in list order."""
    return df.groupBy("watchlist_id").agg(
        _distinct_members()["ticker"].alias("tickers")
    )


def _distinct_members() -> Column:
    return sort_array(collect_set(struct("list_position", "ticker")))


def align_returns(bars: DataFrame, forward_fill: bool = True) -> DataFrame:
    """Compute each ticker's unrounded return on every calendar date, optionally forward-filling missing closes."""
    series = Series((*WATCHLIST_KEY, "share"))
    previous_close = (
        series.last_known("close") if forward_fill else series.previous("close")
    )
    filled_close = coalesce("close", previous_close) if forward_fill else col("close")
    return _calendar_grid(bars).select(
        "watchlist_id",
        "ticker",
        "date",
        "has_bar",
        filled_close.alias("filled_close"),
        (try_divide(filled_close, previous_close) - 1).alias("aligned_return"),
    )


def _calendar_grid(bars: DataFrame) -> DataFrame:
    """Return `has_bar` and `close` for every combination of watchlist, ticker with bars and calendar date."""
    shard = floor(col("list_position") / ENTRIES_PER_SHARE)
    calendars = (
        bars.groupBy("watchlist_id", "date")
        .agg(F.max(shard).alias("share"))
        .groupBy("watchlist_id")
        .agg(collect_list("date").alias("calendar"), F.max("share").alias("share"))
        .withColumn("share", explode(sequence(lit(0), "share")))
    )
    members = (
        bars.withColumn("share", shard)
        .repartition("watchlist_id", "share")
        .groupBy("watchlist_id", "share", "ticker")
        .agg(collect_list(struct("date", "close")).alias("own"))
    )
    # arrays_zip pads the shorter arrays with nulls, which line up with the dates that have no bar.
    dates = concat("own.date", array_except("calendar", "own.date"))
    cells = arrays_zip(dates, "own.close", array_repeat(lit(True), size("own")))
    grid = members.join(calendars, ["watchlist_id", "share"]).select(
        "watchlist_id",
        "share",
        "ticker",
        inline(cells).alias("date", "close", "has_bar"),
    )
    return grid.fillna(False, ["has_bar"])


def align_closes(bars: DataFrame) -> DataFrame:
    """Return one row per watchlist and date, with `tickers` and `closes` in list order. Missing closes are null."""
    members = materialize(collect_pivot_members(bars))
    return with_tickers(pivot_watchlist_closes(bars, members), members)


def collect_pivot_members(bars: DataFrame) -> DataFrame:
    """Return each watchlist's `tickers` with bars and their `positions` in list order, plus the `months` spanned."""
    months = sequence(month_number(F.min("date")), month_number(F.max("date")))
    members = bars.groupBy("watchlist_id").agg(
        _distinct_members().alias("members"), months.alias("months")
    )
    return members.selectExpr(
        "watchlist_id",
        "members.ticker tickers",
        "members.list_position positions",
        "months",
    )


def pivot_watchlist_closes(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Return a `closes` array per watchlist and date for the members from `collect_pivot_members`.

    This is a pivot whose columns may differ between watchlists. Rows are partitioned by watchlist and month
    so that large watchlists are split across tasks.
    """
    closes_by_date = (
        bars.withColumn("month", month_number(col("date")))
        .repartition("watchlist_id", "month")
        .groupBy("watchlist_id", "month", "date")
        .agg(collect_list(struct("list_position", "close")).alias("present"))
    )
    missing_positions = array_except("positions", "present.list_position")
    cells = arrays_zip(
        concat("present.list_position", missing_positions), "present.close"
    )
    return closes_by_date.join(
        _explode_months(members, "positions"), ["watchlist_id", "month"]
    ).select(
        "watchlist_id", "month", "date", sort_array(cells)["close"].alias("closes")
    )


def with_tickers(closes: DataFrame, members: DataFrame) -> DataFrame:
    """Add the matching `tickers` array to each row from `pivot_watchlist_closes`."""
    joined = closes.join(_explode_months(members, "tickers"), ["watchlist_id", "month"])
    return joined.select("watchlist_id", "date", "tickers", "closes")


def _explode_months(members: DataFrame, column: str) -> DataFrame:
    return members.select("watchlist_id", explode("months").alias("month"), column)


def pivot_closes(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot clean bars to one row per date and one close column per ticker. Intended for a few tickers."""
    columns = [
        F.max(when(col("ticker") == ticker, col("close"))).alias(ticker)
        for ticker in tickers
    ]
    return bars.filter(col("ticker").isin(list(tickers))).groupBy("date").agg(*columns)
