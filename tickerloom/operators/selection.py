"""Filter a run's input by ticker and trailing period.

Filters are applied before any indicator is computed, so returns and indicator warm-up start inside the period.
"""

import calendar
import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    create_map,
    date_add,
    explode,
    lit,
    try_element_at,
    when,
)

from tickerloom.functions.times import day_start, utc_day

# Supported periods and their lengths in calendar months.
PERIOD_MONTHS = {"1mo": 1, "3mo": 3, "6mo": 6, "1y": 12, "2y": 24}
DEFAULT_PERIOD = "6mo"


def get_latest_day(landed: DataFrame) -> dt.date | None:
    """Return the latest UTC day with a bar. Periods end on this day by default, so reruns are reproducible."""
    return landed.agg(utc_day(F.max("bar_time"))).first()[0]


def period_to_months(period: Column) -> Column:
    """Return a period's length in months, or null if it is unknown. A null period uses `DEFAULT_PERIOD`."""
    months_by_period = create_map(
        *(lit(item) for pair in PERIOD_MONTHS.items() for item in pair)
    )
    return try_element_at(months_by_period, coalesce(period, lit(DEFAULT_PERIOD)))


def period_start_day(end_date: Column, months: Column | int) -> Column:
    """Return the first day of the period that spans `months` months and ends on `end_date`."""
    return date_add(add_months(end_date, -months), 1)


def resolve_period_bounds(
    period: str | None,
    as_of: dt.date | None,
    get_default_end_date: Callable[[], dt.date | None],
) -> tuple[dt.date, dt.date]:
    """Return the inclusive start and end dates of a period, or of all history if `period` is None.

    `get_default_end_date` is called only when a period is given without `as_of`.
    """
    if period is None:
        return dt.date.min, as_of or dt.date.max
    if period not in PERIOD_MONTHS:
        raise ValueError(
            f"Unknown period {period!r}; use one of {', '.join(PERIOD_MONTHS)}"
        )
    end_date = as_of or get_default_end_date() or dt.date.today()
    year, month = divmod(
        end_date.year * 12 + end_date.month - 1 - PERIOD_MONTHS[period], 12
    )
    exclusive_start = dt.date(
        year, month + 1, min(end_date.day, calendar.monthrange(year, month + 1)[1])
    )
    return exclusive_start + dt.timedelta(days=1), end_date


def select_tickers(
    landed: DataFrame, tickers: Sequence[str] | DataFrame | None
) -> DataFrame:
    """Filter rows to the tickers in a list or in a DataFrame's `ticker` column. None keeps all rows."""
    if tickers is None:
        return landed
    if isinstance(tickers, DataFrame):
        return landed.join(tickers.select("ticker"), "ticker", "left_semi")
    return landed.filter(col("ticker").isin(list(tickers)))


def filter_trailing_period(
    landed: DataFrame, period: str | None, as_of: dt.date | None = None
) -> DataFrame:
    """Filter rows to the period ending on `as_of`, using a predicate that is pushed down to the scan.

    If `period` is None, all history is kept, up to `as_of` if given.
    """
    if period is None and as_of is None:
        return landed
    start_date, end_date = (
        lit(str(day)).cast("date")
        for day in resolve_period_bounds(period, as_of, lambda: get_latest_day(landed))
    )
    return landed.filter(
        (col("bar_time") >= day_start(start_date))
        & (col("bar_time") < day_start(end_date + 1))
    )


def explode_by_period(bars: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Explode each clean bar into one row per `period` that contains it. All periods end on `as_of`."""
    end_date = lit(as_of).cast("date")
    day = col("date").cast("date")
    matching_periods = [
        when(day.between(period_start_day(end_date, months), end_date), period)
        for period, months in PERIOD_MONTHS.items()
    ]
    # Repartition before exploding so each bar is shuffled once. Windows by period and ticker reuse this partitioning.
    exploded = bars.repartition("ticker").withColumn(
        "period", explode(array(*matching_periods))
    )
    return exploded.filter(col("period").isNotNull())
