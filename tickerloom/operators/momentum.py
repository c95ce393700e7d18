"""Momentum backtest: bucket tickers into quantiles by trailing return and hold each portfolio for a month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    max_by,
    product,
    zeroifnull,
)

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.distributed.ranking import with_global_row_number
from tickerloom.functions.numeric import percent_change, round_half_even
from tickerloom.functions.times import month_label, month_number
from tickerloom.operators.indicators import RETURN_DIGITS
from tickerloom.workspace import materialize_with_metrics

LOOK_BACK_MONTHS = 6
NUM_QUANTILES = 5


def backtest_momentum(
    adjusted_bars: DataFrame,
    lookback_months: int = LOOK_BACK_MONTHS,
    num_quantiles: int = NUM_QUANTILES,
) -> DataFrame:
    """Compute the member count and forward return per `month` and `quintile` from bars with an `adjusted_close`.

    The monthly price is the last positive adjusted close. Tickers priced both in that month and `lookback_months`
    earlier are ranked by descending return and split into `num_quantiles` buckets of near-equal size. The latest
    month and months with fewer tickers than buckets are excluded. `entered` counts members that were not in the
    bucket the previous month. A ticker with no price in the next month gets a zero return, so delistings are not
    dropped in hindsight (survivorship bias). `index_level` compounds each bucket's returns from a base of 100.
    """
    monthly_returns, metrics = materialize_with_metrics(
        _monthly_changes(adjusted_bars, lookback_months),
        F.max("number").alias("latest"),
    )
    members = monthly_returns.filter(
        isnotnull("past") & (col("number") < lit(metrics["latest"]))
    )
    # Rank all months in one global sort to avoid shuffling a whole month's tickers into a single task.
    ranked = with_global_row_number(members, ["number", desc("past"), "ticker"])
    month_stats = ranked.groupBy("number").agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    ranked = ranked.join(
        broadcast_if_small(month_stats.filter(col("size") >= num_quantiles)), "number"
    )
    ranked = ranked.withColumn(
        "quintile", expr(f"CAST({num_quantiles} * (place - first) div size + 1 AS int)")
    )

    is_same_quantile = _value_at_month_offset("quintile", -1).eqNullSafe(
        col("quintile")
    )
    portfolios = ranked.withColumn("stayed", is_same_quantile).groupBy(
        "number", "month", "quintile"
    )
    portfolios = portfolios.agg(
        count("*").alias("members"),
        count_if(~col("stayed")).alias("entered"),
        avg(zeroifnull("next")).alias("next_return_percent"),
    )
    cumulative_growth = product(1 + col("next_return_percent") / 100).over(
        Window.partitionBy("quintile").orderBy("number")
    )
    return portfolios.withColumn("index_level", 100 * cumulative_growth).drop("number")


def _monthly_changes(adjusted_bars: DataFrame, lookback_months: int) -> DataFrame:
    """Compute trailing (`past`) and one-month forward (`next`) percent returns per ticker and month with a price."""
    date, price = col("date"), col("price")
    by_month = adjusted_bars.filter("adjusted_close > 0").groupBy(
        "ticker", month_number(date).alias("number")
    )
    prices = by_month.agg(
        month_label(F.max(date)).alias("month"),
        max_by("adjusted_close", date).alias("price"),
    )
    trailing_return = round_half_even(
        percent_change(price, _value_at_month_offset("price", -lookback_months)),
        RETURN_DIGITS,
    )
    return prices.withColumns(
        {
            "past": trailing_return,
            "next": percent_change(_value_at_month_offset("price", 1), price),
        }
    ).drop("price")


def _value_at_month_offset(column_name: str, offset: int) -> Column:
    """Return the ticker's value `offset` calendar months away, or null if it has no row for that month."""
    return F.max(column_name).over(
        Window.partitionBy("ticker").orderBy("number").rangeBetween(offset, offset)
    )
