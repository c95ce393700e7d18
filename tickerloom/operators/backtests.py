"""Backtest signal-based trading strategies against a buy-and-hold benchmark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    product,
    stack,
    try_divide,
    when,
)

from tickerloom.columns import BAR_KEY
from tickerloom.functions import labels
from tickerloom.operators.adjustments import adjust_closes
from tickerloom.operators.series import Series

STARTING_CASH = 100


def buy_signals() -> dict[str, Column]:
    """Return each strategy's signal column: true to buy, false to sell, null for no signal."""
    short_ma, long_ma = col("ma_7"), col("ma_30")
    return {
        "trend": when(short_ma != long_ma, short_ma > long_ma),
        "rsi": labels.rsi_zone(col("rsi_14")) == "oversold",
    }


def backtest(enriched: DataFrame) -> DataFrame:
    """Compute trade counts and final value per ticker and strategy, assuming all-in or all-out trades and no costs.

    Trades execute at the adjusted close, only on bars with a positive close. Each signal is executed on the next
    such bar to avoid look-ahead bias.
    """
    series = Series(["strategy"])
    price = col("adjusted_close")
    holding = col("holding")
    stack_args = [
        arg for name, signal in buy_signals().items() for arg in (lit(name), signal)
    ]
    tradable_bars = adjust_closes(enriched).filter("close > 0")
    bars = tradable_bars.select(
        *BAR_KEY,
        price,
        stack(lit(len(stack_args) // 2), *stack_args).alias("strategy", "buy")
    )
    bars = bars.withColumn("holding", coalesce(series.last_known("buy"), lit(False)))

    was_holding = coalesce(series.previous(holding), lit(False))
    is_entry = holding & ~was_holding
    is_exit = was_holding & ~holding
    entry_price = last(when(is_entry, price), ignorenulls=True).over(series.so_far)
    is_valuation_bar = is_exit | (holding & series.following("date").isNull())
    trade_columns = {
        "bought": is_entry,
        "won": is_exit & (price > entry_price),
        "growth": when(is_valuation_bar, try_divide(price, entry_price)),
    }
    return (
        bars.withColumns(trade_columns)
        .groupBy("ticker", "strategy")
        .agg(
            count_if("bought").alias("trades"),
            count_if("won").alias("winning_trades"),
            max_by(holding, "date").alias("still_holding"),
            (STARTING_CASH * coalesce(product("growth"), lit(1.0))).alias(
                "final_value"
            ),
            try_divide(
                STARTING_CASH * max_by(price, "date"), min_by(price, "date")
            ).alias("hold_value"),
        )
    )
