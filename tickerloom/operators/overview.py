"""Per-ticker overview that joins several reports built from the same clean bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tickerloom.operators.indicators import enrich
from tickerloom.operators.quality import validate
from tickerloom.operators.risk import compute_max_drawdowns
from tickerloom.operators.summary import summarize


def ticker_overview(bars: DataFrame) -> DataFrame:
    """Report each ticker's cumulative return, issue count, maximum drawdown and number of bars with `ma_7 > ma_30`.

    Each report scans only the columns it needs. With bars from a `CleanStore`, the reports and joins need no shuffle.
    """
    trends = (
        enrich(bars)
        .groupBy("ticker")
        .agg(count_if(col("ma_7") > col("ma_30")).alias("bullish_bars"))
    )
    reports = summarize(bars).join(validate(bars), "ticker").join(trends, "ticker")
    return reports.join(compute_max_drawdowns(bars), "ticker", "left").select(
        "ticker",
        "trading_days",
        "cumulative_return_percent",
        "issues",
        "max_drawdown_percent",
        "bullish_bars",
    )
