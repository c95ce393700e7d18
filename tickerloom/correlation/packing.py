"""Pack each price series into a single row and assign it to a block.

A packed row holds `length`, the number of dates in its calendar, and the `positions` and values of its
non-null `closes`. `block` is its block ID, and `blocks` is the block count of its market or watchlist.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickerloom.distributed.joins import broadcast_if_small
from tickerloom.workspace import materialize

# A tile of two blocks of this size holds a million pairs and needs a few hundred megabytes.
BLOCK_SIZE = 1024

# Limit on series x dates. A market with a long history gets smaller blocks; watchlists span at most two years.
MAX_BLOCK_CELLS = 4_000_000

# Gives even a small market ten tiles, enough parallelism for one machine.
MIN_MARKET_BLOCKS = 4


def pack_market(
    bars: DataFrame, min_bars: int = 1, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Pack the series of each ticker with at least `min_bars` clean bars, aligned to the market-wide calendar."""
    calendar = _index_dates(bars.agg(_collect_sorted_dates()))
    indexed_bars = bars.join(broadcast_if_small(calendar), "date")
    series = materialize(
        _pack_series(indexed_bars, ["ticker"]).filter(col("bars") >= min_bars)
    )
    num_tickers, num_cells = series.agg(count("*"), zeroifnull(F.sum("length"))).first()
    num_blocks = math.ceil(
        max(num_tickers / block_size, num_cells / MAX_BLOCK_CELLS, MIN_MARKET_BLOCKS)
    )
    block_id = pmod(xxhash64("ticker"), lit(num_blocks)).cast("int")
    return series.withColumns({"block": block_id, "blocks": lit(num_blocks)})


def pack_watchlists(bars: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Pack the series of each watchlist, aligned to that watchlist's calendar. `bars` is read twice."""
    bars = bars.withColumn(
        "block", ((col("list_position") - 1) / block_size).cast("int")
    )
    calendars = bars.groupBy("watchlist_id").agg(
        _collect_sorted_dates(), (F.max("block") + 1).alias("blocks")
    )
    indexed_bars = bars.join(_index_dates(calendars), ["watchlist_id", "date"])
    return _pack_series(
        indexed_bars, ["watchlist_id", "ticker"], ["list_position", "block", "blocks"]
    )


def _collect_sorted_dates() -> Column:
    return sort_array(collect_set("date")).alias("dates")


def _index_dates(calendars: DataFrame) -> DataFrame:
    with_length = calendars.withColumn("length", size("dates"))
    return with_length.select("*", posexplode("dates").alias("position", "date")).drop(
        "dates"
    )


def _pack_series(
    indexed_bars: DataFrame, keys: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    non_null_close = when(col("close").isNotNull(), struct("position", "close"))
    return (
        indexed_bars.repartition(*keys)
        .groupBy(*keys, *extra_columns, "length")
        .agg(
            count("*").alias("bars"),
            sort_array(collect_list(non_null_close)).alias("known"),
        )
        .withColumns({"positions": col("known.position"), "closes": col("known.close")})
        .drop("known")
    )
