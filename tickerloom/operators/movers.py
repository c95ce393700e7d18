"""The biggest single-bar price moves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tickerloom.columns import BAR_KEY, MOVE_COLUMNS
from tickerloom.functions.labels import direction

# Number of top moves retained per run and shown per report.
MOVERS_KEPT = 20
MOVERS_REPORTED = 10


def biggest_moves(
    bars: DataFrame, scope: Sequence[str] = (), keep: int = MOVERS_KEPT
) -> DataFrame:
    """Return the top `keep` bars per scope by absolute daily return, with their rank in `place`.

    Ties are broken by ticker and date, and null returns rank last. Each task first selects its local top
    `keep` rows per scope, so a large scope is never shuffled in full to a single partition.
    """
    moves = bars.select(*scope, *MOVE_COLUMNS)
    sort_key = coalesce(-F.abs("daily_return_percent"), lit(1.0))
    if scope:
        rank = row_number().over(Window.partitionBy(*scope).orderBy(sort_key, *BAR_KEY))
        ranked = moves.withColumn("place", rank).filter(col("place") <= keep)
    else:
        sorted_moves = sort_array(collect_list(struct(sort_key, *MOVE_COLUMNS)))
        top_moves = (
            moves.orderBy(sort_key, *BAR_KEY)
            .limit(keep)
            .agg(sorted_moves.alias("moves"))
        )
        ranked = top_moves.select(posexplode("moves")).select(
            "col.*", (col("pos") + 1).alias("place")
        )
    return ranked.select(*scope, *MOVE_COLUMNS, col("place").cast("bigint"))


def with_direction(moves: DataFrame) -> DataFrame:
    """Label each move as a gain or a loss."""
    return moves.withColumn("direction", direction(col("daily_return_percent")))
