"""Exponential moving averages and Wilder's RSI. Both are recursive, so window functions cannot express them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.columns import BAR_KEY, build_schema
from tickerloom.distributed.groups import map_groups, nan_to_null
from tickerloom.functions.recursions import decayed_sums
from tickerloom.operators.indicators import AVERAGE_LENGTHS, RSI_LENGTH

PASSTHROUGH_COLUMNS = (*BAR_KEY, "close")
EMA_WEIGHTS = {f"ema_{length}": 2 / (length + 1) for length in AVERAGE_LENGTHS}
WILDER_RSI = f"wilder_rsi_{RSI_LENGTH}"


def compute_smoothed_indicators(bars_df: DataFrame) -> DataFrame:
    """Compute EMAs and Wilder's RSI. Bars with a null close are dropped and do not reset the smoothing."""
    schema = ", ".join(
        [
            build_schema(*PASSTHROUGH_COLUMNS),
            *(f"{name} double" for name in (*EMA_WEIGHTS, WILDER_RSI)),
        ]
    )
    closes_df = bars_df.filter(col("close").isNotNull()).select(*PASSTHROUGH_COLUMNS)
    return map_groups(closes_df, ["ticker"], ["date"], _smooth_series, schema)


def _smooth_series(series: pa.RecordBatch) -> dict:
    closes = series["close"].to_numpy()
    return {
        **{name: series[name] for name in PASSTHROUGH_COLUMNS},
        **{name: _ema(closes, alpha) for name, alpha in EMA_WEIGHTS.items()},
        WILDER_RSI: nan_to_null(_wilder_rsi(closes)),
    }


def _ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average with smoothing factor `alpha`, seeded with the first value."""
    return decayed_sums(np.append(values[0], alpha * values[1:]), 1 - alpha)


def _wilder_rsi(closes: np.ndarray) -> np.ndarray:
    result = np.full(len(closes), np.nan)
    if len(closes) > RSI_LENGTH:
        changes = np.diff(closes)
        avg_gain, avg_loss = (
            _ema(
                np.append(moves[:RSI_LENGTH].mean(), moves[RSI_LENGTH:]), 1 / RSI_LENGTH
            )
            for moves in (np.maximum(changes, 0), np.maximum(-changes, 0))
        )
        np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=result[RSI_LENGTH:],
            where=avg_gain + avg_loss > 0,
        )
    return result
