"""Incrementally maintained tables. Input rows may arrive out of order and may contain duplicates."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickerloom.columns import (
    BAR_COLUMNS,
    BAR_KEY,
    ENRICHED_COLUMNS,
    INDICATOR_COLUMNS,
    OHLCV,
    build_schema,
)
from tickerloom.distributed.joins import lookup_join
from tickerloom.operators.cleaning import get_latest_fetches, normalize
from tickerloom.operators.indicators import (
    AVERAGE_LENGTHS,
    RSI_LENGTH,
    VOLATILITY_LENGTH,
    enrich,
)
from tickerloom.operators.series import Series
from tickerloom.sinks.batches import (
    BatchTable,
    TableSpec,
    TimeRange,
    compute_time_range,
    materialize_with_time_range,
)
from tickerloom.workspace import materialize, materialize_with_metrics

LATEST_BARS_LAYOUT = TableSpec(
    build_schema(*BAR_KEY, *OHLCV, "fetch_id", "seq"), BAR_KEY, timed="date"
)
ENRICHED_BARS_LAYOUT = TableSpec(
    build_schema(*ENRICHED_COLUMNS, "seq"), BAR_KEY, timed="date"
)
TAILS_LAYOUT = TableSpec(
    "ticker string, closes array<struct<date: timestamp_ntz, close: double>>, serves_after timestamp_ntz",
    ("ticker",),
)

# The longest indicator window. Each tail keeps a buffer of extra bars so it also covers slightly late arrivals.
LOOKBACK_BARS = max(*AVERAGE_LENGTHS, VOLATILITY_LENGTH, RSI_LENGTH)
LOOKBACK_BUFFER_BARS = 15

# Below this average row count per task, output is rebalanced by month before writing to avoid small files.
FULL_TASK_ROWS = 50_000

# A stored bar counts as updated if any of these columns changes.
TRACKED_COLUMNS = ("close", *INDICATOR_COLUMNS)


def build_arrival_batch_filters(
    rows: DataFrame, arrival_column: str, num_batches: int
) -> list[Column]:
    """Build pushdown filters that split a table into similarly sized batches by arrival time."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    cutoffs = (
        rows.agg(
            percentile_approx(unix_micros(arrival_column), quantiles, 100)
        ).first()[0]
        if quantiles
        else None
    )
    after_cutoffs = [
        col(arrival_column) > timestamp_micros(lit(cutoff))
        for cutoff in cutoffs or [0] * len(quantiles)
    ]
    return [
        start & ~end for start, end in pairwise([lit(True), *after_cutoffs, lit(False)])
    ]


def upsert_fetches(table: BatchTable, landed: DataFrame) -> None:
    """Upsert landed rows into a `LATEST_BARS_LAYOUT` table. A bar is replaced in full, and only by a newer fetch."""
    batch_id, (rows, time_range) = table.next_batch(), materialize_with_time_range(
        get_latest_fetches(normalize(landed).select(*table.columns)), "date"
    )
    table.append(
        _select_bars_to_upsert(
            rows,
            table.history(batch_id, time_range),
            struct(bitwise_not("fetch_id"), "seq"),
        ),
        batch_id,
    )


class IndicatorTable:
    """Incremental table of enriched `bars` that keeps each bar's earliest arrival and writes only changed rows.

    Each batch also stores one small state row per ticker in `tails`, holding the closes that future bars depend on.
    Appending a day's bars therefore reads no history and writes only the new rows. A late bar causes the bars after
    it to be read and recomputed, and only a bar older than the tail requires reading the ticker's full series.
    Only the latest batch of tails is ever needed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.bars = BatchTable(spark, f"{folder}/enriched", ENRICHED_BARS_LAYOUT)
        self.tails = BatchTable(spark, f"{folder}/tails", TAILS_LAYOUT)

    def refresh(self, bars: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert clean bars (including `seq`) as the next batch and return the recomputed series, in which:

        - `affected` is true from a ticker's earliest new bar onward. Earlier bars are only lookback context,
          although the last of them has an accurate RSI.
        - `change_kind` is 'inserted' for a new bar, 'updated' if a tracked value changed, and null otherwise.

        Replaying the last `batch_id` is idempotent: it returns the same rows and writes only what is missing.
        """
        batch_id = self.bars.next_batch() if batch_id is None else batch_id
        tails = self._tails_before(batch_id)
        incoming = bars.select(*BAR_COLUMNS, "seq")
        if batch_id:
            # Join before materializing, while the clean bars still have the partitioning this join needs.
            incoming = _select_bars_to_upsert(
                incoming,
                self.bars.history(batch_id, compute_time_range(incoming, "date")),
                col("seq"),
            )
        incoming = materialize(incoming)
        refresh_plan = (
            incoming.groupBy("ticker")
            .agg(F.min("date").alias("earliest"))
            .join(tails, "ticker")
        )
        needs_full_history = col("earliest") <= col("serves_after")
        start = least(when(needs_full_history, col("closes")[0]["date"]), "earliest")
        refresh_plan, start_range = materialize_with_time_range(
            refresh_plan.withColumn("start", start), "start"
        )
        lookback = (
            refresh_plan.select("ticker", "start", inline("closes"))
            .filter("date < start")
            .drop("start")
        )
        stored = self.bars.history(batch_id, TimeRange(start_range.first))
        stored = lookup_join(
            stored, refresh_plan.select("ticker", "start"), "ticker", "date"
        )

        series = enrich(
            _merge_bars(
                lookback, self.bars.read(stored.filter("date >= start")), incoming
            )
        )
        change_kind = when(col("was").isNull(), "inserted").when(
            _has_changed(*TRACKED_COLUMNS), "updated"
        )
        series, metrics = materialize_with_metrics(series)
        series = series.withColumn("change_kind", when(col("affected"), change_kind))
        changed = series.filter(
            isnotnull("change_kind") | (col("affected") & _has_changed("seq"))
        )
        self.bars.append(
            changed,
            batch_id,
            rebalance=metrics["rows"] < FULL_TASK_ROWS * series.rdd.getNumPartitions(),
        )
        self.tails.append(
            tails.join(refresh_plan, "ticker", "left_anti").unionByName(
                _build_tails(series)
            ),
            batch_id,
        )
        return series.drop("was")

    def _tails_before(self, batch_id: int) -> DataFrame:
        previous_id = max(
            (stored_id for stored_id in self.bars.batches() if stored_id < batch_id),
            default=None,
        )
        if previous_id is None or previous_id in self.tails.batches():
            return (
                self.tails.history(batch_id)
                .filter(col("batch") == previous_id)
                .select(*self.tails.columns)
            )
        # The previous run wrote its bars but stopped before writing its tails, so rebuild them.
        return materialize(_build_tails(self.bars.read(self.bars.history(batch_id))))


def _select_bars_to_upsert(
    incoming: DataFrame, stored: DataFrame, precedence: Column
) -> DataFrame:
    """Return the incoming bars whose `precedence` value is lower than that of every stored version."""
    versions = stored.select(
        struct(*BAR_KEY, precedence.alias("standing")).alias("rival")
    )
    key_conditions = [col(name) == col("rival")[name] for name in BAR_KEY]
    return incoming.join(
        versions, [*key_conditions, col("rival.standing") <= precedence], "left_anti"
    )


def _merge_bars(
    lookback: DataFrame, stored: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Merge to one row per bar, with the stored version in `was` and `affected` set from the first new bar onward."""
    stored = stored.select(
        *BAR_COLUMNS, "seq", struct("*").alias("was"), lit(False).alias("is_new")
    )
    rows = stored.unionByName(
        incoming.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    # Each bar has at most two rows. Deduplicating them in series order saves a shuffle and a sort.
    window = Window.partitionBy("ticker").orderBy("date", desc("is_new"))
    date, stored_row = col("date"), col("was")
    merge_columns = {
        "was": coalesce(
            stored_row,
            when(lead(date).over(window) == date, lead(stored_row).over(window)),
        ),
        "affected": count_if("is_new").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        > 0,
        "beaten": lag(date).over(window).eqNullSafe(date),
    }
    rows = rows.unionByName(lookback, allowMissingColumns=True).withColumns(
        merge_columns
    )
    return rows.filter("NOT beaten").drop("beaten", "is_new")


def _build_tails(bars: DataFrame) -> DataFrame:
    """Build each ticker's lookback state, which is valid for bars dated after `serves_after`.

    Besides the recent closes, it always retains the first bar, the first non-null close, the first zero close, and
    the last non-null close before the recent ones, which is needed for forward filling.
    """
    series = Series()
    close = col("close")
    age = col("age")
    is_recent = age < LOOKBACK_BARS + LOOKBACK_BUFFER_BARS
    entry = struct("date", "close")
    retained_entries = array(
        F.min(entry),
        F.min(when(close.isNotNull(), entry)),
        F.min(when(close == 0, entry)),
        F.max(when(close.isNotNull() & ~is_recent, entry)),
    )
    closes = sort_array(
        array_union(
            array_compact(retained_entries), collect_list(when(is_recent, entry))
        )
    )
    valid_after = F.max(when(age == LOOKBACK_BUFFER_BARS, col("date")))
    bars_with_age = bars.select(*BAR_KEY, "close", series.bars_after().alias("age"))
    return bars_with_age.groupBy("ticker").agg(
        closes.alias("closes"), valid_after.alias("serves_after")
    )


def _has_changed(*columns: str) -> Column:
    """Check whether any of the columns differs from the stored row, using a null-safe comparison."""
    return struct(*columns) != struct(
        *(col("was")[name].alias(name) for name in columns)
    )
