"""Streaming jobs that consume the push feed of JSON bar messages."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from tickerloom.columns import BAR_KEY, CORPORATE_ACTION_COLUMNS, OHLCV, build_schema
from tickerloom.distributed.joins import filter_by_keys, salted_join
from tickerloom.jobs.incremental import IndicatorTable
from tickerloom.operators.cleaning import deduplicate_by_arrival
from tickerloom.operators.signals import (
    BOARD_COLUMNS,
    build_signal_board,
    find_zone_entries,
)
from tickerloom.operators.watchlists import explode_tickers
from tickerloom.sinks.batches import TableSpec, materialize_with_time_range
from tickerloom.sources.bar_messages import (
    MESSAGE_BAR_COLUMNS,
    get_accepted_messages,
    parse_messages,
    get_rejected_messages,
)
from tickerloom.streaming.base import StreamJob
from tickerloom.workspace import materialize, run_concurrently

ACCEPTED_SPEC = TableSpec(
    build_schema(*MESSAGE_BAR_COLUMNS), ("message_id",), timed="date"
)
COUNTED_BARS_SPEC = TableSpec(
    f"{ACCEPTED_SPEC.schema}, messages bigint", BAR_KEY, timed="date"
)
QUARANTINE_SPEC = TableSpec(
    "message_id bigint, received_at timestamp_ntz, reason string, payload string",
    ("message_id",),
    timed="received_at",
)
SIGNALS_SPEC = TableSpec(
    f"{build_schema(*BOARD_COLUMNS)}, rsi_signal string, trend_signal string",
    ("ticker",),
)
ZONE_ENTRIES_SPEC = TableSpec(
    f"{build_schema(*BAR_KEY)}, zone string, rsi_14 double, close double",
    BAR_KEY,
    timed="date",
)
ALERTS_SPEC = TableSpec(
    f"watchlist_id bigint, {ZONE_ENTRIES_SPEC.schema}",
    ("watchlist_id", *BAR_KEY),
    timed="date",
)


class MessageLoader(StreamJob):
    """Upserts `bars`, keeping the lowest accepted message ID per bar, and writes rejected messages to `quarantine`."""

    sources = ("bar_messages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = self.open("accepted", ACCEPTED_SPEC)
        self.quarantine = self.open("quarantine", QUARANTINE_SPEC)
        self.result = self.open("bars", COUNTED_BARS_SPEC)

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return parse_messages(messages_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        run_concurrently(
            self.spark,
            lambda: self._load(parsed_df, batch_id),
            lambda: self._set_aside(parsed_df, batch_id),
        )

    def _load(self, parsed_df: DataFrame, batch_id: int) -> None:
        accepted_df, time_range = materialize_with_time_range(
            get_accepted_messages(parsed_df), "date"
        )
        new_df = self.accepted.append_unseen(
            accepted_df, batch_id, time_range
        ).withColumn("messages", lit(1))
        affected_keys_df = new_df.select(*BAR_KEY).distinct()
        existing_df = self.result.read(
            self.result.history(batch_id, time_range).join(
                affected_keys_df, list(BAR_KEY), "left_semi"
            )
        )
        min_by_exprs = (
            min_by(name, "message_id").alias(name) for name in (*OHLCV, "message_id")
        )
        bars_df = (
            existing_df.unionByName(new_df)
            .groupBy(*BAR_KEY)
            .agg(*min_by_exprs, F.sum("messages").alias("messages"))
        )
        self.result.append(bars_df, batch_id)

    def _set_aside(self, parsed_df: DataFrame, batch_id: int) -> None:
        rejected_df, time_range = materialize_with_time_range(
            get_rejected_messages(parsed_df), "received_at"
        )
        self.quarantine.append_unseen(rejected_df, batch_id, time_range)


class _SeriesJob(StreamJob):
    """Maintains the feed's enriched bars, and tables derived from the part of each series affected by a batch."""

    sources = ("bar_messages",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.indicators = IndicatorTable(spark, folder)

    @abstractmethod
    def derive(self, series_df: DataFrame, batch_id: int) -> None:
        """Update the job's derived tables from the output of `IndicatorTable.refresh`."""

    def prepare(self, messages_df: DataFrame) -> DataFrame:
        return get_accepted_messages(parse_messages(messages_df))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        bars_df = materialize(
            deduplicate_by_arrival(batch_df, BAR_KEY, "message_id").withColumnRenamed(
                "message_id", "seq"
            )
        )
        null_actions = dict.fromkeys(CORPORATE_ACTION_COLUMNS, lit(None).cast("double"))
        self.derive(
            self.indicators.refresh(bars_df.withColumns(null_actions), batch_id),
            batch_id,
        )


class SignalBoard(_SeriesJob):
    """Maintains the `board` table: each ticker's latest bar by date, with its RSI and trend signals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self.open("board", SIGNALS_SPEC)

    def derive(self, series_df: DataFrame, batch_id: int) -> None:
        self.result.append(build_signal_board(series_df), batch_id)


class WatchlistAlerts(_SeriesJob):
    """Maintains the `alerts` table: one row per watchlist for each bar where one of its tickers enters an RSI zone.

    These bars are also stored once per ticker in `zone_entries`. Only changes to that table fan out to the
    watchlists, either when a bar raises an alert or when a late-arriving bar retracts one.
    """

    def __init__(self, spark: SparkSession, folder: str, *, watchlists: DataFrame):
        super().__init__(spark, folder)
        self.followers = explode_tickers(watchlists)
        self.entries = self.open("zone_entries", ZONE_ENTRIES_SPEC)
        self.result = self.open("alerts", ALERTS_SPEC)

    def derive(self, series_df: DataFrame, batch_id: int) -> None:
        join_keys = list(BAR_KEY)
        affected_keys_df, time_range = materialize_with_time_range(
            series_df.filter("affected").select(*join_keys), "date"
        )
        existing_df = self.entries.read(
            self.entries.history(batch_id, time_range).join(
                affected_keys_df, join_keys, "left_semi"
            )
        )
        changes_df = self.entries.changes(
            existing_df,
            find_zone_entries(series_df).join(affected_keys_df, join_keys, "left_semi"),
        )
        changes_df, time_range = materialize_with_time_range(changes_df, "date")
        if changes_df.isEmpty():
            return
        self.entries.append(changes_df, batch_id)
        # Retract alerts from the watchlists that received them, even if they no longer contain the ticker.
        existing_alerts_df = self.result.read(
            filter_by_keys(
                self.result.history(batch_id, time_range), changes_df.select(*join_keys)
            )
        )
        alerts_df = salted_join(
            self.followers,
            changes_df.filter("NOT withdrawn"),
            "ticker",
            spread_by="watchlist_id",
        )
        self.result.append(self.result.changes(existing_alerts_df, alerts_df), batch_id)
