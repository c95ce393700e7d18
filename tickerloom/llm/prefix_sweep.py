"""A sort-merge range join of keys to their matching prefixes, using only built-in Spark functions.

The strings that share a prefix form an interval in byte order, and any two such intervals are nested or disjoint.
Keys are sorted together with the interval endpoints. A sweep line pushes a prefix onto a stack where its interval
opens and pops it where it closes, so at each key the stack holds exactly the matching prefixes.

The events are range-partitioned evenly, splitting runs of equal keys if necessary. Each partition is seeded with
the prefixes that are open at its first event, and is then swept independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    last,
    least,
    length,
    lit,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tickerloom.workspace import materialize

# Event types, in their sort order at the same position. Each value is the number of stack entries the event pops.
OPEN, KEY, CLOSE = -1, 0, 1
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every string with that prefix.
HIGH_SENTINEL = b"\xff"


def match_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `item` in `keys` with a `stack` of the values whose prefixes match its `key`, shortest prefix first.

    `prefixes` has unique `prefix` strings, each with a `value`, and is read more than once. Inputs must have no nulls.
    """
    start = col("prefix").cast("binary")
    opens = prefixes.select(start.alias("at"), lit(OPEN).alias("event"), "value")
    closes = prefixes.select(
        concat(start, lit(HIGH_SENTINEL)).alias("at"), lit(CLOSE).alias("event")
    )
    points = keys.select(
        col("key").cast("binary").alias("at"), lit(KEY).alias("event"), "item"
    )
    events = points.unionByName(opens, allowMissingColumns=True).unionByName(
        closes, allowMissingColumns=True
    )
    events = materialize(events).repartitionByRange("at", "event", xxhash64("item"))
    events = materialize(events.withColumn("range", spark_partition_id()))

    sweep_window = (
        Window.partitionBy("range")
        .orderBy("at", "event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = events.unionByName(
        _open_at_range_starts(events, opens), allowMissingColumns=True
    )
    events = events.withColumn("height", -F.sum("event").over(sweep_window).cast("int"))
    max_height = events.agg(F.max("height")).first()[0] or 1

    def get_stack_entry(height: int) -> Column:
        """Return the value most recently pushed at this stack height."""
        pushed_value = when(
            (col("event") == OPEN) & (col("height") == height), col("value")
        )
        return last(pushed_value, ignorenulls=True).over(sweep_window)

    stack = F.slice(
        array(*map(get_stack_entry, range(1, max_height + 1))), 1, col("height")
    )
    return (
        events.withColumn("stack", stack)
        .filter(col("event") == KEY)
        .select("item", "stack")
    )


def _open_at_range_starts(events: DataFrame, opens: DataFrame) -> DataFrame:
    max_prefix_length = opens.agg(F.max(length("at"))).first()[0] or 0
    first_events = events.groupBy("range").agg(
        F.min(struct("at", "event")).alias("first")
    )
    lengths = explode(
        sequence(lit(0), least(length("first.at"), lit(max_prefix_length)))
    )
    prefixes = first_events.withColumn("length", lengths).withColumn(
        "at", substring("first.at", lit(1), "length")
    )
    precedes_range = (col("at") < col("first.at")) | (col("first.event") > OPEN)
    return materialize(
        prefixes.filter(precedes_range).select("range", "at").join(opens, "at")
    )
