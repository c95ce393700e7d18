"""Skew-resistant joins and size-checked broadcasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickerloom.workspace import materialize

MAX_BROADCAST_ROWS = 500_000

# Cap on salted keys, which bounds their broadcast size. Any other key is joined unsalted and holds
# less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow table and add a broadcast hint if it has at most `max_rows` rows.

    A larger table falls back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    rows = materialize(rows)
    return broadcast(rows) if rows.count() <= max_rows else rows


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Semi-join `rows` with `keys`, keeping hot keys distributed. `keys` should be materialized.

    If there are too many keys to broadcast, the result is materialized immediately: AQE would not split a
    skewed partition if a downstream step relied on the join's output partitioning.
    """
    if keys.count() <= max_rows:
        return rows.join(broadcast(keys), keys.columns, "left_semi")
    return materialize(rows.join(keys, keys.columns, "left_semi"))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Inner- or left-join `rows` to a narrow, materialized lookup table, keeping hot keys distributed.

    A small table is broadcast, and a larger one uses `salted_join`.
    Pass `at_most`, an upper bound on the table's row count, to skip counting it.
    """
    if (lookup.count() if at_most is None else at_most) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Inner- or left-join on `key`, salting the hot keys of `skewed`.

    A hot key's rows are salted by a hash of `spread_by`, and its rows in `other` are replicated for each salt.
    AQE cannot do this: it detects skew in a join's input but not in its fan-out.
    `skewed` is read twice, so it should be cheap to compute or materialized.
    """
    salt_counts = skewed.groupBy(key).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))
    salted = skewed.join(hot_keys, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated = other.join(hot_keys, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
