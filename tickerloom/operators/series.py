"""Window frames over each ticker's clean bars, ordered by date.

Frames are measured in rows, not days. They all share the same partitioning and ordering, so any number of them
requires only one shuffle and one sort.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last, lead, row_number


class Series:
    """Time-series window helpers, partitioned by ticker and the `scope` columns."""

    def __init__(self, scope: Sequence[str] = ()):
        self.keys = (*scope, "ticker")
        # Sorting is fastest when the leading key has high cardinality.
        self._sort_keys = ("ticker", *scope)
        self.ordered = Window.partitionBy(*self._sort_keys).orderBy("date")

    def arrange(self, bars: DataFrame) -> DataFrame:
        """Repartition and sort bars to match the window spec before they are stored or cached."""
        return bars.repartition(*self._sort_keys).sortWithinPartitions(
            *self._sort_keys, "date"
        )

    @property
    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.ordered)

    def following(self, value: Column | str, offset: int = 1) -> Column:
        return lead(value, offset).over(self.ordered)

    def last_known(self, value: Column | str) -> Column:
        """Return the latest non-null value before the current bar."""
        return last(value, ignorenulls=True).over(self.earlier)

    def bars_after(self) -> Column:
        """Count the bars after the current one, avoiding the second sort that a descending window would need."""
        return count("*").over(self.whole) - row_number().over(self.ordered)

    def total(self, value: Column, length: int) -> Column:
        """Return the rolling sum over the last `length` bars, or null if the window is incomplete or contains a null.

        Spark recomputes a sliding frame's sum for every row. Adding a few lags into a partial sum and then
        adding lags of that sum takes half the time: 30 bars need nine additions.
        """
        stride = math.isqrt(length)
        covered_length = length - length % stride
        partial_sum = sum(
            (self.previous(value, lag) for lag in range(1, stride)), value
        )
        lagged_sums = [
            self.previous(partial_sum, lag) for lag in range(0, covered_length, stride)
        ]
        return reduce(
            add,
            lagged_sums
            + [self.previous(value, lag) for lag in range(covered_length, length)],
        )
