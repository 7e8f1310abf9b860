"""Ordered time series operations that avoid processing a whole series in one task.

Each series is split into time blocks, and windows are partitioned by key and block. Operations with
a bounded range copy overlapping rows from neighbouring blocks. Unbounded operations aggregate
within each block first, then merge only the boundary segments (at most two per block) per key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from aerostrata.functions.clock import HOUR, MICROSECOND, WEEK, period_index

ZERO_DURATION = timedelta(0)

# A per-row expression and an aggregate that can also merge partial results: sum, min or max.
Measure = tuple[Column, Callable[[str], Column]]


class Timeline:
    """Time series identified by ``keys``, ordered by ``time`` and partitioned into time blocks."""

    def __init__(
        self, keys: Sequence[str], time: str = "time", block: timedelta = WEEK
    ):
        self.keys = list(keys)
        self.time = time
        self.block = block

    def in_blocks(
        self,
        df: DataFrame,
        back: timedelta = ZERO_DURATION,
        ahead: timedelta = ZERO_DURATION,
    ) -> DataFrame:
        """Add ``block`` and pad each block with lookback (``back``) and lookahead (``ahead``) rows.

        The copies are flagged as ``borrowed``; drop them after computing the windows. Windows are
        ordered by the added ``clock`` column, the time in microseconds.
        """
        time = col(self.time)
        blocks = sequence(
            self._block_of(time - lit(ahead)), self._block_of(time + lit(back))
        )
        return df.withColumn("block", explode(blocks)).withColumns(
            {
                "borrowed": col("block") != self._block_of(time),
                "clock": period_index(time, MICROSECOND),
            }
        )

    def in_order(self) -> WindowSpec:
        """Return a window partitioned by series and block, and ordered by time."""
        return self._per_block().orderBy("clock")

    def between(self, start: timedelta, end: timedelta) -> WindowSpec:
        """Return a range window from ``start`` to ``end`` after the current row, inclusive."""
        return self.in_order().rangeBetween(start // MICROSECOND, end // MICROSECOND)

    def trailing(self, duration: timedelta) -> WindowSpec:
        """Return a range window of ``duration`` ending at the current row, excluding its start."""
        return self.between(MICROSECOND - duration, ZERO_DURATION)

    def until(self, end: timedelta) -> WindowSpec:
        """Return a range window over the block up to ``end`` after the current row, inclusive."""
        return self.in_order().rangeBetween(
            Window.unboundedPreceding, end // MICROSECOND
        )

    def spells(
        self,
        blocked_df: DataFrame,
        measures: Mapping[str, Measure],
        max_gap: timedelta = HOUR,
    ) -> DataFrame:
        """Sessionize ``in_blocks`` output, merging consecutive rows at most ``max_gap`` apart.

        Returns the keys, ``start_time``, ``end_time`` and the measures of each session (spell).
        """
        start = col("start_time")
        end = col("end_time")

        def merge_segments(segments: DataFrame) -> DataFrame:
            block_window = self._per_block().orderBy(start)
            is_new_session = start > lag(end).over(block_window) + lit(max_gap)
            return (
                segments.withColumn("after_break", is_new_session)
                .withColumn("spell", count_if("after_break").over(block_window))
                .groupBy(*self.keys, "block", "spell")
                .agg(
                    F.min(start).alias("start_time"),
                    F.max(end).alias("end_time"),
                    *(
                        agg_func(name).alias(name)
                        for name, (_, agg_func) in measures.items()
                    ),
                )
                .drop("spell")
            )

        measure_cols = {name: value for name, (value, _) in measures.items()}
        time_bounds = dict.fromkeys(["start_time", "end_time"], col(self.time))
        segments = merge_segments(
            blocked_df.filter(~col("borrowed")).withColumns(time_bounds | measure_cols)
        )
        is_interior = self._block_of(start - lit(max_gap)) == self._block_of(
            end + lit(max_gap)
        )
        return merge_segments(
            segments.withColumn("block", when(is_interior, col("block")))
        ).drop("block")

    def stretches(
        self, df: DataFrame, hit: Column, shortest: timedelta = ZERO_DURATION
    ) -> DataFrame:
        """Split each series into the intervals between rows that match ``hit``.

        Expects one row per series and timestamp. Returns the keys, ``last_before`` and
        ``next_after`` (the times of the bounding matches) and ``misses`` (the number of rows in
        between). ``last_before`` is null for the interval up to the first match, and rows after the
        last match form an interval with a null ``next_after``. Intervals between matches less than
        ``shortest`` apart are dropped.
        """
        last_before = col("last_before")
        next_after = col("next_after")
        meets_min_duration = coalesce(
            next_after - last_before >= lit(shortest), lit(True)
        )

        def merge_segments(segments: DataFrame, order_cols: list[str]) -> DataFrame:
            preceding_window = (
                self._per_block()
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            interval_start = coalesce(
                last_before, F.max("last_hit").over(preceding_window)
            )
            return (
                segments.withColumn("last_before", interval_start)
                .groupBy(*self.keys, "block", "last_before")
                .agg(
                    F.max(next_after).alias("next_after"),
                    F.sum("misses").alias("misses"),
                )
            )

        hit_time = when(hit, col(self.time))
        blocked_df = df.withColumns(
            {
                "block": self._block_of(col(self.time)),
                "last_before": lit(None).cast("timestamp_ntz"),
                "next_after": hit_time,
                "last_hit": hit_time,
                "misses": (~hit).cast("bigint"),
            }
        )
        is_interior = last_before.isNotNull() & next_after.isNotNull()
        segments = (
            merge_segments(blocked_df, [self.time])
            .withColumn("last_hit", F.max(next_after).over(self._per_block()))
            .filter(meets_min_duration)
            .withColumns(
                {"home": col("block"), "block": when(is_interior, col("block"))}
            )
        )
        return (
            merge_segments(segments, ["home", "last_before"])
            .filter(meets_min_duration)
            .drop("block")
        )

    def _block_of(self, time: Column) -> Column:
        return period_index(time, self.block)

    def _per_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "block")


CITY_TIMELINE = Timeline(["city_name"])
