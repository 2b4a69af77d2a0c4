"""Skew-aware window operations over per-ticker time series.

A window partitioned by ticker sends a ticker's entire history to one task. That is fine for daily
data, which has at most one row per date, but bars can be arbitrarily skewed towards one ticker.
:class:`Series` therefore counts rows per ticker first. Non-skewed tickers use a plain window.
Skewed tickers are split into equal-sized segments, and each segment receives the context it needs
from the others: overlapping rows for rolling windows, and one summary row per segment for running
aggregates. Both paths produce the same results.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barlake.operators.ranking import with_global_row_number
from barlake.session import get_max_group_rows, get_shuffle_partitions

SEGMENT = "_segment"
SEGMENT_KEY = ("ticker", SEGMENT)
_POSITION = "_position"

# Above this many skewed tickers, segment every ticker instead of listing them in an isin filter.
_MAX_NAMED_TICKERS = 1_000

# Segments are hash-partitioned, so load balances only if each task gets several. The minimum
# segment size keeps the overhead of overlapping rows low.
_SEGMENTS_PER_TASK, _LEAST_SEGMENT_ROWS = 8, 5_000

Transform = Callable[[DataFrame], DataFrame]
WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def repartition_by_ticker(rows: DataFrame) -> DataFrame:
    """Repartition by ticker into a fixed partition count, for compute-heavy windows on small groups.

    Adaptive query execution sizes partitions by bytes and would coalesce them into a few slow tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), "ticker")


@dataclass(frozen=True, eq=False)
class Series:
    """A time series that is unique on ticker and ``order``, partitioned for window operations.

    ``whole`` holds the unsegmented tickers, and ``segments`` holds the skewed ones, if any.
    """

    order: str
    whole: DataFrame
    segments: DataFrame | None = None
    segment_rows: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: str = "timestamp",
        deduplicate: Transform = lambda rows: rows,
    ) -> "Series":
        """Create a series, counting rows per ticker and splitting skewed tickers into segments.

        ``deduplicate`` must make the rows unique on ticker and ``order``. For non-skewed tickers,
        it shares one shuffle with all subsequent windows.
        """
        max_rows = get_max_group_rows(rows.sparkSession)
        counts = rows.groupBy("ticker").count()
        skewed_tickers = counts.where(F.col("count") > max_rows).take(
            _MAX_NAMED_TICKERS + 1
        )
        if not skewed_tickers:
            return cls(order, deduplicate(repartition_by_ticker(rows)))
        if len(skewed_tickers) > _MAX_NAMED_TICKERS:
            deduplicated = deduplicate(rows)
            return cls(
                order,
                deduplicated.limit(0),
                _assign_segments(deduplicated, order, max_rows),
                max_rows,
            )
        is_skewed = F.col("ticker").isin([row.ticker for row in skewed_tickers])
        whole = deduplicate(repartition_by_ticker(rows.where(~is_skewed)))
        rows_per_task = sum(
            row["count"] for row in skewed_tickers
        ) // get_shuffle_partitions(rows.sparkSession)
        segment_rows = min(
            max_rows, max(rows_per_task // _SEGMENTS_PER_TASK, _LEAST_SEGMENT_ROWS)
        )
        return cls(
            order,
            whole,
            _assign_segments(deduplicate(rows.where(is_skewed)), order, segment_rows),
            segment_rows,
        )

    @classmethod
    def bounded(cls, rows: DataFrame, order: str) -> "Series":
        """Create an unsegmented series from unique rows known to be few per ticker, e.g. daily."""
        return cls(order, repartition_by_ticker(rows))

    @property
    def frame(self) -> DataFrame:
        """All rows as one DataFrame."""
        return self.apply(lambda whole: whole, lambda segments: segments)

    def apply(
        self, transform_whole: Transform, transform_segments: Transform
    ) -> DataFrame:
        """Transform the unsegmented and segmented rows separately and union the results."""
        result = transform_whole(self.whole)
        if self.segments is None:
            return result
        return result.unionByName(
            transform_segments(self.segments).select(*result.columns)
        )

    def where(self, condition: Column) -> "Series":
        """Filter by ``condition``. Subsequent windows treat the remaining rows as consecutive."""
        return self._mapped(
            lambda whole: whole.where(condition),
            lambda segments: _assign_segments(
                segments.where(condition), self.order, self.segment_rows
            ),
        )

    def rolling(
        self, *steps: WindowColumns, before: int = 0, after: int = 0
    ) -> "Series":
        """Add the window columns returned by each step, in order.

        Combined, the steps may look back at most ``before`` rows and ahead at most ``after`` rows.
        """

        def add_columns(rows: DataFrame, *key: str) -> DataFrame:
            for step in steps:
                rows = rows.withColumns(step(self._window(*key)))
            return rows

        def add_columns_with_overlap(segments: DataFrame) -> DataFrame:
            first, current, last = (
                _segment_at(n, self.segment_rows) for n in (-after, 0, before)
            )
            padded = segments.withColumn(SEGMENT, F.explode(F.sequence(first, last)))
            return add_columns(padded, *SEGMENT_KEY).where(F.col(SEGMENT) == current)

        return self._mapped(
            lambda whole: add_columns(whole, "ticker"), add_columns_with_overlap
        )

    def running_max(self, name: str, value: Column) -> "Series":
        """Add the running maximum of ``value`` per ticker, including the current row."""
        return self._with_extreme(name, value, F.max, F.greatest, Window.currentRow, -1)

    def overall_min(self, name: str, value: Column) -> "Series":
        """Add the minimum of ``value`` over the ticker's entire history to each row."""
        frame_end = Window.unboundedFollowing
        return self._with_extreme(name, value, F.min, F.least, frame_end, frame_end)

    def _with_extreme(
        self,
        name: str,
        value: Column,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
        row_frame_end: int,
        segment_frame_end: int,
    ) -> "Series":
        def aggregate_within(*key: str) -> Column:
            row_frame = self._window(*key).rowsBetween(
                Window.unboundedPreceding, row_frame_end
            )
            return agg_fn(value).over(row_frame)

        def aggregate_across_segments(segments: DataFrame) -> DataFrame:
            segment_window = Window.partitionBy("ticker").orderBy(SEGMENT)
            segment_frame = segment_window.rowsBetween(
                Window.unboundedPreceding, segment_frame_end
            )
            cross_segment_agg = agg_fn(agg_fn(value)).over(segment_frame).alias(name)
            joined = segments.join(
                segments.groupBy(*SEGMENT_KEY).agg(cross_segment_agg), list(SEGMENT_KEY)
            )
            return joined.withColumn(
                name, combine_fn(aggregate_within(*SEGMENT_KEY), F.col(name))
            )

        return self._mapped(
            lambda whole: whole.withColumn(name, aggregate_within("ticker")),
            aggregate_across_segments,
        )

    def _window(self, *key: str) -> WindowSpec:
        return Window.partitionBy(*key).orderBy(self.order)

    def _mapped(
        self, transform_whole: Transform, transform_segments: Transform
    ) -> "Series":
        segments = None if self.segments is None else transform_segments(self.segments)
        return replace(self, whole=transform_whole(self.whole), segments=segments)


def _assign_segments(rows: DataFrame, order: str, segment_rows: int) -> DataFrame:
    numbered = with_global_row_number(rows, ["ticker", order], _POSITION)
    return numbered.withColumn(SEGMENT, _segment_at(0, segment_rows))


def _segment_at(offset: int, segment_rows: int) -> Column:
    """Return the segment index of the row ``offset`` positions after the current row."""
    return F.floor((F.col(_POSITION) - 1 + offset) / segment_rows)
