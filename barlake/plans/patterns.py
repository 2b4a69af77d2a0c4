"""Jobs that detect price patterns and cluster or search price shapes."""

from pyspark.sql import DataFrame, SparkSession

from barlake.learning import shapes
from barlake.learning.shape_search import find_similar_shapes
from barlake.operators.bars import ohlc_series
from barlake.plans import inputs
from barlake.research import patterns
from barlake.research.pivots import find_swing_pivots
from barlake.storage import new_shared_path, write_table


def price_pattern_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag breakouts, gaps and inside bars without look-ahead."""
    return patterns.flag_patterns(ohlc_series(inputs.load_price_bars(spark, data_dir)))


def pattern_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forward returns after each pattern with a baseline of all bars."""
    return patterns.returns_after_patterns(
        ohlc_series(inputs.load_price_bars(spark, data_dir))
    )


def swing_pivots(
    spark: SparkSession, data_dir: str, threshold: float = 0.05
) -> DataFrame:
    """Find the alternating swing highs and lows in each ticker's hourly closes."""
    return find_swing_pivots(inputs.load_hourly_closes(spark, data_dir), threshold)


def chart_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect double tops and head-and-shoulders formations in the daily closes."""
    return patterns.detect_chart_formations(inputs.load_daily_closes(spark, data_dir))


def price_shape_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster price windows into ``k`` shapes, save the centroids, and label every window."""
    windows = shapes.extract_price_shapes(inputs.load_daily_closes(spark, data_dir))
    model = shapes.fit_shapes(windows, k)
    write_table(
        shapes.vocabulary(spark, model), new_shared_path(spark, "shape-vocabulary")
    )
    return shapes.label_shapes(windows, model)


def similar_price_shapes(
    spark: SparkSession, data_dir: str, n: int = 5, radius_factor: float = 0.5
) -> DataFrame:
    """Find the ``n`` nearest neighbours of each ticker's latest price window in other tickers.

    A ``radius_factor`` of 1 makes the search exact; the default gives about 99% recall.
    """
    return find_similar_shapes(
        shapes.extract_price_shapes(inputs.load_daily_closes(spark, data_dir)),
        n,
        radius_factor,
    )
