"""Data profiling: row counts, null counts, category frequencies and trading activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import exchange_hour, utc_date, utc_month_start
from barlake.functions.numbers import is_positive, nan_to_null
from barlake.operators.bars import deduplicate_bars, filter_priced_bars
from barlake.operators.joins import Tickers, filter_tickers
from barlake.operators.ranking import (
    exceeds_single_task,
    top_per_group,
    with_global_row_number,
    with_rank,
)
from barlake.operators.universe import with_membership

# Low-cardinality listing columns.
LISTING_CATEGORIES = (
    "market",
    "locale",
    "primary_exchange",
    "type",
    "active",
    "currency_name",
)

# 2^15 registers: a standard error of 0.6% in at most 32 kB per sketch.
_HLL_LG_CONFIG_K = 15


def profile_columns(df: DataFrame, scopes: Mapping[str, Column]) -> DataFrame:
    """Return every column's type and null count for each scope (named row filter), in one scan.

    NaN counts as null. ``position`` ranks the columns by descending null count.
    """

    def build_profile(scope: Column) -> Column:
        column_stats = []
        for name, data_type in df.dtypes:
            value = (
                nan_to_null(df[name]) if data_type in ("float", "double") else df[name]
            )
            column_stats.append(
                F.struct(
                    F.count_if(scope & value.isNotNull()).alias("n_filled"),
                    F.lit(name).alias("column_name"),
                    F.lit(data_type).alias("data_type"),
                    F.count_if(scope).alias("n_rows"),
                )
            )
        return F.sort_array(F.array(*column_stats))

    profiles = df.agg(
        *[build_profile(scope).alias(name) for name, scope in scopes.items()]
    )
    return (
        profiles.unpivot([], list(scopes), "scope", "entries")
        .select("scope", F.posexplode("entries").alias("index", "entry"))
        .select(
            "scope",
            "entry.column_name",
            "entry.data_type",
            "entry.n_rows",
            (F.col("entry.n_rows") - F.col("entry.n_filled")).alias("n_null"),
            "entry.n_filled",
            (F.col("index") + 1).alias("position"),
        )
    )


def category_counts(
    df: DataFrame,
    scopes: Mapping[str, Column],
    columns: Sequence[str] = LISTING_CATEGORIES,
) -> DataFrame:
    """Count rows per scope, column and non-null value, ranked by descending frequency.

    Columns missing from ``df`` are skipped.
    """
    present_cols = [name for name in columns if name in df.columns]
    value_map = F.map_from_arrays(
        F.lit(present_cols), F.array(*[df[n].cast("string") for n in present_cols])
    )
    matching_scopes = F.array(*[F.when(scope, name) for name, scope in scopes.items()])
    counts = (
        df.withColumn("scope", F.explode(matching_scopes))
        .select(
            "scope",
            F.explode(value_map.cast("map<string,string>")).alias(
                "column_name", "value"
            ),
        )
        .dropna()
        .groupBy("scope", "column_name", "value")
        .agg(F.count("*").alias("n_rows"))
    )
    order_by = [F.desc("n_rows"), "value"]
    ranked = with_rank(
        counts, ["scope", "column_name"], order_by, split=exceeds_single_task(df)
    )
    return ranked.select(*counts.columns, F.col("rank").cast("int").alias("position"))


def bar_counts(bars: DataFrame, members: DataFrame) -> DataFrame:
    """Count bars and distinct timestamps per ticker, ranked by descending bar count.

    ``in_universe`` flags the tickers in ``members``.
    """
    counts = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), F.count_distinct("timestamp").alias("n_times")
    )
    flagged = with_membership(counts, members, "in_universe")
    return with_global_row_number(flagged, [F.desc("n_bars"), "ticker"])


def volume_by_hour(bars: DataFrame) -> DataFrame:
    """Return each ticker's volume distribution by hour of day in the exchange's time zone."""
    hourly_volume = F.sum("volume")
    return (
        deduplicate_bars(bars.where(is_positive("volume")))
        .groupBy("ticker", exchange_hour("timestamp").alias("local_hour"))
        .agg(
            F.count("*").alias("n_bars"),
            F.avg("volume").alias("mean_volume"),
            (
                hourly_volume / F.sum(hourly_volume).over(Window.partitionBy("ticker"))
            ).alias("volume_share"),
        )
    )


def top_tickers_by_dollar_volume(
    bars: DataFrame, tickers: Tickers | None = None, n: int = 20
) -> DataFrame:
    """Return the top ``n`` tickers by dollar volume per UTC month, with their share of its total."""
    monthly_turnover = (
        deduplicate_bars(
            filter_tickers(
                filter_priced_bars(bars).where(is_positive("volume")), tickers
            )
        )
        .groupBy(utc_month_start("timestamp").alias("month_start"), "ticker")
        .agg(F.sum(F.col("close") * F.col("volume")).alias("dollar_volume"))
    )
    totals = monthly_turnover.groupBy("month_start").agg(
        F.sum("dollar_volume").alias("total")
    )
    order_by = [F.round("dollar_volume").desc(), "ticker"]
    share = F.try_divide("dollar_volume", "total").alias("share")
    return (
        top_per_group(monthly_turnover, ["month_start"], order_by, n)
        .join(totals, "month_start")
        .select("month_start", "position", "ticker", "dollar_volume", share)
    )


def daily_activity_sketches(trades: DataFrame) -> DataFrame:
    """Return the row count and mergeable HyperLogLog sketches of tickers and trades per UTC day."""
    return trades.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("n_rows"),
        # Hash the ticker first, because HLL sketches ignore empty strings.
        F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_LG_CONFIG_K).alias("tickers"),
        F.hll_sketch_agg("trade_id", _HLL_LG_CONFIG_K).alias("trades"),
    )


def activity_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickers and trades per day, per week and overall from the daily sketches."""
    period_by_grain = F.create_map(
        *(F.lit("day"), F.col("day")),
        *(F.lit("week"), F.trunc("day", "week")),
        *(F.lit("all"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(period_by_grain).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("day")).alias("period_start"),
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
            F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("n_trades"),
        )
        .drop("period")
    )
