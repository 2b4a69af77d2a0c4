"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from barlake.functions.dates import DayRange
from barlake.operators.joins import join_lookup
from barlake.plans import bars, fundamentals, inputs, patterns, quality, strategies
from barlake.session import using_settings
from barlake.sources.tables import LandedTableSource
from tests.support import get_final_plan, sample_data_dir

# Lower the thresholds so that Spark treats the test data as skewed and too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def extract_read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", plan)


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, how):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    facts = spark.range(0, 60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("value")
    )
    lookup = spark.range(3000).groupBy(key).count()
    joined = join_lookup(facts, lookup, ["key"], how)
    with using_settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(joined.groupBy("key").agg(*map(F.max, joined.columns)))
    assert "skew=true" in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (bars.earliest_bars, 0),
        (fundamentals.filing_book_equity, 0),
        (strategies.ticker_cagr, 1),
        (strategies.ma_crossover_signal, 1),
        (strategies.drawdown_series, 1),
        (strategies.price_profile, 1),
        (quality.stale_price_runs, 1),
        (patterns.price_pattern_flags, 1),
        (patterns.chart_formations, 2),
        (strategies.walk_forward_selection, 2),
        (bars.resample_bars_fixed, 2),
        (bars.forward_filled_closes, 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, job, shuffles
):
    plan = get_final_plan(job(spark, sample_data_dir("sf0.001")))
    assert plan.count("ShuffleQueryStage") == shuffles
    assert plan.count("raw_bars.parquet") <= 1
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_daily_closes_use_column_pruning_and_partial_aggregation(spark):
    plan = get_final_plan(inputs.load_daily_closes(spark, sample_data_dir("sf0.001")))
    assert extract_read_schemas(plan) == [
        "seq:bigint,ticker:string,timestamp:bigint,close:double"
    ]
    assert re.search(r"HashAggregate.*partial_max_by", plan) and "Sort" not in plan


def test_parameter_sweep_computes_each_moving_average_once(spark):
    plan = get_final_plan(
        strategies.crossover_parameter_sweep(spark, sample_data_dir("sf0.001"))
    )
    assert len(re.findall(r"sum\(close#\d+\) windowspecdefinition", plan)) == 6


def test_backfill_pushes_down_date_and_ticker_filters(spark):
    source = LandedTableSource(spark, sample_data_dir("sf0.001"))
    fetched = source.fetch_bars(["A", "ZAQO"], DayRange.of("2024-01-01", "2024-01-31"))
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(fetched.rows)
    assert (
        "LessThan(timestamp,1706745600000)" in plan and "In(ticker, [A,ZAQO])" in plan
    )


def test_trade_time_range_is_pushed_down_to_bar_scan(spark):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            quality.reconcile_trades_with_bars(spark, sample_data_dir("sf0.001"))
        )
    pushdown_regex = r"raw_bars.*PushedFilters.*GreaterThanOrEqual\(timestamp,17\d+\), LessThanOrEqual"
    assert re.search(pushdown_regex, plan)


def test_nested_filing_schema_is_pruned_to_equity(spark):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            fundamentals.book_to_market_latest(spark, sample_data_dir("sf0.001"))
        )
    assert (
        "financials:struct<balance_sheet:struct<equity:struct<value:double>>>>" in plan
    )


def test_listings_are_partially_deduplicated_before_shuffle(spark):
    plan = get_final_plan(inputs.dim(spark, sample_data_dir("sf0.001")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
