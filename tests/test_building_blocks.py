"""Tests for join, ranking, connected component, date and storage helpers."""

import random
from datetime import date, datetime, timedelta, timezone
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake import storage
from barlake.functions import dates
from barlake.functions.literals import create_local_df
from barlake.operators import ranking
from barlake.operators.components import with_component_id
from barlake.operators.joins import asof_join
from barlake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from barlake.session import get_shuffle_partitions, using_settings
from tests.support import at, day, collect_in_order, rows


def test_asof_join_takes_latest_row_including_nulls(spark):
    right_rows = [
        ("A", "2024-01-01", 1.0),
        ("A", "2024-01-10", None),
        ("B", "2024-02-01", 3.0),
    ]
    right = create_local_df(
        spark,
        [(ticker, day(known), cap) for ticker, known, cap in right_rows],
        record(ticker=STRING, known=DATE, cap=DOUBLE),
    )
    left_rows = [("A", None), ("A", day("2024-01-10")), ("B", day("2024-01-10"))]
    left = create_local_df(spark, left_rows, record(ticker=STRING, asked=DATE))

    def get_matches(strict: bool) -> list[tuple]:
        return [
            row[2:]
            for row in rows(asof_join(left, right, "asked", "known", strict=strict))
        ]

    assert get_matches(strict=False) == [
        (None, None),
        (day("2024-01-10"), None),
        (None, None),
    ]
    assert get_matches(strict=True) == [
        (None, None),
        (day("2024-01-01"), 1.0),
        (None, None),
    ]


def test_row_numbers_and_mean_ranks_across_range_partitions(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("aaaab"), rng.randrange(12), row_id) for row_id in range(300)
    ]
    df = create_local_df(spark, records, record(group=STRING, value=LONG, id=LONG))
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ranking.with_global_row_number(df, [F.desc("value"), "id"])
        ranked = ranking.with_mean_rank(df, ["group"], "value", "mean_rank", split=True)

    sorted_records = sorted(records, key=lambda row: (-row[1], row[2]))
    assert rows(numbered, "position", "id") == [
        (i, row[2]) for i, row in enumerate(sorted_records, 1)
    ]
    expected = pd.DataFrame(records).groupby(0)[1].rank()
    assert rows(ranked, "id", "mean_rank") == list(expected.items())


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    nodes = [f"T{i:03d}" for i in range(260)]
    random.Random(2).shuffle(nodes)
    chain, (hub, *spokes), isolated = nodes[:100], nodes[100:250], nodes[250:]
    edges = [
        *zip(chain, chain[1:]),
        *[(hub, spoke) for spoke in spokes],
        (isolated[0], isolated[0]),
    ]
    component_ids = with_component_id(
        create_local_df(spark, [[node] for node in nodes], record(ticker=STRING)),
        create_local_df(spark, edges + edges[:5], record(ticker=STRING, peer=STRING)),
    )
    components = [chain, [hub, *spokes], *[[node] for node in isolated]]
    assert dict(rows(component_ids)) == {
        node: min(component) for component in components for node in component
    }


@pytest.mark.usefixtures("far_time_zone")
def test_exchange_date_and_hour_follow_daylight_saving(spark):
    expected = {
        at("1969-12-31T23:59:59.5"): (day("1969-12-31"), day("1969-12-31"), 18),
        at("2024-03-10T04:59"): (day("2024-03-10"), day("2024-03-09"), 23),
        at("2024-03-10T07:00"): (day("2024-03-10"), day("2024-03-10"), 3),
        at("2024-03-11T04:00"): (day("2024-03-11"), day("2024-03-11"), 0),
    }
    df = create_local_df(
        spark, [[timestamp] for timestamp in expected], record(time=TIMESTAMP)
    )
    actual = df.select(
        "time",
        dates.utc_date("time").alias("utc"),
        dates.exchange_date("time").alias("local"),
        dates.exchange_hour("time").alias("hour"),
    )
    assert {row[0]: row[1:] for row in rows(actual)} == expected


def test_time_sort_key_orders_boundary_values_exactly(spark):
    times = [
        "0001-01-01",
        "2024-01-01",
        "2024-01-01T00:00:00.000001",
        "9999-12-31T23:59:59",
    ]
    keys = [
        (at(time), tiebreaker)
        for time in times
        for tiebreaker in (-(2**63), 0, 1, 2**63 - 1)
    ]
    df = create_local_df(spark, keys[::-1], record(time=TIMESTAMP, tie=LONG))
    assert collect_in_order(df.orderBy(dates.time_sort_key("time", "tie"))) == keys


def test_parses_date_and_timestamp_arguments():
    evening = datetime(2024, 1, 31, 22, tzinfo=timezone(timedelta(hours=-5)))
    assert dates.parse_day(evening) == date(2024, 1, 31)
    assert dates.parse_utc_timestamp(evening).isoformat() == "2024-02-01T03:00:00+00:00"
    assert (
        dates.parse_utc_timestamp(date(2024, 2, 1)).isoformat()
        == "2024-02-01T00:00:00+00:00"
    )


def test_shared_paths_are_unique_and_under_shared_root(spark):
    first = storage.new_shared_path(spark, "x")
    second = storage.new_shared_path(spark, "x")
    shared_root = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or storage.get_shared_root(spark)
    assert first != second and second.startswith(shared_root)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_write_table_leaves_session_config_unchanged(spark, tmp_path):
    before = spark.conf.getAll
    storage.write_table(spark.range(1), str(tmp_path / "table"))
    assert spark.conf.getAll == before


def test_shuffle_partitions_use_default_parallelism_unless_configured(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    assert get_shuffle_partitions(session) == 13
    session.conf.unset("spark.sql.shuffle.partitions")
    assert get_shuffle_partitions(session) == spark.sparkContext.defaultParallelism
