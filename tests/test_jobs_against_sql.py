"""Compare each job that has reference SQL against it on sample, edge-case, and empty tables."""

import importlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from barlake.errors import EmptyUniverseError
from barlake.plans.catalog import Job, all_jobs
from tests.support import (
    NON_UTC_TIME_ZONE_CONF,
    SMALL_GROUPS_CONF,
    assert_tables_equal,
    run_sql,
    sample_data_dir,
)

JOBS_REQUIRING_DIM = (
    "refresh_ticker_dim",
    "backfill_universe",
    "backfill_from_responses",
    "backtest_from_lake",
)


def get_reference_sql(job: Job) -> str | None:
    sql_module = importlib.import_module(f"{job.__module__}_sql")
    return getattr(sql_module, f"{job.__name__.upper()}_SQL", None)


@dataclass
class Runs:
    job: Job
    sample: Future
    odd: Future
    empty: Future


@pytest.fixture(
    scope="module",
    params=[job for job in all_jobs().values() if get_reference_sql(job)],
)
def runs(request, spark, odd_tables, empty_tables) -> Iterator[Runs]:
    """Run one job concurrently on all three datasets, each in its own Spark session."""

    def run_job(data_dir: str, conf: dict[str, str]) -> pa.Table:
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return request.param(session, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        yield Runs(
            request.param,
            sample=pool.submit(run_job, sample_data_dir("sf0.001"), {}),
            odd=pool.submit(
                run_job, odd_tables, SMALL_GROUPS_CONF | NON_UTC_TIME_ZONE_CONF
            ),
            empty=pool.submit(run_job, empty_tables, {}),
        )


def test_matches_sql_on_sample_tables(runs):
    assert_tables_equal(
        runs.sample.result(),
        run_sql(sample_data_dir("sf0.001"), get_reference_sql(runs.job)),
    )


def test_matches_sql_on_edge_cases_with_split_groups_and_non_utc_time_zone(
    runs, odd_tables
):
    expected = run_sql(odd_tables, get_reference_sql(runs.job))
    assert expected.num_rows > 0
    assert_tables_equal(runs.odd.result(), expected)


def test_matches_sql_or_raises_on_empty_tables(runs, empty_tables):
    if runs.job.__name__ in JOBS_REQUIRING_DIM:
        with pytest.raises(EmptyUniverseError):
            runs.empty.result()
    else:
        assert_tables_equal(
            runs.empty.result(), run_sql(empty_tables, get_reference_sql(runs.job))
        )
