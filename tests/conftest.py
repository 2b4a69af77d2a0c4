import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from barlake import small_files
from barlake.lake.store import Lake
from barlake.session import session_builder, using_settings
from barlake.sources.vendor import Vendor
from tests.fake_vendor import FakeTransport
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import NON_UTC_TIME_ZONE_CONF, SMALL_GROUPS_CONF


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        session_builder("barlake-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def remote_root(spark, tmp_path) -> str:
    """A URI for ``tmp_path`` that Spark can open, but Python and Arrow cannot."""
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def vendor(spark, tmp_path) -> Vendor:
    """A fake vendor that logs its calls in ``tmp_path``."""
    return Vendor(
        spark, partial(FakeTransport, tmp_path), parallel_calls=2, backoff_seconds=0
    )


@pytest.fixture
def file_reads(monkeypatch, tmp_path) -> Callable[[], list[tuple[str, list[str]]]]:
    """Force all month files to be read inside tasks, and log those reads.

    The returned function lists the paths and columns read since it was last called.
    """
    log_path = tmp_path / "reads.jsonl"
    original_opened = small_files.opened

    @contextmanager
    def open_with_logging(path: str) -> Iterator[SimpleNamespace]:
        def iter_batches(columns: list[str], **options):
            with log_path.open("a") as log_file:
                log_file.write(f"{json.dumps([path, columns])}\n")
            return file.iter_batches(columns=columns, **options)

        with original_opened(path) as file:
            yield SimpleNamespace(iter_batches=iter_batches)

    def drain_reads() -> list[tuple[str, list[str]]]:
        reads = [tuple(json.loads(line)) for line in log_path.read_text().splitlines()]
        log_path.write_text("")
        return [(path, columns) for path, columns in reads if "/bars/" in path]

    monkeypatch.setattr(small_files, "FEW_PATHS", 0)
    monkeypatch.setattr(small_files, "opened", open_with_logging)
    return drain_reads


@pytest.fixture
def tiny_groups(spark) -> Iterator[None]:
    with using_settings(spark, SMALL_GROUPS_CONF):
        yield


@pytest.fixture
def far_time_zone(spark) -> Iterator[None]:
    with using_settings(spark, NON_UTC_TIME_ZONE_CONF):
        yield
