"""Process vendor requests as a stream, so that crash recovery repeats few calls or none.

The queue is a directory with one file per batch of requests, which Spark's file source reads one
at a time. The checkpointed offsets therefore track completed requests on any file system, and more
requests can be enqueued while the stream is running.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barlake.lake.snapshots import SnapshotStore
from barlake.lake.store import Lake
from barlake.operators.ranking import with_global_row_number
from barlake.schemas import DATE, INT, LONG, STRING, record
from barlake.sources.responses import BAR_REQUEST_KEY, log_failures, read_latest_bars
from barlake.sources.vendor import CALL_RESULT_SCHEMA, Vendor
from barlake.storage import exists, read_exact_paths, read_or_empty, write_table
from barlake.streaming.feeds import catch_up, read_file_stream

# Caps the calls repeated after a crash, while being large enough to amortize each batch's upsert.
BATCH_SIZE = 5_000

_REQUEST_SCHEMA = record(ticker=STRING, from_date=DATE, to_date=DATE)
_RESPONSE_SCHEMA = record(_REQUEST_SCHEMA, CALL_RESULT_SCHEMA)
_OUTCOME_SCHEMA = record(
    _REQUEST_SCHEMA, status=STRING, attempts=INT, n_bars=LONG, batch=LONG
)


@dataclass(frozen=True)
class RequestQueue:
    """A queue of bar requests, stored in ``lake`` under ``name`` with responses and checkpoints."""

    lake: Lake
    name: str = "bars"

    def add(self, requests: DataFrame, batch_size: int = BATCH_SIZE) -> int:
        """Enqueue ``(ticker, from_date, to_date)`` rows and return the number of new requests.

        Requests are deduplicated, including against earlier ones. Those without a ticker are
        dropped. Batches are ordered by ticker, so few ticker-months are upserted more than once.
        """
        if batch_size < 1:
            raise ValueError(f"batch_size must be positive, got {batch_size}")
        new_requests = (
            requests.where(F.col("ticker") != "")
            .to(_REQUEST_SCHEMA)
            .subtract(self.requests())
        )
        batch_col = F.floor((F.col("position") - 1) / batch_size).alias("batch")
        batched_requests = with_global_row_number(new_requests, BAR_REQUEST_KEY).select(
            *BAR_REQUEST_KEY, batch_col
        )
        if n_new := batched_requests.count():
            folder = self._path("requests", uuid.uuid4().hex)
            write_table(
                batched_requests.repartition("batch"), folder, partition_by=["batch"]
            )
        return n_new

    def requests(self) -> DataFrame:
        """Return all requests ever enqueued."""
        spark = self.lake.spark
        folder = self._path("requests")
        folders = [folder] if exists(spark, folder) else []
        return read_exact_paths(
            spark, folders, _REQUEST_SCHEMA, recursiveFileLookup="true"
        )

    def report(self) -> DataFrame:
        """Return completed requests with ``status``, ``attempts``, ``n_bars`` and ``batch``."""
        return read_or_empty(self.lake.spark, self._path("report"), _OUTCOME_SCHEMA)

    def stream(self) -> DataFrame:
        """Read the requests as a stream, one queued batch per trigger."""
        return read_file_stream(
            self.lake.spark,
            self._path("requests"),
            _REQUEST_SCHEMA,
            maxFilesPerTrigger=1,
        )

    def writer(self, vendor: Vendor, requests: DataFrame) -> DataStreamWriter:
        """Call the vendor for each batch of :meth:`stream` and upsert the bars into the lake.

        A batch's responses are persisted before they are processed. A crash during the calls
        repeats that batch's calls, and a later crash repeats none. Bars outside the requested date
        range are accepted. Where responses overlap, the latest wins, even across batches, and its
        sequence number is stored as the bar's ``seq``. Failed requests are only reported.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            response_store = SnapshotStore(
                self.lake.spark, self._path("answers", str(batch_id)), _RESPONSE_SCHEMA
            )
            if response_store.latest() is None:
                response_store.replace(
                    vendor.call_for_bars(batch_df, self.lake.width).to(_RESPONSE_SCHEMA)
                )
            fetched = read_latest_bars(response_store.read())
            self.lake.upsert_bars(fetched.rows, remember_seq=True)
            outcomes = fetched.report.withColumn("batch", F.lit(batch_id)).to(
                _OUTCOME_SCHEMA
            )
            write_table(
                outcomes, self._path("report"), mode="overwrite", partition_by=["batch"]
            )

        checkpoint_path = self._path("progress")
        return requests.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_path
        )

    def drain(self, vendor: Vendor) -> DataFrame:
        """Process all pending requests, resuming from the checkpoint, and return the report."""
        if exists(self.lake.spark, self._path("requests")):
            catch_up(self.stream(), [lambda requests: self.writer(vendor, requests)])
        report = self.report()
        log_failures(report)
        return report

    def _path(self, *parts: str) -> str:
        return self.lake.path("queues", self.lake.width.folder, self.name, *parts)
