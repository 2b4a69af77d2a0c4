"""Streaming upserts of incoming vendor bars into the lake."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from barlake.lake.store import Lake
from barlake.operators.bars import normalise_bars


def upsert_writer(lake: Lake, vendor_bars: DataFrame) -> DataStreamWriter:
    """Upsert each micro-batch into the affected ticker-months.

    Each bar stores the ``seq`` of its update and is overwritten only by a higher one, so batches
    may arrive out of order and replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lake.upsert_bars(normalise_bars(batch_df, keep=["seq"]), remember_seq=True)

    checkpoint_path = lake.path("progress", f"{lake.width.folder}_upserts")
    return vendor_bars.writeStream.foreachBatch(upsert_batch).option(
        "checkpointLocation", checkpoint_path
    )
