"""Readers for bars and listings landed as JSON Lines files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.operators.bars import has_key, normalise_bars


def read_bar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line into a normalised bar, setting ``reason`` and the raw ``line`` if invalid.

    The reason is ``malformed`` for a line that does not parse as a vendor bar, and ``no_key`` for
    a bar with a missing ticker or timestamp.
    """
    schema = schemas.record(schemas.VENDOR_BAR, misfit=schemas.STRING)
    bar = F.from_json("value", schema, {"columnNameOfCorruptRecord": "misfit"})
    parsed = spark.read.text(folder).select(
        F.col("value").alias("line"), bar.alias("bar")
    )
    is_malformed = F.col("bar").isNull() | F.col("bar.misfit").isNotNull()
    flattened = parsed.select("line", "bar.*", is_malformed.alias("malformed"))
    reason = F.when(F.col("malformed"), "malformed").when(~has_key(), "no_key")
    return normalise_bars(flattened, keep=("line", "malformed")).select(
        *schemas.BAR.names,
        F.when(reason.isNotNull(), F.col("line")).alias("line"),
        reason.alias("reason"),
    )


def read_listing_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read per-exchange listing directories and union them by column name.

    The result has every listing column found in any directory, in its declared type so that
    ``cik`` keeps its leading zeros. Columns missing from a directory are null for its rows.
    """
    json_keys = spark.read.text(list(folders)).select(
        F.explode(F.json_object_keys("value")).alias("name")
    )
    known_keys = json_keys.where(F.col("name").isin(schemas.LISTING.names)).distinct()
    present_columns = {row.name for row in known_keys.collect()}
    schema = StructType(
        [field for field in schemas.LISTING if field.name in present_columns]
    )
    return spark.read.schema(schema).json(list(folders), mode="FAILFAST")
