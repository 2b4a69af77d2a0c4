"""Extract and cluster price shapes: z-normalised windows of daily closes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from barlake.functions.literals import create_local_df
from barlake.learning.kmeans import Clustering, fit_kmeans
from barlake.schemas import DOUBLE, INT, LONG, record
from barlake.storage import checkpoint_to_storage

SHAPE_LENGTH = 20

_VOCABULARY_SCHEMA = record(cluster=INT, n_windows=LONG, mean_shape=ArrayType(DOUBLE))


def extract_price_shapes(closes: DataFrame, length: int = SHAPE_LENGTH) -> DataFrame:
    """Split each ticker's closes into standardised tumbling windows, aligned to its latest close.

    Incomplete and zero-variance windows are dropped. The result is checkpointed, as both clustering
    and search read it repeatedly.
    """
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    standardised = F.transform(
        "days.close", lambda x: (x - F.col("mean")) / F.col("deviation")
    )
    latest_end = F.max("end_date").over(Window.partitionBy("ticker"))
    return checkpoint_to_storage(
        closes.withColumn(
            "age", F.floor((F.row_number().over(newest_first) - 1) / length)
        )
        .groupBy("ticker", "age")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            F.avg("close").alias("mean"),
            F.stddev_pop("close").alias("deviation"),
            F.sort_array(F.collect_list(F.struct("trade_date", "close"))).alias("days"),
        )
        .where((F.array_size("days") == length) & (F.col("deviation") > 0))
        .select(
            "ticker",
            "start_date",
            "end_date",
            (F.col("end_date") == latest_end).alias("is_latest"),
            standardised.alias("shape"),
        )
    )


def fit_shapes(shapes: DataFrame, k: int = 8) -> Clustering | None:
    """Fit up to ``k`` clusters of shapes, numbered from 0 by descending size."""
    key_columns = ("ticker", "start_date")
    model = fit_kmeans(
        shapes, F.col("shape"), k, identity=key_columns, standardise=False
    )
    return model and model.numbered_by(-model.sizes)


def label_shapes(shapes: DataFrame, model: Clustering | None) -> DataFrame:
    """Label each window with its nearest ``cluster``."""
    cluster = model.nearest(F.col("shape")) if model else F.lit(None).cast("int")
    return shapes.select("ticker", "start_date", "end_date", cluster.alias("cluster"))


def vocabulary(spark: SparkSession, model: Clustering | None) -> DataFrame:
    """Return each cluster's size and mean shape."""
    clusters = (
        zip(model.sizes.tolist(), model.means.tolist(), strict=True) if model else ()
    )
    rows = [
        (cluster_id, size, mean) for cluster_id, (size, mean) in enumerate(clusters)
    ]
    return create_local_df(spark, rows, _VOCABULARY_SCHEMA)
