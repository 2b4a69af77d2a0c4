"""Connected components of a graph whose nodes are keys such as tickers.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converges in few iterations even for long chains.
Each step is an aggregate and a join, so no task ever holds all neighbours of a node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.joins import join_lookup
from barlake.storage import new_shared_path, write_and_read_back


def with_component_id(
    nodes_df: DataFrame, links_df: DataFrame, key: str = "ticker"
) -> DataFrame:
    """Add ``leader``, the minimum ``key`` in each node's connected component.

    ``links_df`` holds undirected edges in the columns ``key`` and ``peer``.
    """
    checkpoint_dir = new_shared_path(links_df.sparkSession, "components")
    edges_df = links_df.where(F.col(key) != F.col("peer")).select(
        F.greatest(key, "peer").alias("high"), F.least(key, "peer").alias("low")
    )
    for iteration in count():
        edges_df = write_and_read_back(
            edges_df.distinct(), f"{checkpoint_dir}/{iteration}"
        )
        if _has_converged(edges_df):
            break
        edges_df = _small_star(_large_star(edges_df))
    components_df = edges_df.select(
        F.col("high").alias(key), F.col("low").alias("leader")
    )
    return join_lookup(nodes_df, components_df, [key]).withColumn(
        "leader", F.coalesce("leader", key)
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = join_lookup(edges_df, min_neighbours_df, ["low"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df), ["high"])
    return joined_df.select(new_high.alias("high"), F.col("least").alias("low"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
