"""Company families: groups of tickers connected by shared SEC CIKs, current or historical."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.numbers import holds
from barlake.operators.components import with_component_id
from barlake.operators.joins import join_lookup
from barlake.storage import checkpoint_to_storage


def ticker_families(listings: DataFrame) -> DataFrame:
    """Return each ticker's ``family``, with the family's ticker and CIK counts.

    A family is a connected component, identified by its minimum ticker. Each ticker is linked only
    to the minimum ticker of each of its CIKs, so a CIK shared by thousands of tickers produces one
    edge per ticker instead of one per pair.
    """
    ticker_ciks = listings.select("ticker", "cik").distinct()
    with_cik = ticker_ciks.where(F.col("cik") != "")
    min_ticker_by_cik = with_cik.groupBy("cik").agg(F.min("ticker").alias("peer"))
    cik_edges = join_lookup(with_cik, min_ticker_by_cik, ["cik"]).drop("cik")
    without_cik = ticker_ciks.where(~holds(F.col("cik") != "")).select("ticker")
    edges = checkpoint_to_storage(
        cik_edges.unionByName(without_cik, allowMissingColumns=True)
    )
    # Count each CIK only for its minimum ticker, so that it is counted once per family.
    cik_count = F.count_if(F.col("ticker") == F.col("peer"))
    members = with_component_id(
        edges.groupBy("ticker").agg(cik_count.alias("own_ciks")), edges
    )
    family_counts = members.groupBy("leader").agg(
        F.count("*").alias("n_tickers"), F.sum("own_ciks").alias("n_ciks")
    )
    return join_lookup(members, family_counts, ["leader"]).select(
        "ticker", F.col("leader").alias("family"), "n_tickers", "n_ciks"
    )
