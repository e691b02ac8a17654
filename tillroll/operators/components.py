"""Connected components of an id graph of any diameter.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). In practice it converges in a logarithmic number of
iterations. It never increases the edge count or collects a node's neighbours in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from tillroll.operators.joins import skew_safe_join
from tillroll.sources.storage import materialize, create_scratch_folder


def connected_components(links: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to ``root``, the smallest id in its component.

    Roots themselves and ids that have only self-loops are excluded.
    """
    scratch_dir = create_scratch_folder(links.sparkSession, "components")
    edges = links.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct(), scratch_dir)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), scratch_dir)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return skew_safe_join(edges, min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        skew_safe_join(edges, min_neighbours, "node")
        .select(new_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every id is either only a root, or a leaf with exactly one root."""
    endpoints = edges.select(col("node").alias("id"), lit(1).alias("up")).unionByName(
        edges.select(col("root").alias("id"), lit(0).alias("up"))
    )
    return (
        endpoints.groupBy("id")
        .agg(F.max("up").alias("up"), count("*").alias("links"))
        .filter((col("up") == 1) & (col("links") > 1))
        .isEmpty()
    )
