"""Connected components of a graph, computed by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
iteration roughly halves path lengths, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studydays import storage
from studydays.operators.frames import join_lookup
from studydays.workspace import save_table, new_table_path


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    ``edges`` has columns ``a`` and ``b`` of any orderable type. Each iteration is checkpointed to shared storage,
    which truncates the lineage and limits recomputation after an executor failure to one iteration. Only the
    latest checkpoint is retained.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    spark, checkpoint_path = edges.sparkSession, None
    while True:
        previous_path = checkpoint_path
        checkpoint_path = new_table_path(spark, "links")
        links = save_table(links.distinct(), checkpoint_path)
        if previous_path:
            storage.remove_folder(spark, previous_path)
        if _has_converged(links):
            return links
        links = _small_star(_large_star(links))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(links, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(links, min_neighbours, ["node"]).select(
        source_node.alias("node"), F.col("lowest").alias("root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Check whether every component is a star: a node that points to a root appears in no other edge."""
    endpoints = links.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()
