"""Connected components of a graph stored as an edge table."""

from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from cardloom.sources.tables import write_table
from cardloom.workspace import CheckpointedTable, resolve_output_folder

EDGES_PER_TASK = 1_000_000


def find_connected_components(edge_table: CheckpointedTable) -> DataFrame:
    """Given edges with ``low < high``, map each ``node`` to its component's minimum, ``root``.

    Roots themselves are omitted. In each iteration a node picks its smallest neighbour as its
    parent, rewires its other edges to that parent, and then points to its grandparent (pointer
    jumping), which halves every chain. The edge count never grows, and an iteration is two
    aggregations and two joins, so a huge component is never collected in one place.
    """
    edges = edge_table.rows
    n_edges = edge_table.n_rows
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    output_dir = resolve_output_folder(edges.sparkSession, None)
    iterations = count()
    n_changed = n_edges
    while n_changed:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        # A null-safe join reshuffles both sides, which lets AQE split skew from high-degree nodes.
        rewired_edges = (
            edges.join(parents.toDF("node", "parent"), expr("high <=> node"))
            .filter("low != parent")
            .selectExpr("parent AS low", "low AS high", "true AS moved")
            .distinct()
        )
        shortcut_edges = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        ).selectExpr(
            "coalesce(grandparent, parent) AS low",
            "high",
            "grandparent IS NOT NULL AS moved",
        )
        metrics = Observation()
        edges = rewired_edges.union(shortcut_edges).coalesce(
            max(parallelism, n_edges // EDGES_PER_TASK)
        )
        edges = edges.observe(
            metrics, F.count("*").alias("edges"), count_if("moved").alias("moved")
        )
        # A checkpoint would keep the joins' size estimate, whose digit count multiplies every iteration.
        edges = write_table(
            edges.drop("moved"), output_dir, f"links_{next(iterations)}"
        )
        n_edges = metrics.get["edges"]
        n_changed = metrics.get["moved"]
    return edges.selectExpr("high AS node", "low AS root")
