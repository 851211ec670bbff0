"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from chalkline.functions.expressions import explode_records
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import RollingCheckpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in an edge list (one, other) to `root`, the smallest node in its component.

    Roots themselves are omitted. The number of iterations is logarithmic in the component size.
    Every step is checkpointed to shared storage, and no step collects a node's adjacency list.
    """
    checkpoint = RollingCheckpoint(edge_list.sparkSession).settle
    edges = project(edge_list, node="greatest(one, other)", root="least(one, other)")
    edges = checkpoint(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star_step(checkpoint(_large_star_step(edges))))
    return edges


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = aggregate(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return project(
        join_lookup(edges, min_neighbours, ["root"]),
        "node",
        root="coalesce(lowest, root)",
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = join_lookup(
        edges, aggregate(edges, ["node"], lowest="min(root)"), ["node"]
    )
    return project(
        edges_with_min, node="IF(root = lowest, node, root)", root="lowest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = explode_records(
        [{"node": "node", "is_leaf": "true"}, {"node": "root", "is_leaf": "false"}]
    )
    nodes = aggregate(
        edges.selectExpr(endpoints), ["node"], is_leaf="any(is_leaf)", degree="count(*)"
    )
    return nodes.filter("is_leaf AND degree > 1").count() == 0
