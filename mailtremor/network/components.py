"""Connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from mailtremor.network.graph import Graph
from mailtremor.sources.scratch import Workspace, materialize

_HOPS_PER_LEVEL = 6


def label_connected_components(graph: Graph) -> DataFrame:
    """Assign each `node` a `label` that identifies its connected component.

    Uses randomised contraction: each node takes the label with the smallest hash within a few hops,
    and the graph is contracted by label. Rehashing at each level shrinks the graph by a constant factor
    in expectation, so even a long path needs only a logarithmic number of levels (Bögeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020).
    """
    levels: list[DataFrame] = []
    original_graph = graph
    workspace = Workspace(graph.links.sparkSession)
    while graph.size or not levels:
        links_with_loops = graph.links.select("node", "neighbour").union(
            graph.nodes.select("node", "node")
        )
        dst_node = expr("neighbour AS node")
        min_hash_label = expr(f"min_by(label, xxhash64(label, {len(levels)})) AS label")
        labels = graph.nodes.selectExpr("node", "node AS label")
        num_hops = min(_HOPS_PER_LEVEL, graph.size - 1)
        for _ in range(num_hops):
            labels = (
                graph.send(labels, links_with_loops)
                .groupBy(dst_node)
                .agg(min_hash_label)
            )
        levels.append(materialize(labels))
        if num_hops == graph.size - 1:
            break
        graph = graph.contract(levels[-1], keep_loops=False)
        workspace.keep_only(*levels, *graph.tables)
    workspace.keep_only(*levels)
    return original_graph.compose_labels(levels)


def components(graph: Graph) -> DataFrame:
    """Return each `person` with their `component` (its smallest member name) and its size as `members`."""
    return graph.name_groups(label_connected_components(graph), "component")
