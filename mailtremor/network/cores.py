"""k-core decomposition."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mailtremor.network.graph import Graph
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

_ITERATIONS_PER_CHECKPOINT = 5

# Scan neighbour values in descending order to find the largest h such that h of them are at least h.
_H_INDEX_EXPR = """
aggregate(
    sort_array(collect_list(struct(core, count)), false),
    struct(0L AS heard, 0L AS h),
    (so_far, value) -> struct(
        so_far.heard + value.count AS heard,
        greatest(so_far.h, least(value.core, so_far.heard + value.count)) AS h),
    so_far -> so_far.h)
"""


def core_levels(graph: Graph) -> DataFrame:
    """Compute each person's `core` number, the largest k for which they are in a subgraph of minimum degree k.

    Each node starts at its degree and repeatedly takes the h-index of its neighbours' values, which
    converges to its core number (Lü et al., "The H-index of a network node and its relation to
    degree and coreness", 2016). A decrease can only affect nodes whose value was no higher, so nodes
    above the highest value that changed have converged, and the long tail of iterations skips their edges.
    """
    links = graph.links.select("node", "neighbour")
    state = graph.nodes.selectExpr("node", "degree AS core")
    converged_above = graph.size
    workspace = Workspace(links.sparkSession)
    while True:
        converged = state.filter(col("core") > converged_above)
        updated = state
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            updated = _compute_h_index(
                graph.send(updated, links), graph.hubs.any
            ).union(converged)
        checkpoint, metrics = materialize_and_measure(
            updated.join(state.selectExpr("node", "core AS before"), "node"),
            highest_fall=expr("max(IF(core < before, before, NULL))"),
        )
        state = checkpoint.select("node", "core")
        workspace.keep_only(state, links)
        if metrics["highest_fall"] is None:
            return graph.name(state.selectExpr("node", "int(core) AS core"))
        if 4 * metrics["highest_fall"] <= converged_above:
            converged_above = metrics["highest_fall"]
            active_links = graph.send(state.filter(col("core") <= converged_above))
            links = materialize(
                active_links.selectExpr("neighbour AS node", "node AS neighbour")
            )


def _compute_h_index(messages: DataFrame, has_hubs: bool) -> DataFrame:
    # Pre-aggregate equal values so that a hub's neighbour values fit in one task. Other nodes' values already fit.
    counts = (
        messages.groupBy("neighbour", "core").count()
        if has_hubs
        else messages.selectExpr("*", "1L AS count")
    )
    return counts.groupBy(expr("neighbour AS node")).agg(
        expr(f"{_H_INDEX_EXPR} AS core")
    )
