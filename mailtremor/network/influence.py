"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from mailtremor.network.graph import Graph
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

_ITERATIONS_PER_CHECKPOINT = 8


def page_rank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each person's PageRank `score` to within a relative `tolerance`. Scores sum to 1.

    Dangling nodes (no outgoing email) distribute their score uniformly, which scales all scores by the
    same factor. It is therefore enough to solve x = 1 + Ax, where A is the damped transition matrix,
    and normalise at the end. Each node tracks its score and its residual 1 + Ax - x. The maximum absolute
    residual bounds the relative error of every score, so the stopping criterion guarantees the tolerance.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    workspace = Workspace(graph.links.sparkSession)
    transitions = _build_transition_weights(graph, damping)
    state = graph.nodes.selectExpr("node", "0D AS score", "1D AS residual")
    while True:
        checkpoint, metrics = materialize_and_measure(
            state.join(_propagate_residuals(graph, transitions, state), "node"),
            worst=expr("coalesce(max(abs(remaining)), 0D)"),
            total=expr("sum(score + gained)"),
            along=expr("sum(residual * (residual - remaining))"),
            squared=expr("sum(pow(residual - remaining, 2))"),
        )
        workspace.keep_only(checkpoint, transitions)
        # Normalising can double the error, since the total has the same relative error bound as each score.
        if metrics["worst"] <= tolerance / (2 + tolerance):
            score = (col("score") + col("gained")) / metrics["total"]
            return graph.name(checkpoint.select("node", score.alias("score")))
        # Line search: choose the step size along this update that minimises the squared residuals,
        # clamped to the range in which their sum is guaranteed to decrease.
        max_step_size = 1 + 0.95 * (2 / (1 + damping**_ITERATIONS_PER_CHECKPOINT) - 1)
        step_size = min(max(metrics["along"] / metrics["squared"], 0.5), max_step_size)
        state = checkpoint.select(
            "node",
            (col("score") + col("gained") * step_size).alias("score"),
            (col("residual") * (1 - step_size) + col("remaining") * step_size).alias(
                "residual"
            ),
        )


def _build_transition_weights(graph: Graph, damping: float) -> DataFrame:
    """Return each edge's damped transition weight as `share`, plus self-loops that carry each node's running total."""
    outgoing = graph.links.filter("sent > 0").select("node", "neighbour", "sent")
    totals = outgoing.groupBy("node").agg(F.sum("sent").alias("total"))
    transition_weight = col("sent") / col("total") * damping
    edges = graph.send(totals, outgoing).select(
        "node", "neighbour", transition_weight.alias("share")
    )
    return materialize(edges.union(graph.nodes.select("node", "node", lit(0.0))))


def _propagate_residuals(
    graph: Graph, transitions: DataFrame, state: DataFrame
) -> DataFrame:
    """Propagate residuals for one checkpoint interval, returning each node's `gained` score and `remaining` residual."""
    score_delta = expr("sum(IF(node = neighbour, gained + remaining, 0)) AS gained")
    residual = expr("sum(share * remaining) AS remaining")
    dst_node = expr("neighbour AS node")
    updates = state.selectExpr("node", "0D AS gained", "residual AS remaining")
    for _ in range(_ITERATIONS_PER_CHECKPOINT):
        updates = (
            graph.send(updates, transitions)
            .groupBy(dst_node)
            .agg(score_delta, residual)
        )
    return updates
