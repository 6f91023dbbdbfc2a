"""Louvain community detection (Blondel et al., "Fast unfolding of communities in large networks", 2008)."""

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mailtremor.network.graph import Graph
from mailtremor.operators.joins import HotKeys
from mailtremor.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

_MOVABLE_NODES_PERCENT = 70
_MAX_STALLED_SWEEPS = 2


def communities(
    graph: Graph, sweeps_per_level: int = 3, min_gain: float = 0.03, wanted: float = 0.4
) -> DataFrame:
    """Return each `person` with their `community` (its smallest member name) and its size as `members`.

    Nodes move in parallel to the neighbouring community with the highest modularity gain. After a
    few sweeps, each community is contracted to a single node and the process repeats. A level that
    lowers modularity is discarded.

    Once modularity reaches the target `wanted`, the algorithm stops at the first level whose relative
    gain is at most `min_gain`. Below the target, it continues until retrying with more sweeps brings no
    improvement, then logs a warning. Nodes only move along edges, so a community never spans two
    connected components. The result is deterministic.
    """
    levels: list[DataFrame] = []
    current = graph
    modularity = _compute_modularity(graph)
    stalls = 0
    workspace = Workspace(graph.links.sparkSession)
    for attempt in count() if graph.size else ():
        labels = _move_nodes(current, sweeps_per_level * (1 + stalls), seed=attempt)
        contracted = current.contract(labels, keep_loops=True)
        gain = _compute_modularity(contracted) - modularity
        if gain > 0 and contracted.size < current.size:
            levels.append(labels)
            current = contracted
            modularity = modularity + gain
            stalls = 0
        else:
            stalls += 1
        workspace.keep_only(*levels, *current.tables)
        if modularity >= wanted and gain <= min_gain * modularity:
            break
        if stalls == _MAX_STALLED_SWEEPS or current.size == 1:
            log.warning(
                "No move raises the modularity above %.3f; the network has no clear communities",
                modularity,
            )
            break
    labels = (
        graph.compose_labels(levels)
        if levels
        else graph.nodes.selectExpr("node", "node AS label")
    )
    return graph.name_groups(labels, "community")


def _compute_modularity(graph: Graph) -> float:
    """Compute modularity, treating each node of a contracted graph as one community."""
    internal_terms = graph.links.filter("node = neighbour").select(
        (col("weight") / graph.volume).alias("term")
    )
    null_model_terms = graph.nodes.select(-((col("strength") / graph.volume) ** 2))
    return internal_terms.union(null_model_terms).agg(F.sum("term")).first()[0] or 0.0


def _move_nodes(graph: Graph, num_sweeps: int, seed: int) -> DataFrame:
    # Synchronous updates can make neighbours swap labels indefinitely. To prevent this, sweeps alternate
    # between allowing only moves to larger communities and letting a random subset of nodes move freely.
    state = graph.nodes.selectExpr("node", "node AS label", "strength")
    workspace = Workspace(state.sparkSession)
    for sweep in range(num_sweeps):
        if sweep % 2:
            can_move = (
                f"pmod(xxhash64(node, {seed}, {sweep}), 100) < {_MOVABLE_NODES_PERCENT}"
            )
        else:
            can_move = "best.volume > home_volume OR best.volume = home_volume AND best.label > home"
        updated = _find_best_moves(graph, state).selectExpr(
            "node", f"IF({can_move}, best.label, home) AS label", "strength"
        )
        state = materialize(updated)
        workspace.keep_only(state)
    return state.select("node", "label")


def _find_best_moves(graph: Graph, state: DataFrame) -> DataFrame:
    """Return each node's current (`home`) and `best` community, with their volumes (total node strength)."""
    community_weights = (
        graph.send(state)
        .filter("node <> neighbour")
        .selectExpr("neighbour AS node", "label", "weight")
        .union(state.selectExpr("node", "label", "0L"))
        .groupBy("node", "label")
        .agg(expr("sum(weight) AS weight"))
    )
    volumes = state.groupBy("label").agg(expr("sum(strength) AS volume"))
    hot_labels = HotKeys.among(volumes, graph.volume, graph.links_per_task)
    candidates = hot_labels.join(community_weights, volumes, "label", spread_by="node")
    gain_expr = (
        f"weight - strength / {graph.volume} * (volume - IF(label = home, strength, 0))"
    )
    return (
        graph.hubs.join(
            candidates,
            state.withColumnRenamed("label", "home"),
            "node",
            spread_by="label",
        )
        .groupBy("node", "home", "strength")
        .agg(
            expr(f"max(struct({gain_expr}, label = home, label, volume)) AS best"),
            expr("max(IF(label = home, volume, NULL)) AS home_volume"),
        )
    )
