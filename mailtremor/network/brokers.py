"""Approximate betweenness centrality from the shortest paths between randomly sampled node pairs.

Each pair runs a balanced bidirectional BFS that expands the frontier with fewer edges until the
two frontiers meet (Borassi and Natale, "KADABRA is an ADaptive Algorithm for Betweenness via
Random Approximation", ESA 2016). In an email network this visits only a small part of the graph.
Backtracking then gives the exact fraction of the pair's shortest paths that pass through each node.

Two optimizations avoid replicating a hub's edges for every pair: searches with identical frontiers are
merged, and small frontiers are checked for a connecting edge with a semi join before being expanded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, least, lit, when

from mailtremor.network.components import label_connected_components
from mailtremor.network.graph import Graph
from mailtremor.operators.joins import MAX_BROADCAST_ROWS
from mailtremor.operators.ranking import rank_rows
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

# At this sample size, a tolerance of 0.01 plus 10% of the true value is at least six standard errors.
SAMPLED_PAIRS = 8_192

# Look up edges between two frontiers only if that takes this many times fewer rows than expanding one,
# and if the expansion is expensive enough to justify a second join.
_LOOKUP_COST_RATIO = 8
_EXPENSIVE_FRONTIER_EDGES = 256
_ITERATIONS_PER_CHECKPOINT = 12


@dataclass(frozen=True)
class _SearchIteration:
    """State of one BFS iteration across all searches.

    Attributes:
        searches: One row per `search` active at the start, with the number of pairs it represents as `weight`.
            A search has either finished with `total` shortest paths or continues under the ID in `leader`.
        meetings: Each `node` where the frontiers of a `search` meet, with `near` and `far` endpoint path counts.
        steps: Edges traversed from `node` to `neighbour` per `search` and `side`, with the node's count of `paths`.
    """

    searches: DataFrame
    meetings: DataFrame
    steps: DataFrame | None


def estimate_betweenness(graph: Graph, pairs: int = SAMPLED_PAIRS) -> DataFrame:
    """Estimate each person's `betweenness`, the mean fraction of shortest paths between others that include them.

    The estimate is unbiased, and exactly 0 for a person who is on no shortest path. Its standard
    error depends on the number of sampled `pairs`, not on the size of the graph.
    """
    if not 0 < pairs <= MAX_BROADCAST_ROWS:
        raise ValueError(
            f"pairs must be from 1 to {MAX_BROADCAST_ROWS}, since a row for each is broadcast"
        )
    if graph.size < 3:
        return graph.nodes.select("person", lit(0.0).alias("betweenness"))
    workspace = Workspace(graph.links.sparkSession)
    pair_counts = materialize(
        _backtrack_paths(_run_bidirectional_bfs(graph, _sample_endpoints(graph, pairs)))
    )
    workspace.keep_only(pair_counts)
    # A random pair excludes a given node with probability (size - 2) / size.
    estimate = least(col("pairs") * (graph.size / (graph.size - 2) / pairs), lit(1.0))
    return graph.name(pair_counts.select("node", estimate.alias("betweenness"))).fillna(
        {"betweenness": 0.0}
    )


def _sample_endpoints(graph: Graph, pairs: int) -> DataFrame:
    """Sample node pairs and return one `node` per `search` and `side`, dropping disconnected pairs."""
    ranked_nodes = rank_rows(label_connected_components(graph), ["node"])
    # Stratified sampling: each source comes from its own equal-sized stratum, and the target is any other node.
    samples = graph.links.sparkSession.range(pairs).selectExpr(
        "id AS search",
        f"(id * {graph.size} + pmod(xxhash64(id, 0), {graph.size})) DIV {pairs} AS near",
        f"(near + 1 + pmod(xxhash64(id, 1), {graph.size - 1})) % {graph.size} AS far",
    )
    endpoints = broadcast(
        samples.selectExpr(
            "search", "stack(2, true, near + 1, false, far + 1) AS (side, rank)"
        )
    )
    is_connected = count("*").over(Window.partitionBy("search", "label")) == 2
    return (
        ranked_nodes.join(endpoints, "rank")
        .select("search", "side", "node", is_connected.alias("joined"))
        .filter("joined")
    )


def _run_bidirectional_bfs(
    graph: Graph, endpoints: DataFrame
) -> list[_SearchIteration]:
    """Expand frontiers until they have met in every search, and return the state of each iteration.

    For each visited node, `paths` counts the shortest paths from that side's endpoint, and `age`
    is the number of BFS levels that side has expanded since the visit.
    """
    visited = materialize(
        endpoints.selectExpr("search", "side", "node", "0 AS age", "1D AS paths")
    )
    weights = visited.filter("side").selectExpr("search", "1L AS weight")
    iterations = []
    while True:
        frontiers = visited.filter("age = 0").drop("age")
        near = frontiers.filter("side").selectExpr("search", "node", "paths AS near")
        meetings = near.join(
            frontiers.filter("NOT side").selectExpr("search", "node", "paths AS far"),
            ["search", "node"],
        )
        searches, metrics = materialize_and_measure(
            _summarize_frontiers(graph, frontiers, meetings, weights),
            open=expr("count(leader)"),
            short=expr("count_if(short AND search = leader)"),
        )
        if not metrics["open"]:
            return [*iterations, _SearchIteration(searches, meetings, None)]
        leaders = searches.filter("search = leader")
        frontier_edges = materialize(
            _get_frontier_edges(graph, frontiers, leaders, metrics["short"] > 0)
        )
        iterations.append(_SearchIteration(searches, meetings, frontier_edges))
        weights = leaders.selectExpr("search", "led AS weight")
        active_visited = visited.join(broadcast(leaders), "search")
        # An edge goes back at most one BFS level, so older visits can be pruned.
        visited = materialize(
            active_visited.selectExpr(
                "search", "side", "node", "age + int(side = turn) AS age", "paths"
            )
            .union(
                frontier_edges.selectExpr("search", "side", "neighbour", "0", "paths")
            )
            .groupBy("search", "side", "node")
            .agg(expr("max(age) AS age"), expr("sum(paths) AS paths"))
            .filter("age <= 1")
        )


def _summarize_frontiers(
    graph: Graph, frontiers: DataFrame, meetings: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build the `searches` table for one iteration.

    `turn` is the side to expand, `short` flags frontiers small enough for an edge lookup, and `led`
    is the total weight of all searches with identical frontiers.
    """
    frontier_window = Window.partitionBy("fronts")
    return (
        frontiers.join(graph.nodes.select("node", "degree"), "node")
        .unionByName(
            meetings.selectExpr("search", "near * far AS through"),
            allowMissingColumns=True,
        )
        .groupBy("search")
        .agg(
            expr("sum(through) AS total"),
            expr("bit_xor(IF(node IS NULL, 0, xxhash64(side, node, paths))) AS fronts"),
            expr("sum(IF(side, degree, 0)) AS near_links"),
            expr("sum(IF(NOT side, degree, 0)) AS far_links"),
            expr("double(count_if(side)) * count_if(NOT side) AS lookups"),
        )
        .join(broadcast(weights), "search")
        .select(
            *("search", "weight", "total"),
            when(isnull("total"), F.min("search").over(frontier_window)).alias(
                "leader"
            ),
            F.sum("weight").over(frontier_window).alias("led"),
            expr("near_links < far_links AS turn"),
            expr(
                f"greatest({_LOOKUP_COST_RATIO} * lookups, {_EXPENSIVE_FRONTIER_EDGES}) < least(near_links, far_links) AS short"
            ),
        )
    )


def _get_frontier_edges(
    graph: Graph, frontiers: DataFrame, leaders: DataFrame, use_lookup: bool
) -> DataFrame:
    """Return each expanding frontier's edges, or only those to the opposite frontier if a lookup finds any."""
    columns = ["search", "side", "node", "neighbour", "paths"]
    frontiers = frontiers.join(
        broadcast(leaders.select("search", "turn", "short")), "search"
    )
    expanding = frontiers.filter("side = turn")
    if not use_lookup:
        return graph.send(expanding).select(columns)
    candidates = expanding.join(
        frontiers.filter("short AND side <> turn").selectExpr(
            "search", "node AS neighbour"
        ),
        "search",
    )
    connecting_edges = materialize(
        candidates.join(graph.links, ["node", "neighbour"], "left_semi").select(columns)
    )
    unmatched = expanding.join(
        broadcast(connecting_edges.select("search").distinct()), "search", "left_anti"
    )
    return connecting_edges.union(graph.send(unmatched).select(columns))


def _backtrack_paths(iterations: list[_SearchIteration]) -> DataFrame:
    """Count the `pairs` routed through each `node`, weighted by the fraction of their shortest paths it is on.

    In rows with a `search`, `share` is the contribution of a single path from that side's endpoint to the
    node. It propagates from the meeting nodes back to the endpoints, one iteration at a time. A node that
    propagates it is not an endpoint, and accumulates its score in a row with a null `search`. Meeting nodes
    start with a negative offset because both sides would otherwise count them.
    """
    shares = None
    for depth, iteration in enumerate(reversed(iterations), 1):
        searches = broadcast(iteration.searches)
        contributions = iteration.meetings.join(searches, "search").selectExpr(
            "node",
            "stack(3, search, true, far / total, search, false, near / total,"
            " NULL, NULL, -near * far / total * weight) AS (search, side, share)",
        )
        if iteration.steps is not None:
            parents = iteration.steps.selectExpr(
                "search", "side", "neighbour AS node", "node AS parent", "paths"
            )
            contributions = contributions.union(
                shares.join(parents, ["search", "side", "node"], "left")
                .join(
                    searches.selectExpr(
                        "leader AS search", "search AS follower", "weight"
                    ),
                    "search",
                    "left",
                )
                .selectExpr(
                    "stack(2, coalesce(parent, node), follower, side, share, node, NULL, NULL, share * paths * weight)"
                )
            )
        shares = (
            contributions.dropna(subset="share")
            .groupBy("search", "side", "node")
            .agg(F.sum("share").alias("share"))
        )
        shares = shares if depth % _ITERATIONS_PER_CHECKPOINT else materialize(shares)
    # Filter out the floating-point error left where an endpoint's offset and score cancel.
    return shares.filter("search IS NULL AND share > 1e-6").selectExpr(
        "node", "share AS pairs"
    )
