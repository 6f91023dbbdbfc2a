"""Shortest paths and keyword cascades over the email graph."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, isnull, struct, when

from mailtremor.network.graph import Graph
from mailtremor.operators.emails import drop_incomplete
from mailtremor.operators.joins import ROWS_PER_TASK, HotKeys, broadcast_if_small
from mailtremor.operators.keywords import find_keyword_messages
from mailtremor.sources.scratch import Workspace, materialize, materialize_and_measure

_HOPS_PER_CHECKPOINT = 6


def compute_shortest_distances(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` and nearest `source` for each `person` reachable from a source.

    Runs a multi-source breadth-first search from sender to recipient. Ties are broken by the smallest
    source name. A source has 0 hops even if it has no edges. The search advances several hops per
    checkpoint and materializes each person only once, when first visited.
    """
    # Add a self-loop to every node so that its current distance and source survive each hop.
    out_edges = (
        graph.links.filter("sent > 0")
        .select("node", "neighbour")
        .union(graph.nodes.select("node", "node"))
    )
    sources = broadcast_if_small(sources)
    source_nodes = graph.nodes.join(sources, col("person") == col("source"))
    visited_batches = [source_nodes.selectExpr("node", "0 AS hops", "source")]
    nearest = expr(
        "min(struct(hops + int(node <> neighbour) AS hops, source)) AS nearest"
    )
    for distance in count(0, _HOPS_PER_CHECKPOINT):
        frontier = visited_batches[-1].filter(col("hops") == distance)
        for _ in range(_HOPS_PER_CHECKPOINT):
            frontier = graph.send(frontier, out_edges).groupBy("neighbour").agg(nearest)
            frontier = frontier.selectExpr("neighbour AS node", "nearest.*")
        new_nodes = frontier.join(
            reduce(DataFrame.union, visited_batches), "node", "left_anti"
        )
        new_nodes, metrics = materialize_and_measure(new_nodes, farthest=F.max("hops"))
        visited_batches.append(new_nodes)
        if metrics["farthest"] != distance + _HOPS_PER_CHECKPOINT:
            break
    visited = reduce(DataFrame.union, visited_batches)
    non_sources = (
        visited.filter("hops > 0")
        .join(graph.nodes, "node")
        .select("person", "hops", "source")
    )
    return non_sources.union(sources.selectExpr("source", "0", "source"))


def build_keyword_cascades(
    emails: DataFrame, keywords: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Build the propagation trees for each month and keyword, with one row per `person` who used it.

    `first_sent` is the time of the person's first use, and `parent` is the sender of the latest
    message with the keyword that they received before then. `origin` is the root of the person's
    tree, and `depth` is their distance from it.
    """
    mentions = materialize(
        find_keyword_messages(
            drop_incomplete(emails, ["sender"]),
            keywords,
            ["sender", "recipient", "date_time"],
        )
    )
    sender_node, recipient_node = (
        struct("month", "keyword", col(name).alias("person"))
        for name in ("sender", "recipient")
    )
    endpoints = mentions.select(sender_node.alias("node"), "date_time").unionByName(
        mentions.select(recipient_node.alias("node")), allowMissingColumns=True
    )
    node_stats, metrics = materialize_and_measure(
        endpoints.groupBy("node").agg(
            F.min("date_time").alias("first_sent"), F.count("*").alias("messages")
        ),
        busiest=F.max("messages"),
    )
    hot_keys = HotKeys.among(
        node_stats.select("node", "messages"), metrics["busiest"], rows_per_task
    )
    senders = node_stats.dropna(subset="first_sent").select("node", "first_sent")
    received = mentions.select(
        recipient_node.alias("node"), struct("date_time", "sender").alias("message")
    )
    parents = (
        hot_keys.join(received, senders, "node", spread_by="message")
        .filter("message.date_time < first_sent")
        .groupBy("node")
        .agg(
            expr(
                "min(struct(-unix_micros(message.date_time), message.sender)).sender AS parent"
            )
        )
    )
    parent_node = when(
        isnotnull("parent"), col("node").withField("person", col("parent"))
    )
    forest = senders.join(parents, "node", "left").withColumn(
        "parent_node", parent_node
    )
    return with_root_and_depth(forest, rows_per_task).selectExpr(
        "node.*", "first_sent", "parent", "root.person AS origin", "depth"
    )


def with_root_and_depth(
    forest: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Add each `node`'s `root` and `depth`, given its `parent_node`, which is null for a root.

    Uses pointer jumping, so a chain of n nodes converges in O(log n) iterations.
    """
    state = forest.withColumns(
        {
            "root": coalesce("parent_node", "node"),
            "depth": isnotnull("parent_node").cast("int"),
            "arrived": isnull("parent_node"),
        }
    )
    workspace = Workspace(forest.sparkSession)
    while True:
        state, metrics = materialize_and_measure(
            state, travelling=expr("count_if(NOT arrived)")
        )
        workspace.keep_only(state)
        if not metrics["travelling"]:
            return state.drop("arrived")
        ancestors = state.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS above"
        )
        unresolved = state.filter("NOT arrived")
        hot_keys = HotKeys.among(
            unresolved.groupBy("root").count(), metrics["travelling"], rows_per_task
        )
        joined = hot_keys.join(unresolved, ancestors, "root", spread_by="node")
        state = state.filter("arrived").unionByName(
            joined.selectExpr(
                *forest.columns,
                "above.root",
                "depth + above.depth AS depth",
                "above.arrived"
            )
        )
