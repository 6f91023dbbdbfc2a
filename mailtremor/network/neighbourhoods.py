"""One- and two-hop neighbourhood metrics: triangle counts, clustering coefficients and ego networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
)

from mailtremor.network.graph import Graph
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.sources.scratch import materialize


def count_triangles(graph: Graph) -> DataFrame:
    """Count the `triangles` of each `node`, omitting nodes that have none.

    Each edge is oriented towards its higher-degree endpoint, which bounds every out-degree by the square
    root of the number of links, even for hubs. Each triangle is then found exactly once by intersecting
    two adjacency lists, without enumerating pairs of neighbours.
    """
    degrees = graph.nodes.select("node", "degree")
    neighbour_degrees = graph.send(degrees).selectExpr(
        "neighbour AS node", "node AS neighbour", "degree AS far_degree"
    )
    oriented = graph.send(degrees, neighbour_degrees).filter(
        "degree < far_degree OR degree = far_degree AND node < neighbour"
    )
    adjacency = materialize(
        oriented.groupBy("node").agg(collect_list("neighbour").alias("above"))
    )
    neighbour_adjacency = adjacency.selectExpr(
        "explode(above) AS node", "node AS neighbour", "above AS offered"
    )
    return (
        graph.send(adjacency, neighbour_adjacency)
        .select(
            "node",
            "neighbour",
            explode(array_intersect("above", "offered")).alias("third"),
        )
        .select(explode(array("node", "neighbour", "third")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("triangles"))
    )


def person_profiles(graph: Graph) -> DataFrame:
    """Compute each person's message counts, degrees, triangle count and local clustering coefficient."""
    node_stats = graph.links.groupBy("node", "person").agg(
        count_if(col("sent") > 0).alias("out_degree"),
        count_if(col("received") > 0).alias("in_degree"),
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        count("*").alias("contacts"),
    )
    return (
        node_stats.join(count_triangles(graph), "node", "left")
        .withColumn(
            "clustering", expr("try_divide(triangles, contacts * (contacts - 1) / 2)")
        )
        .fillna(0, ["triangles", "clustering"])
        .drop("node")
    )


def build_ego_networks(graph: Graph, sources: DataFrame) -> DataFrame:
    """Return each `contact` of a small set of `source` people, with `sent`, `received` and `shared_contacts` counts."""
    ego_edges = materialize(
        graph.links.join(
            broadcast_if_small(sources), col("person") == col("source")
        ).selectExpr("source", "neighbour AS node", "sent", "received")
    )
    # Each two-hop path from a source to one of its contacts passes through a shared contact.
    two_hop_counts = (
        graph.send(ego_edges.select("source", "node"))
        .groupBy("source", col("neighbour").alias("node"))
        .agg(count("*").alias("shared_contacts"))
    )
    return (
        ego_edges.join(two_hop_counts, ["source", "node"], "left")
        .join(graph.nodes.selectExpr("node", "person AS contact"), "node")
        .select("source", "contact", "sent", "received", "shared_contacts")
        .fillna({"shared_contacts": 0})
    )
