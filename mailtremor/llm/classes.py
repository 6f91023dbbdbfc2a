"""Cluster linked groups of documents into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from mailtremor.network.components import label_connected_components
from mailtremor.network.graph import Graph
from mailtremor.operators.joins import ROWS_PER_TASK, skew_join_summary
from mailtremor.sources.scratch import Workspace, materialize


def with_connected_components(
    groups: DataFrame, key: str, edges: DataFrame
) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each group's connected component.

    `groups` has one row per `key`, a 64-bit integer. `edges` has two columns of keys.
    Only groups with at least one edge are included in the connected components computation.
    """
    workspace = Workspace(groups.sparkSession)
    symmetric_edges = edges.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "1L AS weight"
    )
    labels = label_connected_components(
        Graph.of_links(symmetric_edges.distinct(), ROWS_PER_TASK)
    ).withColumnRenamed("node", key)
    labelled_groups = materialize(groups.select(key, "first_id").join(labels, key))
    workspace.keep_only(labelled_groups)
    components = labelled_groups.groupBy("label").agg(
        F.min("first_id").alias("component_id"), count("*").alias("count")
    )
    component_ids = skew_join_summary(
        labelled_groups, components, "label", spread_by=key
    ).select(key, "component_id")
    return groups.join(component_ids, key, "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
