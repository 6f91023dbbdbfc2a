"""An undirected graph, materialised once for reuse by iterative algorithms."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from mailtremor.network.edges import build_contacts
from mailtremor.operators.joins import ROWS_PER_TASK, HotKeys
from mailtremor.sources.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class Graph:
    """A weighted graph backed by materialised edge and node tables.

    Attributes:
        links: Edge table with `node`, `neighbour` and `weight`. Each edge is stored in both directions.
        nodes: Node table with `node`, `degree` and `strength` (the sum of its edge weights).
        size: The number of nodes.
        volume: The total strength of all nodes.
        hubs: Hot keys for skew joins: the nodes with too many edges for a single task.
        links_per_task: The degree above which a node is treated as a hub.
    """

    links: DataFrame
    nodes: DataFrame
    size: int
    volume: int
    hubs: HotKeys
    links_per_task: int

    @classmethod
    def of_mail(cls, emails: DataFrame, links_per_task: int = ROWS_PER_TASK) -> "Graph":
        """Build the email graph, with `sent` and `received` counts on edges and the `person` name on nodes.

        Node IDs are 64-bit hashes of names, which are cheap to shuffle and need no lookup table. On a
        hash collision, the graph is rebuilt with a different seed.
        """
        for seed in count():
            links = build_contacts(emails).selectExpr(
                f"xxhash64(person, {seed}) AS node",
                f"xxhash64(contact, {seed}) AS neighbour",
                "sent + received AS weight",
                "sent",
                "received",
                "person",
            )
            unique_name = expr(
                "IF(min(person) = max(person), min(person), NULL) AS person"
            )
            graph = cls.of_links(links, links_per_task, unique_name)
            if graph.nodes.filter("person IS NULL").isEmpty():
                return graph

    @classmethod
    def of_links(
        cls, links: DataFrame, links_per_task: int, *node_aggs: Column
    ) -> "Graph":
        """Materialise `links` and derive the node table, with `node_aggs` as extra per-node aggregations."""
        links = materialize(links)
        nodes, metrics = materialize_and_measure(
            links.groupBy("node").agg(
                expr("count(*) AS degree"), expr("sum(weight) AS strength"), *node_aggs
            ),
            size=expr("count(*)"),
            volume=expr("coalesce(sum(strength), 0)"),
            largest=expr("max(degree)"),
        )
        hubs = HotKeys.among(
            nodes.select("node", "degree"), metrics["largest"], links_per_task
        )
        return cls(
            links, nodes, metrics["size"], metrics["volume"], hubs, links_per_task
        )

    @property
    def tables(self) -> list[DataFrame | None]:
        """The materialised tables that must be retained while the graph is in use."""
        return [self.links, self.nodes, self.hubs.slices]

    def send(self, values: DataFrame, links: DataFrame | None = None) -> DataFrame:
        """Join `values` on `node` to the graph's edges, or to `links` if given, salting hub keys to avoid skew."""
        links = (
            self.links.select("node", "neighbour", "weight") if links is None else links
        )
        return self.hubs.join(links, values, "node", spread_by="neighbour")

    def contract(self, labels: DataFrame, *, keep_loops: bool) -> "Graph":
        """Contract the graph by merging nodes with the same `label`. `labels` has one row per `node`.

        Edges within a label become a self-loop of twice their weight if `keep_loops` is set, and are dropped otherwise.
        """
        links = None
        for _ in ("near end", "far end"):
            links = (
                self.send(labels, links)
                .groupBy(
                    col("neighbour").alias("node"), col("label").alias("neighbour")
                )
                .agg(F.sum("weight").alias("weight"))
            )
        return self.of_links(
            links if keep_loops else links.filter("node <> neighbour"),
            self.links_per_task,
        )

    def name(self, values: DataFrame) -> DataFrame:
        """Replace `node` IDs with `person` names. People missing from `values` get nulls."""
        return (
            self.nodes.select("node", "person")
            .join(values, "node", "left")
            .drop("node")
        )

    def name_groups(self, labels: DataFrame, group_col: str) -> DataFrame:
        """Return each `person` with the smallest name sharing their `label` as `group_col`, and a `members` count."""
        person_labels = self.name(labels)
        groups = person_labels.groupBy("label").agg(
            F.min("person").alias(group_col), F.count("*").alias("members")
        )
        hot_labels = HotKeys.among(
            labels.groupBy("label").count(), self.size, self.links_per_task
        )
        return hot_labels.join(person_labels, groups, "label", spread_by="person").drop(
            "label"
        )

    def compose_labels(self, levels: list[DataFrame]) -> DataFrame:
        """Map each `node` to its final `label` by composing the labels of successive contractions."""
        labels = levels[-1]
        for level_labels in reversed(levels[:-1]):
            hot_labels = HotKeys.among(
                level_labels.groupBy("label").count(), self.size, self.links_per_task
            )
            label_mapping = labels.selectExpr("node AS label", "label AS later_label")
            joined = hot_labels.join(
                level_labels, label_mapping, "label", spread_by="node", how="left"
            )
            labels = joined.selectExpr("node", "coalesce(later_label, label) AS label")
        return labels
