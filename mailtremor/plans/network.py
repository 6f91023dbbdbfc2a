"""Graph queries on the sender-recipient network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from mailtremor.network import edges, neighbourhoods, paths
from mailtremor.network.communities import communities
from mailtremor.network.components import components
from mailtremor.network.cores import core_levels
from mailtremor.network.influence import page_rank
from mailtremor.operators.extraction import build_address_edges
from mailtremor.operators.reports import get_most_reported_senders
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import materialize
from mailtremor.sources.tables import Tables


def correspondence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weighted, directed edges from senders to their first recipients."""
    return edges.build_directed_edges(Tables(spark, data_dir).read("emails"))


def recipient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build address-level edges from the raw dump, including every To, Cc and Bcc recipient."""
    return build_address_edges(Tables(spark, data_dir).read("raw_emails"))


def phase_network_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts each person gains and loses between consecutive event phases."""
    tables = Tables(spark, data_dir)
    return edges.count_contact_changes(
        tables.read("emails"), tables.read("event_phases")
    )


def person_network_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's message counts, degrees and local clustering coefficient."""
    return neighbourhoods.person_profiles(Corpus(spark, data_dir).graph)


def influence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's PageRank, with edges weighted by message count."""
    return page_rank(Corpus(spark, data_dir).graph)


def mail_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the email graph."""
    return components(Corpus(spark, data_dir).graph)


def mail_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly email each other."""
    return communities(Corpus(spark, data_dir).graph)


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's k-core number."""
    return core_levels(Corpus(spark, data_dir).graph)


def source_networks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each suspicious sender's ego network, with message, report row and shared contact counts."""
    corpus = Corpus.of_report_year(spark, data_dir, settings)
    report = materialize(corpus.report)
    report_counts = report.groupBy(
        col("sender").alias("source"), col("recipient").alias("contact")
    ).agg(count("*").alias("report_rows"))
    return (
        neighbourhoods.build_ego_networks(corpus.graph, _get_source_senders(report))
        .join(report_counts, ["source", "contact"], "left")
        .fillna({"report_rows": 0})
        .select(
            "source", "contact", "sent", "received", "report_rows", "shared_contacts"
        )
    )


def source_distances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the shortest-path distance in hops from the suspicious senders to each reachable person."""
    corpus = Corpus.of_report_year(spark, data_dir, settings)
    return paths.compute_shortest_distances(
        corpus.graph, _get_source_senders(corpus.report)
    )


def keyword_cascades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each keyword's propagation back to the people who sent it without first receiving it."""
    corpus = Corpus(spark, data_dir, settings)
    return paths.build_keyword_cascades(corpus.keyword_mail, corpus.keywords)


def _get_source_senders(report: DataFrame) -> DataFrame:
    return get_most_reported_senders(report).select(col("sender").alias("source"))
