"""Approximate queries that accept a bounded error in exchange for much lower cost."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor.network.brokers import estimate_betweenness
from mailtremor.operators import sketches
from mailtremor.operators.cleaning import explode_tokens
from mailtremor.operators.sentiment import score_mail
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings


def approx_monthly_vocabulary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct tokens per month and per year."""
    return sketches.estimate_vocabulary_sizes(
        _load_monthly_tokens(spark, data_dir, settings)
    )


def approx_keyword_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct senders using each keyword."""
    corpus = Corpus(spark, data_dir, settings)
    return sketches.estimate_keyword_reach(corpus.mail, corpus.keywords)


def approx_heavy_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each month's heavy hitters: all tokens with at least 0.5% of its occurrences, and none below 0.4%."""
    return sketches.find_heavy_hitters(_load_monthly_tokens(spark, data_dir, settings))


def approx_heavy_risers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find tokens rising month over month: all that gain at least 0.5% of the two-month total, and none below 0.3%."""
    return sketches.find_heavy_risers(
        _load_monthly_tokens(spark, data_dir, settings),
        first_month=f"{settings.first_year}-01",
    )


def approx_sentiment_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly quantiles of sentence sentiment, to show how extreme the report's threshold is."""
    corpus = Corpus(spark, data_dir, settings)
    return sketches.estimate_sentiment_quantiles(
        score_mail(corpus.mail, corpus.lexicon)
    )


def approx_network_brokers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality to find people who connect otherwise distant parts of the network."""
    return estimate_betweenness(Corpus(spark, data_dir).graph)


def _load_monthly_tokens(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    corpus = Corpus(spark, data_dir, settings)
    return explode_tokens(corpus.mail, corpus.stop_list, ["month"])
