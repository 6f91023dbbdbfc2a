"""Queries that compare emails before, during and after an event."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor.operators import phases
from mailtremor.operators.backtest import evaluate_warnings, backtest_months
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.keywords import aggregate_sentiment_by_keyword
from mailtremor.operators.trends import with_acceleration
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings


def phase_top_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 tokens by acceleration in each phase."""
    corpus = Corpus(spark, data_dir, settings)
    return phases.get_top_accelerations_by_phase(
        with_acceleration(corpus.counts), corpus.phases
    )


def phase_keyword_significance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a chi-square test for each token to check whether its frequency differs across phases."""
    corpus = Corpus(spark, data_dir, settings)
    counts = count_tokens(
        phases.join_phases(corpus.mail, corpus.phases), corpus.stop_list, ["phase"]
    )
    return phases.compute_chi_square_by_token(counts)


def phase_sentiment_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare keyword sentence sentiment between each pair of phases using Welch's t-test."""
    corpus = Corpus(spark, data_dir, settings)
    return phases.compare_phase_sentiment(corpus.keyword_sentences, corpus.phases)


def early_warning_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return how many months before the event each keyword first trended, and its mean sentiment that month."""
    corpus = Corpus(spark, data_dir, settings)
    sentiment_by_keyword = aggregate_sentiment_by_keyword(
        corpus.keyword_sentences, corpus.keywords
    )
    return phases.compute_keyword_lead_times(
        corpus.keywords, sentiment_by_keyword, corpus.phases
    )


def early_warning_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest event warnings at each month end, using only the emails available at that time."""
    corpus = Corpus(spark, data_dir, settings)
    return evaluate_warnings(
        backtest_months(corpus.emails, corpus.stop_list, corpus.lexicon, settings),
        corpus.phases,
    )
