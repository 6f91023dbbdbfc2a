"""Machine learning queries that train a model and return its output."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor.learning import ratings, risk, shapes
from mailtremor.learning.forecast import forecast_shares
from mailtremor.learning.phase_model import classify_phases
from mailtremor.learning.synonyms import find_similar_tokens
from mailtremor.learning.topics import compute_monthly_topic_shares
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.tables import Tables


def phase_classifier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify messages as written before, during or after the event, using only their text."""
    corpus = Corpus(spark, data_dir, settings)
    return classify_phases(
        corpus.mail, corpus.stop_list, corpus.phases, years=settings.years
    )


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentence sentiment with a model trained on human ratings instead of the curated lexicon."""
    return ratings.predict_ratings(Tables(spark, data_dir).read("rated_sentences"))


def learned_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from human ratings to find sentiment-bearing jargon missing from the lexicon."""
    tables = Tables(spark, data_dir)
    return ratings.learn_valences(
        tables.read("rated_sentences"), tables.read("sentiment_lexicon")
    )


def trend_shape_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group tokens into eight clusters with similar monthly usage patterns."""
    return shapes.cluster_shapes(
        shapes.compute_token_shapes(Corpus(spark, data_dir, settings).counts)
    )


def token_share_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast token shares for the last study month from earlier months to surface anomalies."""
    corpus = Corpus(spark, data_dir, settings)
    return forecast_shares(
        corpus.mail, corpus.stop_list, target=f"{settings.last_year}-12"
    )


def topic_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a ten-topic model to the emails and return each topic's monthly share."""
    corpus = Corpus(spark, data_dir, settings)
    return compute_monthly_topic_shares(corpus.mail, corpus.stop_list)


def keyword_synonyms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ten tokens used in similar contexts to each keyword, for search query expansion."""
    corpus = Corpus(spark, data_dir, settings)
    return find_similar_tokens(corpus.mail, corpus.keywords, corpus.stop_list)


def event_risk_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly keyword, sentiment and network features with the predicted risk of an upcoming event."""
    corpus = Corpus(spark, data_dir, settings)
    return risk.predict_monthly_risk(
        risk.compute_monthly_signals(corpus.mail, corpus.stop_list, corpus.lexicon),
        corpus.phases,
    )
