"""Sentiment analysis queries on email bodies."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor import schemas
from mailtremor.functions.text import first_nonblank_line
from mailtremor.jobs import stages
from mailtremor.operators import keywords, reports, sentiment
from mailtremor.operators.emails import select_month_bodies, filter_by_years
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw body into numbered sentences."""
    return sentiment.explode_sentences(
        Corpus(spark, data_dir).emails.select("file", "body")
    )


def word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain sentence scores by returning each lexicon word's valence after all scoring rules are applied."""
    return sentiment.explain_scores(
        split_sentences(spark, data_dir), Corpus(spark, data_dir).lexicon
    )


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of every sentence on a scale from -1 to 1."""
    corpus = Corpus(spark, data_dir)
    return sentiment.score_mail(corpus.emails, corpus.lexicon).select(
        "file", "sentence_no", "sentiment"
    )


def keyword_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every sentence that mentions a keyword for its month, using the stored trends and bodies."""
    corpus = Corpus(spark, data_dir, settings)
    corpus.folder.write_trends(corpus.trends)
    corpus.folder.write_month_bodies(
        select_month_bodies(
            filter_by_years(corpus.tables.read("emails"), settings.years)
        )
    )
    stages.score(corpus.folder, corpus.lexicon, settings)
    return corpus.folder.read_scored_sentences().drop("year")


def keyword_sentiment_first_line(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score keyword sentences in only the first non-blank line of each body, to reproduce legacy results."""
    corpus = Corpus(spark, data_dir, settings)
    first_lines = select_month_bodies(corpus.keyword_mail).withColumn(
        "body", first_nonblank_line("body")
    )
    scored = keywords.score_keyword_sentences(
        first_lines, corpus.keywords, corpus.lexicon
    )
    return scored.select(schemas.SCORED_SENTENCES.names)


def keyword_sentiment_whole_word(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score keyword sentences using whole-word matching, so that 'error' does not match 'terror'."""
    corpus = Corpus(spark, data_dir, settings)
    bodies = select_month_bodies(corpus.keyword_mail)
    scored = keywords.score_keyword_sentences(
        bodies, corpus.keywords, corpus.lexicon, whole_word=True
    )
    return scored.select(schemas.SCORED_SENTENCES.names)


def keyword_month_sentiment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the sentiment of keyword sentences by month and keyword."""
    corpus = Corpus(spark, data_dir, settings)
    return keywords.aggregate_sentiment_by_keyword(
        corpus.keyword_sentences, corpus.keywords, settings.max_sentiment
    )


def negative_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report year's strongly negative sentences that mention at least two keywords."""
    corpus = Corpus.of_report_year(spark, data_dir, settings)
    corpus.folder.write_scored_sentences(corpus.keyword_sentences)
    stages.report(corpus.folder, settings)
    return corpus.folder.read_report(settings)


def report_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five most negative rows of the report."""
    return reports.get_most_negative(
        Corpus.of_report_year(spark, data_dir, settings).report
    )


def suspicious_senders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten senders with the most rows in the report."""
    return reports.get_most_reported_senders(
        Corpus.of_report_year(spark, data_dir, settings).report
    )


def negative_emails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return messages from any study year that contain a strongly negative keyword sentence."""
    corpus = Corpus(spark, data_dir, settings)
    return reports.find_flagged_messages(
        corpus.keyword_mail, corpus.keywords, corpus.lexicon, settings
    )


def sender_monthly_tone(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sentiment by sender and month to identify senders whose sentiment turns negative."""
    corpus = Corpus(spark, data_dir, settings)
    return sentiment.aggregate_monthly_sentiment_by_sender(
        corpus.mail, corpus.lexicon, settings.max_sentiment
    )


def finding_origins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each report sentence to its earliest message to distinguish the original sender from forwarders."""
    report = Corpus.of_report_year(spark, data_dir, settings).report
    return reports.trace_finding_origins(report, Corpus(spark, data_dir, settings).mail)
