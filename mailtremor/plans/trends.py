"""Queries that track changes in token usage over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lower, size

from mailtremor import schemas
from mailtremor.functions.text import strip_quoted_text
from mailtremor.jobs import stages
from mailtremor.jobs.archive import TrendArchive
from mailtremor.operators import charts, cleaning, keywords, trends, vocabulary
from mailtremor.operators.emails import CONTENT_COLUMNS, filter_by_years
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import new_scratch_path

_TREND_COLUMNS = ["year", *schemas.TRENDS.names]


def monthly_token_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return token counts per month, excluding stop words."""
    return Corpus(spark, data_dir, settings).counts


def unicode_token_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return token counts per month using Unicode-aware tokenization."""
    corpus = Corpus(spark, data_dir, settings)
    return cleaning.count_tokens(corpus.mail, corpus.stop_list, unicode=True)


def token_acceleration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly token counts with the change since the token's previous observed month in the same year."""
    acceleration_df = trends.with_acceleration(Corpus(spark, data_dir, settings).counts)
    return acceleration_df.select("year", *schemas.ACCELERATIONS.names)


def keyword_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each year's top month-over-month count increases (100 by default) from the persisted cleaned bodies."""
    corpus = Corpus(spark, data_dir, settings)
    corpus.folder.write_clean_bodies(
        cleaning.clean_bodies(corpus.mail, corpus.stop_list)
    )
    stages.trends(corpus.folder, settings)
    return corpus.folder.read_trends()


def incremental_trend_refresh(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update the archive's trends from the email dump, without recounting archived emails."""
    corpus = Corpus(spark, data_dir, settings)
    archive = TrendArchive(
        corpus.tables.read("emails"),
        corpus.stop_list,
        new_scratch_path(spark, "archive"),
        settings,
    )
    archive.update(corpus.dump_emails)
    return archive.trends()


def trending_keywords(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the trend rows that pass the keyword threshold, including their underlying counts."""
    return trends.find_keywords(
        Corpus(spark, data_dir, settings).counts, settings
    ).select(_TREND_COLUMNS)


def keywords_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's trending keywords, which are used to search for sentences."""
    return keywords.collect_keywords_by_month(
        trending_keywords(spark, data_dir, settings)
    ).select(
        "month",
        array_join("keywords", ",").alias("keywords"),
        size("keywords").alias("keyword_count"),
    )


def trends_across_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top count increases (100 by default) over the full period, without resetting at year boundaries."""
    acceleration_df = trends.with_acceleration(
        Corpus(spark, data_dir, settings).counts, reset_each_year=False
    )
    return trends.get_top_trends(
        acceleration_df, settings.trends_per_year, per_year=False
    ).select(schemas.TRENDS.names)


def trends_zero_filled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank count increases over the previous calendar month, zero-filling gaps to detect newly appearing tokens."""
    acceleration_df = trends.with_acceleration(
        Corpus(spark, data_dir, settings).counts, zero_fill=True
    )
    return trends.get_top_trends(acceleration_df, settings.trends_per_year).select(
        _TREND_COLUMNS
    )


def trends_by_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank increases in each token's share of the monthly total, to normalize for growth in email volume."""
    share_gain_df = trends.with_share_gain(Corpus(spark, data_dir, settings).counts)
    ranked_df = trends.get_top_trends(
        share_gain_df, settings.trends_per_year, measure="gain"
    )
    return ranked_df.select(
        "year", "rank", "month", "token", "freq", "share", "prev_share", "gain"
    )


def trends_by_senders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank increases in distinct senders per token, so that a single automated sender cannot create a trend."""
    corpus = Corpus(spark, data_dir, settings)
    return _compute_trends(
        trends.count_senders(corpus.mail, corpus.stop_list), settings
    )


def trends_own_text(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trends after deduplicating emails across folders and stripping quoted replies."""
    corpus = Corpus(spark, data_dir, settings)
    deduped_df = filter_by_years(
        corpus.tables.read("emails").select(*CONTENT_COLUMNS).distinct()
    )
    counts = cleaning.count_tokens(
        deduped_df.withColumn("body", strip_quoted_text("body")), corpus.stop_list
    )
    return _compute_trends(counts, settings)


def phrase_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bigrams with the largest increases in monthly count."""
    corpus = Corpus(spark, data_dir, settings)
    counts = trends.count_phrases(corpus.mail, corpus.stop_list, for_trends=settings)
    return _compute_trends(counts, settings).withColumnRenamed("token", "phrase")


def jargon_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute trends for tokens that are not in the dictionary, such as code names and jargon."""
    corpus = Corpus(spark, data_dir, settings)
    dictionary_df = corpus.tables.read("dictionary_words").select(
        lower("word").alias("word")
    )
    return _compute_trends(
        cleaning.drop_listed_tokens(corpus.counts, dictionary_df), settings
    )


def daily_token_bursts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days on which a token's count far exceeds its trailing four-week baseline."""
    corpus = Corpus(spark, data_dir, settings)
    return trends.detect_daily_bursts(
        cleaning.count_tokens(corpus.mail, corpus.stop_list, ["date"])
    )


def monthly_vocabulary_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure month-over-month drift in token usage, which can indicate a notable event."""
    return vocabulary.compute_vocabulary_drift(Corpus(spark, data_dir, settings).counts)


def monthly_distinctive_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 tokens that best distinguish each month from the others."""
    return vocabulary.find_distinctive_tokens(Corpus(spark, data_dir, settings).counts)


def keyword_associations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten tokens that co-occur with each keyword in the most messages during its trending month."""
    corpus = Corpus(spark, data_dir, settings)
    return keywords.find_associated_tokens(
        corpus.keyword_mail, corpus.keywords, corpus.stop_list
    )


def keyword_sources(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each keyword's count increase by sender."""
    corpus = Corpus(spark, data_dir, settings)
    return keywords.compute_gains_by_sender(corpus.compared_mail, corpus.keywords)


def top_keywords_by_frequency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chart data for the report year's 20 most frequent trend rows, with current and previous counts."""
    return charts.get_most_frequent_trends(
        _read_report_year_trends(spark, data_dir, settings)
    )


def trend_month_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chart data with the report year's trend counts summed by month."""
    return charts.sum_trends_by_month(
        _read_report_year_trends(spark, data_dir, settings)
    )


def top_keyword_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return chart data with a monthly time series for the report year's most frequent trending tokens."""
    return charts.get_top_token_series(
        _read_report_year_trends(spark, data_dir, settings)
    )


def _compute_trends(counts: DataFrame, settings: Settings) -> DataFrame:
    return trends.find_trends(counts, settings.trends_per_year).select(_TREND_COLUMNS)


def _read_report_year_trends(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    corpus = Corpus.of_report_year(spark, data_dir, settings)
    corpus.folder.write_trends(corpus.trends)
    return corpus.folder.read_trends([settings.report_year])
