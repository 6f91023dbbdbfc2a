"""The negative sentiment report and the results derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from mailtremor import schemas
from mailtremor.functions.dates import year_of
from mailtremor.functions.text import find_keywords, split_sentences
from mailtremor.operators.joins import broadcast_if_small, skew_join_summary
from mailtremor.operators.keywords import with_month_keywords
from mailtremor.operators.ranking import get_top_n
from mailtremor.operators.sentiment import score_mail
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import materialize


def build_negative_report(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the report year's sentences that meet the keyword count and sentiment thresholds.

    The result has the `schemas.REPORT` schema and is deduplicated across copies of a message.
    """
    return filter_flagged_sentences(
        scored.filter(year_of("month") == settings.report_year), settings
    )


def filter_flagged_sentences(
    scored: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows of `build_negative_report` without filtering by year."""
    return (
        scored.filter(_is_flagged(col("token_count"), settings))
        .select(schemas.REPORT.names)
        .distinct()
    )


def get_most_negative(report: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` report rows with the lowest sentiment, with their `rank`."""
    ranked = get_top_n(
        report, n, ["sentiment", "month", "tokens", "sentence", "sender", "recipient"]
    )
    return ranked.select("rank", *report.columns)


def get_most_reported_senders(report: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` non-empty senders with the most report rows, with distinct recipient and month counts."""
    sender_stats = (
        report.filter(col("sender") != "")
        .groupBy("sender")
        .agg(
            count("*").alias("report_rows"),
            count_distinct(nullif("recipient", lit(""))).alias("recipients"),
            count_distinct("month").cast("int").alias("months"),
            F.min("sentiment").alias("min_sentiment"),
        )
    )
    return get_top_n(sender_stats, n, [desc("report_rows"), "sender"]).select(
        "rank", *sender_stats.columns
    )


def find_flagged_messages(
    mail: DataFrame,
    keywords: DataFrame,
    lexicon: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return messages with flagged sentences, along with the most negative one and the message's mean sentiment.

    Only bodies with at least `settings.min_keywords` keywords are scored, and `mail` is scanned once.
    """
    candidates = with_month_keywords(mail, keywords).filter(
        size(find_keywords("body", "keywords")) >= settings.min_keywords
    )
    is_flagged = _is_flagged(size(find_keywords("sentence", "keywords")), settings)
    worst_finding = F.min("finding")
    return (
        score_mail(candidates, lexicon)
        .withColumn(
            "finding", when(is_flagged, struct("sentiment", "sentence_no", "sentence"))
        )
        .groupBy("file", "date_time", "sender", "recipient", "subject")
        .agg(
            count("finding").alias("flagged"),
            worst_finding["sentence"].alias("worst_sentence"),
            worst_finding["sentiment"].alias("worst_sentiment"),
            avg("sentiment").alias("mean_sentiment"),
        )
        .filter(col("flagged") > 0)
    )


def trace_finding_origins(report: DataFrame, mail: DataFrame) -> DataFrame:
    """Join each report row to the earliest message containing its sentence, with `messages` and `senders` counts.

    Matching ignores '>' and whitespace, so quoted and rewrapped sentences still match.
    """
    findings = materialize(report.select("month", "sentence", "sender", "recipient"))
    keyed = findings.withColumns(
        {
            "wording": _normalize_sentence(col("sentence")),
            "pair": struct("sender", "recipient"),
        }
    )
    key_counts = broadcast_if_small(keyed.groupBy("wording").count())
    sentence_key = explode(
        array_distinct(transform(split_sentences("body"), _normalize_sentence))
    )
    origins = (
        mail.select(
            "date_time",
            "file",
            coalesce("sender", lit("")).alias("sender"),
            sentence_key.alias("wording"),
        )
        .groupBy("wording", "sender")
        .agg(
            F.min(struct("date_time", "file", "sender")).alias("first"),
            count("*").alias("messages"),
        )
        # Spark pushes a broadcast join below the aggregation; otherwise it joins one row per `wording` and sender.
        .join(key_counts, "wording", "left_semi")
        .groupBy("wording")
        .agg(
            F.min("first").alias("first"),
            F.sum("messages").alias("messages"),
            count_if(col("sender") != "").alias("senders"),
        )
    )
    return skew_join_summary(
        keyed, origins.join(key_counts, "wording"), "wording", spread_by="pair"
    ).selectExpr(
        *findings.columns,
        *(
            "first.file AS origin_file",
            "first.sender AS origin_sender",
            "first.date_time AS origin_sent",
        ),
        *("messages", "senders"),
    )


def _normalize_sentence(sentence: Column) -> Column:
    return regexp_replace(sentence, r"(?U)[\s>]+", "")


def _is_flagged(keyword_count: Column, settings: Settings) -> Column:
    return (col("sentiment") <= settings.max_sentiment) & (
        keyword_count >= settings.min_keywords
    )
