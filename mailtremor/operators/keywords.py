"""Mentions, sentiment, co-occurrence and sender attribution for trending keywords.

`keywords` is always the output of `trends.filter_trending_keywords`: one row per `month` and `token`,
with its `acceleration`. It is broadcast after a size check to avoid shuffling the emails.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    size,
    sort_array,
    split,
    struct,
)

from mailtremor.functions import text
from mailtremor.functions.dates import year_of
from mailtremor.operators.cleaning import drop_listed_tokens, word_rows
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.ranking import rank_rows, get_top_n
from mailtremor.operators.sentiment import score_sentences, explode_sentences
from mailtremor.settings import MAX_SENTIMENT
from mailtremor.sources.scratch import materialize


def collect_keywords_by_month(keywords: DataFrame) -> DataFrame:
    """Collect each `month`'s `keywords` into an array, sorted by descending acceleration and then by token."""
    sort_key = struct(-col("acceleration"), "token")
    return keywords.groupBy("month").agg(
        sort_array(collect_list(sort_key))["token"].alias("keywords")
    )


def with_month_keywords(emails: DataFrame, keywords: DataFrame) -> DataFrame:
    """Add the month's `keywords` array to each email, dropping emails from months without keywords."""
    return emails.join(
        broadcast_if_small(collect_keywords_by_month(keywords), cheap=True), "month"
    )


def find_keyword_sentences(
    bodies: DataFrame, keywords: DataFrame, *, whole_word: bool = False
) -> DataFrame:
    """Return one row per sentence that mentions one of its month's keywords. Supports streaming DataFrames.

    Adds `tokens`, the comma-separated matching keywords, and `token_count`, the number of them.
    """
    matched_keywords = text.find_keywords("sentence", "keywords", whole_word=whole_word)
    non_empty_matches = F.filter(
        array(matched_keywords), lambda matches: size(matches) > 0
    )
    return (
        explode_sentences(with_month_keywords(bodies, keywords))
        .withColumn("found", explode(non_empty_matches))
        .withColumns({"tokens": array_join("found", ","), "token_count": size("found")})
        .drop("keywords", "found")
    )


def score_keyword_sentences(
    bodies: DataFrame,
    keywords: DataFrame,
    lexicon: DataFrame,
    *,
    whole_word: bool = False
) -> DataFrame:
    """Return the output of `find_keyword_sentences` with `sentiment` and `year` added."""
    sentences = find_keyword_sentences(bodies, keywords, whole_word=whole_word)
    return score_sentences(sentences, lexicon).withColumn("year", year_of("month"))


def aggregate_sentiment_by_keyword(
    scored_sentences: DataFrame,
    keywords: DataFrame,
    max_sentiment: float = MAX_SENTIMENT,
) -> DataFrame:
    """Aggregate sentence counts, message counts and sentiment statistics per month and keyword."""
    per_message = (
        scored_sentences.withColumn("keyword", explode(split("tokens", ",")))
        .groupBy("month", "keyword", "file")
        .agg(
            count("*").alias("sentences"),
            count_if(col("sentiment") <= max_sentiment).alias("negative"),
            F.sum("sentiment").alias("total"),
            F.min("sentiment").alias("lowest"),
        )
    )
    per_keyword = per_message.groupBy("month", "keyword").agg(
        F.sum("sentences").alias("sentences"),
        count("*").alias("messages"),
        F.sum("negative").alias("negative_sentences"),
        (F.sum("total") / F.sum("sentences")).alias("mean_sentiment"),
        F.min("lowest").alias("min_sentiment"),
    )
    return (
        keywords.select("month", col("token").alias("keyword"))
        .join(per_keyword, ["month", "keyword"], "left")
        .fillna(0, ["sentences", "messages", "negative_sentences"])
    )


def find_keyword_messages(
    emails: DataFrame, keywords: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row of `month`, `keyword` and `columns` for each of the month's keywords in a message's tokens."""
    matched_keywords = array_intersect(text.tokenize_body("body"), "keywords")
    return with_month_keywords(emails, keywords).select(
        "month", explode(matched_keywords).alias("keyword"), *columns
    )


def find_associated_tokens(
    emails: DataFrame, keywords: DataFrame, stop_list: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` co-occurring tokens per month and keyword, ranked by Jaccard similarity.

    `together` counts the messages that contain both, and `overlap` divides it by the number that contain
    either. Tokens are paired only with their month's few keywords, never with each other.
    """
    # The empty keyword is a sentinel that matches every message, so the same pass also counts messages per token.
    matched_keywords = array_append(array_intersect("words", "keywords"), "")
    counts = (
        with_month_keywords(emails, keywords)
        .withColumn("words", array_distinct(text.tokenize_body("body")))
        .select("month", "words", explode(matched_keywords).alias("keyword"))
        .select("month", "keyword", explode_outer("words").alias("token"))
        .groupBy("month", "keyword", "token")
        .agg(count("*").alias("together"))
    )
    counts = materialize(drop_listed_tokens(counts, stop_list))
    token_counts = counts.filter("keyword = ''").selectExpr(
        "month", "token", "together AS with_token"
    )
    keyword_counts = counts.filter("keyword = token").selectExpr(
        "month", "keyword", "together AS with_keyword"
    )
    pairs = (
        counts.filter("keyword <> '' AND keyword <> token")
        .join(token_counts, ["month", "token"])
        .join(broadcast_if_small(keyword_counts), ["month", "keyword"])
        .withColumn(
            "overlap", expr("together / (with_token + with_keyword - together)")
        )
    )
    ranked = get_top_n(pairs, n, [desc("overlap"), "token"], by=["month", "keyword"])
    return ranked.select("month", "keyword", "rank", "token", "together", "overlap")


def compute_gains_by_sender(emails: DataFrame, keywords: DataFrame) -> DataFrame:
    """Break down each keyword's frequency increase since `prev_month` by sender, ranked by `gain`."""
    comparison_months = keywords.select(
        col("month").alias("trend_month"),
        "token",
        explode(array("month", "prev_month")).alias("month"),
    )
    comparison_months = broadcast_if_small(comparison_months, cheap=True)
    relevant_emails = emails.join(comparison_months, "month", "left_semi").fillna(
        "", ["sender"]
    )
    in_trend_month = col("month") == col("trend_month")
    gains = (
        word_rows(relevant_emails, ["month", "sender"])
        .join(comparison_months, ["month", "token"])
        .groupBy("trend_month", "token", "sender")
        .agg(
            count_if(in_trend_month).alias("freq"),
            count_if(~in_trend_month).alias("prev_freq"),
        )
        .withColumnsRenamed({"trend_month": "month", "token": "keyword"})
        .withColumn("gain", col("freq") - col("prev_freq"))
    )
    return rank_rows(gains, [desc("gain"), "sender"], by=["month", "keyword"])
