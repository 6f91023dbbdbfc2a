"""Tokenize email bodies and remove stop words.

A token is a word of three or more letters, lowercased and stripped of non-letter characters,
that is not on the stop list.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    btrim,
    col,
    concat_ws,
    count,
    explode,
    expr,
    length,
    lit,
    replace,
    split,
    transform,
    when,
)

from mailtremor.functions import text
from mailtremor.functions.dates import month_key
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.word_lists import map_words


def with_tokens(
    emails: DataFrame, stop_list: DataFrame, *, unicode: bool = False
) -> DataFrame:
    """Add a `tokens` array for each body, preserving order and duplicates. It is null for a null body."""
    return _remove_stop_words(
        emails, text.tokenize_body("body", unicode=unicode), stop_list
    )


def clean_bodies(
    emails: DataFrame,
    stop_list: DataFrame,
    *,
    unicode: bool = False,
    legacy: bool = False
) -> DataFrame:
    """Replace `body` with `cleaned_body`, its space-separated tokens. It may be empty but is never null.

    With `legacy`, the body is split on spaces only and line feeds are removed after stop word filtering,
    so stop words next to a line break are retained, matching earlier results.
    """
    if legacy:
        tokenized = _remove_stop_words(
            emails, split(text.normalize_text("body", unicode=unicode), " "), stop_list
        )
        trimmed_tokens = transform(
            "tokens",
            lambda token: btrim(
                replace(token, lit("\n"), lit(" ")), lit(text.ASCII_WHITESPACE)
            ),
        )
        tokens = F.filter(
            trimmed_tokens, lambda token: length(token) >= text.MIN_TOKEN_LENGTH
        )
    else:
        tokenized = with_tokens(emails, stop_list, unicode=unicode)
        tokens = col("tokens")
    return tokenized.withColumn("cleaned_body", concat_ws(" ", tokens)).drop(
        "body", "tokens"
    )


def word_rows(
    emails: DataFrame,
    columns: Sequence[str],
    *,
    distinct: bool = False,
    unicode: bool = False
) -> DataFrame:
    """Explode each body into one row of `columns` and `token` per word (or `distinct` word), keeping stop words."""
    words = text.tokenize_body("body", unicode=unicode)
    return emails.select(
        *columns, explode(array_distinct(words) if distinct else words).alias("token")
    )


def drop_listed_tokens(df: DataFrame, word_list: DataFrame) -> DataFrame:
    """Drop rows whose `token` matches a `word` in `word_list`.

    Call this after aggregating where possible. Spark pushes the anti-join below the aggregation if the
    list is small enough to broadcast, and otherwise joins the aggregated rows, which have no hot keys.
    """
    return df.join(word_list, expr("token = word"), "left_anti")


def explode_tokens(
    emails: DataFrame,
    stop_list: DataFrame,
    columns: Sequence[str],
    *,
    distinct: bool = False
) -> DataFrame:
    """Explode each body into one row of `columns` and `token` per token (or `distinct` token)."""
    return drop_listed_tokens(
        word_rows(emails, columns, distinct=distinct),
        broadcast_if_small(stop_list, cheap=True),
    )


def count_tokens(
    emails: DataFrame,
    stop_list: DataFrame,
    by: Sequence[str] = ("month",),
    *,
    unicode: bool = False
) -> DataFrame:
    """Count the occurrences (`freq`) of each `token` per group. Supports streaming DataFrames."""
    counts = (
        word_rows(emails, by, unicode=unicode)
        .groupBy(*by, "token")
        .agg(count("*").alias("freq"))
    )
    # Unlike an anti-join, this is not pushed below the aggregation: one lookup per count, not per occurrence.
    return (
        counts.join(stop_list, expr("token = word"), "left")
        .filter("word IS NULL")
        .drop("word")
    )


def count_cleaned_tokens(cleaned_emails: DataFrame) -> DataFrame:
    """Count the occurrences (`freq`) of each `token` per `month` from stored `date` and `cleaned_body` columns."""
    return (
        cleaned_emails.withColumn("month", month_key("date"))
        .select(
            "month", explode(text.split_on_whitespace("cleaned_body")).alias("token")
        )
        .filter("token <> ''")
        .groupBy("month", "token")
        .agg(count("*").alias("freq"))
    )


def count_stop_word_hits(emails: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Count the occurrences (`hits`) of each stop list `word` in the bodies, regardless of word length."""
    words = emails.select(
        explode(text.tokenize_body("body", min_length=1)).alias("word")
    )
    hits = (
        words.groupBy("word")
        .agg(count("*").alias("hits"))
        .join(stop_list, "word", "left_semi")
    )
    return stop_list.join(hits, "word", "left").fillna({"hits": 0})


def _remove_stop_words(
    emails: DataFrame, words: Column, stop_list: DataFrame
) -> DataFrame:
    masked = map_words(
        emails,
        words,
        stop_list.withColumn("entry", lit(True)),
        lambda word, stop_entry: when(stop_entry.isNull(), word),
        into="tokens",
    )
    return masked.withColumn("tokens", array_compact("tokens"))
