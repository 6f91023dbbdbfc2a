"""Page range joins and word counts for books and other prose."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    lower,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
)

from mailtremor.functions.text import tokenize_prose
from mailtremor.operators.joins import MAX_BROADCAST_ROWS, HotKeys
from mailtremor.operators.word_lists import build_accepted_spellings
from mailtremor.sources.scratch import materialize_and_measure

_BLOCKS_PER_DOUBLING = 8


def join_pages_to_ranges(
    pages: DataFrame, ranges: DataFrame, *, max_broadcast: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join each page to every range that contains it, adding `range_id`.

    A range covers `page_count` pages of every book, starting at index `base_page + page_offset - 1`.
    Ranges with a null value or no pages match nothing. Ranges are bucketed into blocks of pages, which
    turns the range join into an equi-join. Blocks are log-scaled, so the first pages, which every
    book has, each get their own block, and even a very large range spans only a few hundred.
    """
    first_page = col("base_page").cast("long") + col("page_offset") - 1
    ranges = ranges.filter(isnotnull(first_page) & (col("page_count") > 0)).select(
        "range_id",
        first_page.alias("first"),
        (first_page + col("page_count") - 1).alias("last"),
    )
    block_ids = sequence(_page_block_id("first"), _page_block_id("last"))
    range_blocks = ranges.withColumn("block", explode(block_ids))
    # Group ranges by starting block to collect their page bounds and their row count in `range_blocks`.
    block_stats = (
        ranges.groupBy(_page_block_id("first"))
        .agg(F.min("first"), F.max("last"), F.sum(size(block_ids)))
        .collect()
    )
    page_filter = " OR ".join(
        f"(page_no >= {low} AND page_no <= {high})"
        for _, low, high, _ in sorted(block_stats)
    )
    bucketed_pages = pages.filter(page_filter or "false").withColumn(
        "block", _page_block_id("page_no")
    )
    if sum(count for *_, count in block_stats) <= max_broadcast:
        joined = bucketed_pages.join(broadcast(range_blocks), "block")
    else:
        block_counts, metrics = materialize_and_measure(
            bucketed_pages.groupBy("block").count(), largest=F.max("count")
        )
        bucketed_pages = bucketed_pages.withColumn("page", struct("doc_id", "page_no"))
        joined = HotKeys.among(block_counts, metrics["largest"]).join(
            bucketed_pages, range_blocks, "block", spread_by="page"
        )
    return joined.filter(col("page_no").between(col("first"), col("last"))).select(
        "range_id", *pages.columns
    )


def build_excerpts(
    pages: DataFrame, ranges: DataFrame, separator: str = ""
) -> DataFrame:
    """Return the number of `pages` and their `text`, concatenated in page order, per book and range.

    Pages are deduplicated, so an excerpt never collects more rows than its range has pages.
    """
    return (
        join_pages_to_ranges(pages, ranges)
        .groupBy("doc_id", "range_id")
        .agg(sort_array(collect_set(struct("page_no", "text"))).alias("found"))
        .select(
            "doc_id",
            "range_id",
            size("found").alias("pages"),
            concat_ws(separator, "found.text").alias("text"),
        )
    )


def count_words(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences (`freq`) of each lowercased `word` in the `line` column, per group."""
    return (
        lines.select(*by, explode(tokenize_prose("line")).alias("word"))
        .groupBy(*by, lower("word").alias("word"))
        .agg(F.count("*").alias("freq"))
    )


def count_unknown_words(
    lines: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Like `count_words`, but count only words that the dictionary rejects in their original case."""
    return (
        _count_case_sensitive_words(lines, "line", by)
        .join(build_accepted_spellings(dictionary), "word", "left_anti")
        .groupBy(*by, lower("word").alias("word"))
        .agg(F.sum("freq").alias("freq"))
    )


def profile_books(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each book's page, word, distinct word and unknown word counts, and its most frequent unknown word."""
    unknown_freq = when(isnull("accepted"), col("freq")).otherwise(0)
    word_counts = (
        _count_case_sensitive_words(pages.distinct(), "text", ["doc_id"])
        .join(
            build_accepted_spellings(dictionary).withColumn("accepted", lit(True)),
            "word",
            "left",
        )
        .groupBy("doc_id", lower("word").alias("word"))
        .agg(F.sum("freq").alias("freq"), F.sum(unknown_freq).alias("unknown"))
    )
    top_unknown = F.min(when(col("unknown") > 0, struct(-col("unknown"), "word")))[
        "word"
    ]
    vocabulary_stats = word_counts.groupBy("doc_id").agg(
        F.sum("freq").alias("words"),
        F.count("*").alias("distinct_words"),
        F.sum("unknown").alias("unknown_words"),
        top_unknown.alias("top_unknown"),
    )
    return (
        pages.groupBy("doc_id")
        .agg(count_distinct("page_no").alias("pages"))
        .join(vocabulary_stats, "doc_id", "left")
        .fillna(0, ["words", "distinct_words", "unknown_words"])
    )


def _page_block_id(page_col: str) -> Column:
    return floor(
        signum(page_col)
        * log2(F.abs(col(page_col).cast("double")) + 1)
        * _BLOCKS_PER_DOUBLING
    )


def _count_case_sensitive_words(
    df: DataFrame, text_col: str, by: Sequence[str]
) -> DataFrame:
    words = df.select(
        *by, explode(tokenize_prose(text_col, drop_colons=True)).alias("word")
    )
    return words.groupBy(*by, "word").agg(F.count("*").alias("freq"))
