"""Queries on books."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode, split

from mailtremor.jobs.excerpts import export_excerpt_files, read_excerpt_files
from mailtremor.jobs.word_counts import count_excerpt_words
from mailtremor.operators import books
from mailtremor.sources.scratch import materialize, new_scratch_path
from mailtremor.sources.tables import Tables
from mailtremor.sources.text_files import write_excerpts


def select_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pages in each range of each book, for tracing an excerpt to its source pages."""
    tables = Tables(spark, data_dir)
    return books.join_pages_to_ranges(
        tables.read("book_pages"), tables.read("page_ranges")
    ).distinct()


def extract_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the concatenated text of each page range of each book, and write it out by range."""
    tables = Tables(spark, data_dir)
    excerpts = materialize(
        books.build_excerpts(tables.read("book_pages"), tables.read("page_ranges"))
    )
    write_excerpts(excerpts, new_scratch_path(spark, "excerpts"))
    return excerpts


def export_excerpts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each excerpt to its own text file and read the files back as numbered lines."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "excerpts")
    export_excerpt_files(
        tables.read("book_pages"), tables.read("page_ranges"), output_dir
    )
    lines = posexplode(split("text", "\n")).alias("line_no", "line")
    return read_excerpt_files(spark, output_dir).select("doc_id", "range_id", lines)


def excerpt_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all words and unknown words per page range, aggregated across books."""
    tables = Tables(spark, data_dir)
    pages, ranges, dictionary = map(
        tables.read, ("book_pages", "page_ranges", "dictionary_words")
    )
    return count_excerpt_words(
        pages, ranges, dictionary, new_scratch_path(spark, "excerpts")
    )


def book_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each book by length, vocabulary size and out-of-dictionary words."""
    tables = Tables(spark, data_dir)
    return books.profile_books(
        tables.read("book_pages"), tables.read("dictionary_words")
    )
