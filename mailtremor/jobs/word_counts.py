"""Word count jobs that read text files and write tab-separated output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailtremor.operators.books import count_unknown_words, count_words, build_excerpts
from mailtremor.sources import text_files


def count_file_words(
    spark: SparkSession,
    paths: str | list[str],
    output_dir: str,
    dictionary: DataFrame | None = None,
) -> DataFrame:
    """Write and return word counts for text files. If `dictionary` is given, count only words missing from it."""
    lines = text_files.read_lines(spark, paths)
    counts = (
        count_words(lines)
        if dictionary is None
        else count_unknown_words(lines, dictionary)
    )
    text_files.write_word_counts(counts, output_dir)
    return text_files.read_word_counts(spark, output_dir)


def count_excerpt_words(
    pages: DataFrame, ranges: DataFrame, dictionary: DataFrame, output_dir: str
) -> DataFrame:
    """Extract page ranges from books and count the words in each range.

    Writes the directories `excerpts`, `all` and `unknown` under `output_dir`, each partitioned by range,
    and returns the union of both sets of counts, labelled by `kind`.
    """
    spark = pages.sparkSession
    text_files.write_excerpts(build_excerpts(pages, ranges), f"{output_dir}/excerpts")
    lines = text_files.read_range_lines(spark, f"{output_dir}/excerpts")

    def write_and_reload(kind: str, counts: DataFrame) -> DataFrame:
        text_files.write_word_counts(counts, f"{output_dir}/{kind}", by_range=True)
        stored_counts = text_files.read_word_counts(
            spark, f"{output_dir}/{kind}", by_range=True
        )
        return stored_counts.select("range_id", lit(kind).alias("kind"), "word", "freq")

    return write_and_reload("all", count_words(lines, ["range_id"])).union(
        write_and_reload(
            "unknown", count_unknown_words(lines, dictionary, ["range_id"])
        )
    )
