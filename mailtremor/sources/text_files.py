"""Readers and writers for UTF-8 text files: prose, book excerpts and word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, substring_index
from pyspark.sql.types import StructType

from mailtremor.sources import filesystem
from mailtremor.sources.tables import create_empty_df


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the given files or directories into a `line` column, one row per line."""
    return spark.read.text(paths).withColumnRenamed("value", "line")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the `line` column as text files in a new directory."""
    lines_df.select("line").write.text(path)


def write_excerpts(excerpts_df: DataFrame, path: str) -> None:
    """Write newline-terminated excerpts to a new directory, partitioned by `range_id`."""
    sorted_df = excerpts_df.sortWithinPartitions("range_id", "doc_id").select(
        "range_id", "text"
    )
    sorted_df.write.partitionBy("range_id").text(path)


def read_range_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files partitioned by `range_id`, returning one row per `line` with its `range_id`."""
    schema = StructType.fromDDL("value string, range_id bigint")
    partition_paths = filesystem.find(spark, f"{path}/range_id=*")
    lines_df = (
        spark.read.schema(schema).text(path)
        if partition_paths
        else create_empty_df(spark, schema)
    )
    return lines_df.withColumnRenamed("value", "line")


def write_word_counts(
    counts_df: DataFrame, path: str, *, by_range: bool = False
) -> None:
    """Write tab-separated words and counts to a new directory, optionally partitioned by `range_id`."""
    partition_cols = ["range_id"] if by_range else []
    lines_df = counts_df.select(*partition_cols, concat_ws("\t", "word", "freq"))
    lines_df.write.partitionBy(partition_cols).text(path)


def read_word_counts(
    spark: SparkSession, path: str, *, by_range: bool = False
) -> DataFrame:
    """Read word counts written by `write_word_counts`."""
    lines_df = read_range_lines(spark, path) if by_range else read_lines(spark, path)
    word = substring_index("line", "\t", 1)
    freq = substring_index("line", "\t", -1)
    return lines_df.withColumns({"word": word, "freq": freq.cast("long")}).drop("line")
