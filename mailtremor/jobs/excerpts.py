"""Export book excerpts as plain text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, xxhash64

from mailtremor.operators.books import build_excerpts
from mailtremor.sources import filesystem
from mailtremor.sources.scratch import materialize

_COLUMNS = ("doc_id", "range_id", "text")


def export_excerpt_files(pages: DataFrame, ranges: DataFrame, output_dir: str) -> str:
    """Write one UTF-8 file per book and page range, and return the export directory.

    Each file is written to `output_dir/export=N/doc_id=D/range_id=R/` with one line feed appended. A rerun
    with unchanged excerpts writes nothing. Otherwise the export takes the next ID and, once complete,
    supersedes the previous one for readers. Deleting old exports is left to the caller.
    """
    spark = pages.sparkSession
    excerpts = build_excerpts(pages, ranges).select(*_COLUMNS)
    completed_ids = _list_export_ids(spark, output_dir, "/_SUCCESS")
    if completed_ids:
        excerpts = materialize(excerpts)
        if _checksum(excerpts) == _checksum(read_excerpt_files(spark, output_dir)):
            return f"{output_dir}/export={completed_ids[-1]}"
    export_dir = (
        f"{output_dir}/export={max(_list_export_ids(spark, output_dir), default=0) + 1}"
    )
    writer = excerpts.write.partitionBy("doc_id", "range_id")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).text(
        export_dir
    )
    return export_dir


def read_excerpt_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the `doc_id`, `range_id` and `text` of each file in the latest complete export."""
    if not (completed_ids := _list_export_ids(spark, output_dir, "/_SUCCESS")):
        raise FileNotFoundError(f"{output_dir} holds no complete export")
    reader = spark.read.schema("value string, doc_id bigint, range_id bigint")
    files = reader.text(f"{output_dir}/export={completed_ids[-1]}", wholetext=True)
    return files.withColumn("text", expr("left(value, length(value) - 1)")).select(
        *_COLUMNS
    )


def _list_export_ids(
    spark: SparkSession, output_dir: str, marker: str = ""
) -> list[int]:
    paths = filesystem.find(spark, f"{output_dir}/export=[0-9]*{marker}")
    return sorted(int(path.removesuffix(marker).rpartition("=")[2]) for path in paths)


def _checksum(excerpts: DataFrame) -> tuple[int, int | None]:
    return tuple(excerpts.agg(count("*"), bit_xor(xxhash64(*_COLUMNS))).first())
