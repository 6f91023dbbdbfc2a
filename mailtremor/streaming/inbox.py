"""Streaming file sources for incoming email. Files are processed oldest first.

If `files_per_batch` is None, each micro-batch reads all available files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from mailtremor import schemas
from mailtremor.sources.dumps import parse_dump_records, fail_on_corrupt_records

FILES_PER_BATCH = 1_000


def stream_emails(
    spark: SparkSession, inbox: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files of archived emails (`schemas.ARCHIVED_EMAILS`)."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(schemas.ARCHIVED_EMAILS)
        .parquet(inbox)
    )


def stream_dumps(
    spark: SparkSession, inbox: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Multi-line CSV files of raw mail with the header `file,message`. A damaged record stops the stream."""
    return fail_on_corrupt_records(
        parse_dump_records(
            _build_stream_reader(spark, files_per_batch),
            inbox,
            schemas.RAW_EMAILS.names,
        )
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
