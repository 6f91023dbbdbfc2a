"""Schemas and readers for the input tables of a training corpus."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor.sources import filesystem

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `{folder}/{name}.parquet`, either a file or a directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, partitioned for parallel text processing.

    A single file that fits in one block is repartitioned across all cores. Other inputs keep their partitioning.
    """
    documents = read_table(spark, folder, "documents")
    file_system, path = filesystem.resolve_path(spark, f"{folder}/documents.parquet")
    status = file_system.getFileStatus(path)
    if status.isFile() and status.getLen() <= status.getBlockSize():
        return documents.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents
