"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, independent of the working directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so that readers see either the old or the new contents."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = resolve_path(spark, path)
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context.rename(temp_path, hadoop_path, rename_options)
