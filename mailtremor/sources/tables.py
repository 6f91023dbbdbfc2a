"""Readers for the Parquet input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailtremor.schemas import INPUT_TABLES


@dataclass(frozen=True)
class Tables:
    """A directory of input tables, each stored as a file or directory named `NAME.parquet`."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table with the schema declared in `schemas.INPUT_TABLES`."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def read_as_found(self, name: str) -> DataFrame:
        """Read a table with its inferred schema; the declared schema would fill missing columns with nulls."""
        return self.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores, by `partition_cols` if given.

    Text processing costs far more than reading, so the shuffle pays off for small inputs. Large
    inputs already have more splits than cores and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *partition_cols)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
