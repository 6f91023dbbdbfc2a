"""CSV readers and writers that round-trip data losslessly."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructField, StructType

from mailtremor import schemas
from mailtremor.sources import filesystem
from mailtremor.sources.tables import create_empty_df

# RFC 4180 with a header. Spark's defaults would trim fields, rewrite CRLF inside quotes, drop NUL
# characters and truncate timestamps to milliseconds.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# A null is written as an empty field and an empty string as "". Spark reads both as null unless
# `nullValue` is overridden, so use a sentinel with Unicode noncharacters that never occur in real text.
READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": "\uffffnull\uffff",
}


def write_csv(
    df: DataFrame, path: str, mode: str = "error", *, folders: Sequence[str] = ()
) -> None:
    """Write `df` as CSV with the given save mode, partitioned by the columns in `folders`."""
    df.write.partitionBy(list(folders)).options(**_DIALECT).csv(path, mode=mode)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, **options: str
) -> DataFrame:
    """Read what `write_csv` wrote. Another header or a damaged record is an error."""
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS, **options, mode="FAILFAST")
        .csv(path)
    )


def write_partitions(
    df: DataFrame, path: str, partition_col: str, expected_values: Iterable[object] = ()
) -> list:
    """Write CSV partitioned by `partition_col`, using dynamic partition overwrite.

    Any of `expected_values` without rows gets a header-only partition, which clears stale rows
    from earlier runs. Returns the sorted partition values that had rows.
    """
    observation = Observation()
    writer = df.observe(
        observation, collect_set(partition_col).alias("values")
    ).write.partitionBy(partition_col)
    writer.options(**_DIALECT, partitionOverwriteMode="dynamic").csv(
        path, mode="overwrite"
    )
    written_values = sorted(observation.get["values"])
    for value in set(expected_values).difference(written_values):
        write_csv(
            create_empty_df(df.sparkSession, df.drop(partition_col).schema),
            f"{path}/{partition_col}={value}",
            "overwrite",
        )
    return written_values


def list_year_partitions(spark: SparkSession, path: str) -> list[int]:
    """List the years that have a partition under `path`, ignoring all other entries."""
    partition_values = (
        directory.rpartition("=")[2]
        for directory in filesystem.find(spark, f"{path}/year=*")
    )
    return sorted(int(value) for value in partition_values if value.isdigit())


def read_year_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Read the given year partitions (all by default), adding a `year` column. Missing partitions are skipped."""
    available_years = list_year_partitions(spark, path)
    selected_years = (
        available_years
        if years is None
        else sorted(set(years).intersection(available_years))
    )
    schema_with_year = StructType([*schema, StructField("year", schemas.INT)])
    if not selected_years:
        return create_empty_df(spark, schema_with_year)
    return read_csv(
        spark,
        [f"{path}/year={year}" for year in selected_years],
        schema_with_year,
        basePath=path,
    )
