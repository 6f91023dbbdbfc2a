"""Helpers for building small test DataFrames."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailtremor import schemas


def parse_utc(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_email(
    file: str,
    sent: str | None,
    body: str | None,
    sender: str | None = "Lee, Ann",
    recipient: str | None = "Diaz, Bo",
    stored: str | None = None,
    subject: str | None = "Note",
) -> tuple:
    """Build an archived email row. The `stored` timestamp defaults to `sent`."""
    return (
        file,
        sender,
        recipient,
        parse_utc(sent),
        subject,
        body,
        parse_utc(stored or sent or "2001-01-01"),
    )


def make_arrow_table(schema: StructType, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def table(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def emails(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, schemas.ARCHIVED_EMAILS, rows)


def words(spark: SparkSession, *values: str) -> DataFrame:
    return table(spark, "word string", [(value,) for value in values])


def evaluate_expression(
    spark: SparkSession, expression: Column, text: str | None
) -> object:
    """Evaluate an expression on a single-row DataFrame with the given value in its `text` column."""
    return (
        table(spark, "text string", [(text,)])
        .select(expression)
        .toArrow()[0][0]
        .as_py()
    )
