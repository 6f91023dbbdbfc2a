"""Readers for raw email dumps: RFC 4180 CSV files with LF or CRLF line endings.

Spark's parser tolerates stray or missing quotes and can silently lose data, so each record's raw
text is validated as well. The parser exposes that text for records with too few fields, which is
why the schema declares one more data column than the files contain.
"""

import csv
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    coalesce,
    col,
    format_string,
    isnull,
    lit,
    nullif,
    rtrim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from mailtremor import schemas
from mailtremor.sources.csv_files import READ_OPTIONS
from mailtremor.sources.tables import repartition_small_scan

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_RECORD_START_PATTERN = "\\A\ufeff?\\n*+"


def require_dump_columns(columns: Iterable[str]) -> None:
    """Raise ValueError if the `file` or `message` column is missing."""
    if missing := sorted(set(schemas.RAW_EMAILS.names).difference(columns)):
        raise ValueError(f"The mail dump lacks these columns: {', '.join(missing)}")


def read_dump(
    spark: SparkSession, path: str, *, keep_damaged: bool = False
) -> DataFrame:
    """Read `file` and `message` from a dump file or directory, taking the column order from the first file.

    A corrupt record fails the job unless `keep_damaged` is set, in which case it is returned as in
    `parse_dump_records`. Multi-line CSV is not splittable, so a large dump should consist of many
    files. A dump with few files is immediately repartitioned by `file`, so that only parsing runs
    with low parallelism.
    """
    header_row = spark.read.text(path).first()
    columns = next(csv.reader([header_row.value if header_row else ""]))
    require_dump_columns(columns)
    records_df = parse_dump_records(spark.read, path, columns)
    return repartition_small_scan(
        records_df if keep_damaged else fail_on_corrupt_records(records_df), "file"
    )


def parse_dump_records(
    reader: DataFrameReader | DataStreamReader, path: str, columns: Sequence[str]
) -> DataFrame:
    """Parse records into `file`, `message` and `damaged`.

    `damaged` holds the full text of any record that is not a well-formed row of `columns`, and is
    null otherwise. A header with a different column order is treated as a corrupt record.
    """
    field_names = [f"field_{index}" for index in range(len(columns))]
    schema = ", ".join(f"{name} string" for name in [*field_names, "surplus", "text"])
    options = {
        "header": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "text",
    }
    records_df = reader.schema(schema).options(**READ_OPTIONS | options).csv(path)

    raw_text = col("text")
    last_field = col(field_names[-1])
    column_exprs = dict(zip(columns, map(col, field_names)))
    # If the last field is unquoted, the parser includes the CR of a CRLF line ending in its value.
    column_exprs[columns[-1]] = when(raw_text.endswith('"'), last_field).otherwise(
        nullif(rtrim(last_field, lit("\r")), lit(""))
    )
    is_header = raw_text.rlike(
        _RECORD_START_PATTERN
        + ",".join(f'"?{re.escape(name)}"?' for name in columns)
        + r"\z"
    )
    is_well_formed = raw_text.rlike(
        _RECORD_START_PATTERN + ",".join([_FIELD_PATTERN] * len(columns)) + r"\z"
    )
    is_mismatched_header = coalesce(
        column_exprs["file"].isin(list(columns)), lit(False)
    )
    # A record with exactly one extra field matches the schema, so the parser does not keep its raw text.
    record_text = coalesce(
        raw_text, array_join(array(*field_names, "surplus"), ",", "")
    )
    return records_df.filter(
        isnull(raw_text) | ~(is_header | raw_text.rlike(r"\A\s*+\z"))
    ).select(
        *(column_exprs[name].alias(name) for name in schemas.RAW_EMAILS.names),
        when(is_well_formed & ~is_mismatched_header, None)
        .otherwise(record_text)
        .alias("damaged"),
    )


def fail_on_corrupt_records(records_df: DataFrame) -> DataFrame:
    """The `file` and `message` of `dump_records`. Reading a damaged record raises an error."""
    error_message = format_string(
        "The dump has a damaged record; `check` can set it aside: %.200s", "damaged"
    )
    return records_df.filter(
        isnull(assert_true(isnull("damaged"), error_message))
    ).drop("damaged")
