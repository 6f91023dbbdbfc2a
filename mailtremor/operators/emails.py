"""Filter, deduplicate and upsert parsed emails (`schemas.EMAILS`)."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, year

from mailtremor import schemas
from mailtremor.functions.dates import in_month, in_years, month_key, utc_date
from mailtremor.functions.text import has_text
from mailtremor.settings import STUDY_YEARS

# Deduplication key: rows that match on these columns are the same email stored under different paths.
CONTENT_COLUMNS = ("sender", "recipient", "date_time", "subject", "body")


def with_calendar_columns(emails: DataFrame) -> DataFrame:
    """Add the UTC `date`, `year` and `month` ('yyyy-MM') of `date_time`."""
    with_date = emails.withColumn("date", utc_date("date_time"))
    return with_date.withColumns({"year": year("date"), "month": month_key("date")})


def filter_by_years(emails: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Keep emails sent in the given UTC years and add calendar columns. Undated emails are dropped."""
    return with_calendar_columns(emails.filter(in_years(col("date_time"), years)))


def filter_by_months(emails: DataFrame, months: Iterable[str]) -> DataFrame:
    """Keep emails sent in the given UTC months and add calendar columns."""
    sent_at = col("date_time")
    return with_calendar_columns(
        emails.filter(
            reduce(
                or_, (in_month(sent_at, month) for month in sorted(months)), lit(False)
            )
        )
    )


def count_messages_per_year(emails: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Count `messages` per `year` of `date_time`, including null, and flag those in `years` as `kept`."""
    return (
        emails.groupBy(year(utc_date("date_time")).alias("year"))
        .agg(count("*").alias("messages"))
        .withColumn(
            "kept", coalesce(col("year").between(years[0], years[-1]), lit(False))
        )
    )


def drop_incomplete(
    emails: DataFrame,
    columns: Sequence[str] = ("sender", "recipient", "body"),
    *,
    keep_empty: bool = False
) -> DataFrame:
    """Drop rows where any of `columns` is null or, unless `keep_empty` is set, an empty string."""
    return emails.filter(
        reduce(
            and_,
            (isnotnull(name) if keep_empty else col(name) != "" for name in columns),
        )
    )


def drop_blank_bodies(emails: DataFrame) -> DataFrame:
    """Drop rows whose body is null or contains only whitespace."""
    return emails.filter(has_text("body"))


def deduplicate_emails(emails: DataFrame) -> DataFrame:
    """Deduplicate emails by content, keeping the smallest `file` path and counting the `copies`."""
    return (
        emails.groupBy(*CONTENT_COLUMNS)
        .agg(F.min("file").alias("file"), count("*").alias("copies"))
        .select(*schemas.EMAILS.names, "copies")
    )


def select_month_bodies(emails: DataFrame) -> DataFrame:
    """Select raw bodies for sentiment scoring, keyed by UTC month, with null names replaced by empty strings."""
    filled = with_calendar_columns(emails).fillna("", ["sender", "recipient"])
    return filled.select(*schemas.MONTH_BODIES.names, "date")


def upsert_emails(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `existing` by `file`, setting `action` to inserted, updated or kept."""
    columns = schemas.EMAILS.names
    unchanged = existing.join(incoming.select("file"), "file", "left_anti").select(
        *columns, lit("kept")
    )
    existing_keys = existing.select("file", lit("updated").alias("action"))
    upserted = (
        incoming.select(columns)
        .join(existing_keys, "file", "left")
        .fillna({"action": "inserted"})
    )
    return upserted.union(unchanged)
