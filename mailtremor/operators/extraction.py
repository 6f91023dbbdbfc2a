"""Parse a raw email dump (`file`, `message`) into structured emails."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    sha2,
    when,
)

from mailtremor import schemas
from mailtremor.functions import mail
from mailtremor.functions.dates import in_years
from mailtremor.settings import STUDY_YEARS

_RECIPIENT_HEADERS = ("To", "Cc", "Bcc")


def deduplicate_by_file(dump: DataFrame) -> DataFrame:
    """Drop null messages and keep the minimum message per file, so the result is independent of row order."""
    return (
        dump.dropna(subset="message")
        .groupBy("file")
        .agg(F.min("message").alias("message"))
    )


def split_messages(
    messages: DataFrame, headers: Sequence[str], *, legacy: bool = False
) -> DataFrame:
    """Add each message's `body` and one column per given header, named after it in lowercase.

    With `legacy`, CRLF line endings are preserved and headers are matched anywhere in the message.
    """
    text = mail.unescape_newlines("message")
    if legacy:
        prepared = messages.withColumn("text", text)
        header_columns = {
            name.lower(): mail.extract_header_legacy("text", name) for name in headers
        }
    else:
        prepared = messages.withColumn("text", mail.normalize_line_endings(text))
        prepared = prepared.withColumn("headers", mail.extract_header_block("text"))
        header_columns = {
            name.lower(): mail.extract_header("headers", name) for name in headers
        }
    return prepared.withColumns(
        header_columns | {"body": mail.extract_body("text")}
    ).drop("text", "headers")


def parse_messages(messages: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Add `sender`, `recipient`, `date_time`, `subject`, `body` and the two raw addresses to each row.

    Missing fields are empty strings; only an unparseable date is null.
    """
    return split_messages(
        messages, ("From", "To", "Date", "Subject"), legacy=legacy
    ).select(
        *messages.columns,
        mail.display_name("from").alias("sender"),
        mail.display_name("to").alias("recipient"),
        mail.parse_mail_date("date").alias("date_time"),
        "subject",
        "body",
        col("from").alias("sender_address"),
        col("to").alias("recipient_address"),
    )


def parse_emails(dump: DataFrame, *, legacy: bool = False) -> DataFrame:
    """Parse a dump into one `schemas.EMAILS` row per file."""
    return parse_messages(deduplicate_by_file(dump), legacy=legacy).select(
        schemas.EMAILS.names
    )


def build_address_book(dump: DataFrame) -> DataFrame:
    """Return each distinct From or To value (`address`) in a dump with its `display_name`."""
    return (
        split_messages(deduplicate_by_file(dump), ("From", "To"))
        .select(explode(array("from", "to")).alias("address"))
        .distinct()
        .withColumn("display_name", mail.display_name("address"))
    )


def build_address_edges(dump: DataFrame) -> DataFrame:
    """Count messages per sender address, recipient address and field (to, cc or bcc)."""
    fields = [name.lower() for name in _RECIPIENT_HEADERS]
    return (
        split_messages(deduplicate_by_file(dump), ("From", *_RECIPIENT_HEADERS))
        .select(
            explode(F.slice(mail.extract_addresses("from"), 1, 1)).alias(
                "sender_address"
            ),
            *fields,
        )
        .unpivot("sender_address", fields, "field", "value")
        .withColumn("recipient_address", explode(mail.extract_addresses("value")))
        .groupBy("sender_address", "recipient_address", "field")
        .agg(count("*").alias("messages"))
    )


def find_dump_problems(dump: DataFrame, years: range = STUDY_YEARS) -> DataFrame:
    """Run data quality checks and return one row per `file` and `problem`, with the file's `raw_rows` count."""
    files = dump.groupBy("file").agg(
        count("*").alias("raw_rows"),
        F.min("message").alias("message"),
        # Compare hashes to detect conflicting messages without shuffling a second copy of the text.
        (F.min(sha2("message", 256)) != F.max(sha2("message", 256))).alias("differ"),
    )
    checks = {
        "repeated": col("raw_rows") > 1,
        "conflicting": col("differ"),
        "no_message": isnull("message"),
        "no_sender": isnotnull("message") & (col("sender") == ""),
        "no_recipient": isnotnull("message") & (col("recipient") == ""),
        "no_body": col("body") == "",
        "bad_date": isnotnull("message") & isnull("date_time"),
        "outside_years": ~in_years(col("date_time"), years),
    }
    problems = array_compact(
        array(*(when(failed, name) for name, failed in checks.items()))
    )
    return parse_messages(files).select(
        "file", explode(problems).alias("problem"), "raw_rows"
    )
