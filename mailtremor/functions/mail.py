"""Column expressions for parsing raw email messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    substring_index,
    transform,
    try_to_timestamp,
    upper,
    when,
)

from mailtremor.functions.dates import MONTH_NAMES

_BLANK_LINE = "\n\n"
_SHORT_MONTHS = "|".join(name[:3] for name in MONTH_NAMES)
_DATE_PATTERN = rf"\d\d? (?i:{_SHORT_MONTHS}) \d{{4}} \d\d:\d\d:\d\d [+-]\d{{4}}"
_DATE_FORMAT = "d MMM yyyy HH:mm:ss Z"
_ADDRESS_SEPARATORS = r'[\s,;<>"]+'


def unescape_newlines(message: Column | str) -> Column:
    """Replace each literal backslash-n, which some exports use for line breaks, with a line feed."""
    return replace(message, lit("\\n"), lit("\n"))


def normalize_line_endings(message: Column | str) -> Column:
    """Convert CRLF line endings to LF."""
    return replace(message, lit("\r\n"), lit("\n"))


def extract_header_block(message: Column | str) -> Column:
    """Return the text before the first blank line, with multiline headers unfolded."""
    return regexp_replace(substring_index(message, _BLANK_LINE, 1), r"\n[ \t]+", " ")


def extract_header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header with exactly this name, or an empty string if there is none."""
    return regexp_extract(headers, rf"(?dm)^\Q{name}\E:[ \t]*(.*)", 1)


def extract_header_legacy(message: Column | str, name: str) -> Column:
    """Return the rest of the line after the first 'Name:' anywhere in a message, as legacy extraction does.

    This also matches inside 'X-To:' or the body, and a blank header captures the next line.
    """
    return regexp_extract(message, rf"\Q{name}\E:\s*(.*)", 1)


def extract_body(message: Column | str) -> Column:
    """Return the text after the first blank line, including quoted replies; empty if there is no blank line."""
    return substr(
        message, length(substring_index(message, _BLANK_LINE, 1)) + len(_BLANK_LINE) + 1
    )


def parse_mail_date(header_value: Column | str) -> Column:
    """Parse a Date header into a timestamp, ignoring weekday and zone name; null if missing or invalid."""
    return try_to_timestamp(
        regexp_extract(header_value, _DATE_PATTERN, 0), lit(_DATE_FORMAT)
    )


def extract_addresses(header_value: Column | str) -> Column:
    """Return the distinct lowercased addresses in a header value, in order of appearance."""
    addresses = F.filter(
        split(header_value, _ADDRESS_SEPARATORS), lambda token: token.contains("@")
    )
    return array_distinct(transform(addresses, lambda address: lower(address)))


def display_name(address: Column | str) -> Column:
    """Format the first address in a header value as 'Last, First' or 'Last, First, Middle'.

    A local part that does not have two or three dot-separated components is returned unchanged,
    and a value without an address yields an empty string.
    """
    local_part = regexp_extract(coalesce(address, lit("")), r"\A([^@]*)@", 1)
    parts = split(local_part, r"\.")
    first, second, third = (_format_name_part(get(parts, index)) for index in range(3))
    return (
        when(size(parts) == 2, concat_ws(", ", second, first))
        .when(size(parts) == 3, concat_ws(", ", third, first, second))
        .otherwise(local_part)
    )


def _format_name_part(part: Column) -> Column:
    # initcap would also capitalize after a space. The bracket is stripped last, so '<ann' yields 'ann'.
    capitalized = concat(upper(substring(part, 1, 1)), lower(substr(part, lit(2))))
    return btrim(capitalized, lit("<"))
