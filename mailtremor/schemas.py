"""Explicit schemas for the input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Emails
RAW_EMAILS = _schema(file=STRING, message=STRING)
EMAILS = _schema(
    file=STRING,
    sender=STRING,
    recipient=STRING,
    date_time=TIMESTAMP,
    subject=STRING,
    body=STRING,
)
ARCHIVED_EMAILS = _schema(EMAILS, stored_at=TIMESTAMP)
MERGED_EMAILS = _schema(EMAILS, action=STRING)
EMAILS_WITH_SOURCE = _schema(EMAILS, message=STRING)

# Pipeline stage outputs. For outputs partitioned by year, the year is in the partition directory name.
MONTH_BODIES = _schema(
    month=STRING, sender=STRING, recipient=STRING, body=STRING, file=STRING
)
CLEAN_EMAILS = _schema(
    file=STRING,
    date=DATE,
    year=INT,
    sender=STRING,
    recipient=STRING,
    cleaned_body=STRING,
)
CLEAN_BODIES = _schema(date=DATE, cleaned_body=STRING)
MONTHLY_COUNTS = _schema(month=STRING, token=STRING, freq=LONG)
ACCELERATIONS = _schema(MONTHLY_COUNTS, prev_freq=LONG, acceleration=LONG)
TRENDS = _schema(_schema(rank=INT), ACCELERATIONS)
REPORT = _schema(
    month=STRING,
    tokens=STRING,
    token_count=INT,
    sentence=STRING,
    sender=STRING,
    recipient=STRING,
    sentiment=DOUBLE,
)
SCORED_SENTENCES = _schema(_schema(file=STRING, sentence_no=INT), REPORT)

# Tables maintained by streaming queries
ALERT_LOG = _schema(_schema(batch=LONG, event=STRING), ACCELERATIONS)
COUNTS_BY_ARRIVAL = _schema(_schema(known=STRING), MONTHLY_COUNTS)
MONTHLY_ALERT_LOG = _schema(
    batch=STRING,
    month=STRING,
    token=STRING,
    action=STRING,
    freq=LONG,
    prev_freq=LONG,
    acceleration=LONG,
)
KEYWORD_WINDOWS = _schema(window_start=DATE, keyword=STRING, freq=LONG, messages=LONG)
FIRST_OCCURRENCES = _schema(
    token=STRING, file=STRING, sender=STRING, stored_at=TIMESTAMP
)
EDGES = _schema(
    sender=STRING,
    recipient=STRING,
    messages=LONG,
    first_sent=TIMESTAMP,
    last_sent=TIMESTAMP,
    mutual=BOOLEAN,
)

INPUT_TABLES = {
    "emails": ARCHIVED_EMAILS,
    "raw_emails": RAW_EMAILS,
    "book_pages": _schema(doc_id=LONG, page_no=INT, text=STRING),
    "prose_lines": _schema(line=STRING),
    "rated_sentences": _schema(sentence_id=LONG, sentence=STRING, rating=DOUBLE),
    "stop_words": _schema(word=STRING),
    "first_names": _schema(word=STRING, name_list=STRING),
    "dictionary_words": _schema(word=STRING),
    "sentiment_lexicon": _schema(word=STRING, valence=DecimalType(4, 2)),
    "sentiment_modifiers": _schema(word=STRING, kind=STRING),
    "page_ranges": _schema(
        range_id=LONG, base_page=INT, page_offset=INT, page_count=INT
    ),
    "event_phases": _schema(phase=STRING, start_date=DATE, end_date=DATE),
}
