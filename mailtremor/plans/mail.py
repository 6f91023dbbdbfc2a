"""Queries that parse, validate, clean and store emails."""

from pyspark.sql import DataFrame, SparkSession

from mailtremor import schemas
from mailtremor.jobs import stages
from mailtremor.jobs.archive import MailArchive
from mailtremor.jobs.quarantine import quarantine_dump
from mailtremor.operators import cleaning, emails, extraction
from mailtremor.plans.corpus import Corpus
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import new_scratch_path
from mailtremor.sources.tables import Tables


def extract_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw From, To, Date and Subject headers of each dump message, for auditing the parser."""
    messages = extraction.deduplicate_by_file(
        Tables(spark, data_dir).read("raw_emails")
    )
    return extraction.split_messages(
        messages, ("From", "To", "Date", "Subject")
    ).selectExpr(
        "file",
        "`from` AS from_header",
        "`to` AS to_header",
        "date AS date_header",
        "subject",
    )


def extract_emails_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw dump with unanchored header matching to reproduce legacy results."""
    return extraction.parse_emails(
        Tables(spark, data_dir).read("raw_emails"), legacy=True
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each From and To value in the raw dump to its 'Last, First' display name."""
    return extraction.build_address_book(Tables(spark, data_dir).read("raw_emails"))


def validate_dump(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine missing, duplicate, incomplete and misdated messages and return them with failure reasons."""
    raw_emails = Tables(spark, data_dir).read_as_found("raw_emails")
    return quarantine_dump(
        raw_emails, new_scratch_path(spark, "checked"), settings.years
    )


def years_covered(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count messages by the year of their Date header and flag the years in the study period."""
    return emails.count_messages_per_year(
        Tables(spark, data_dir).read("emails"), settings.years
    )


def distinct_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete emails and deduplicate copies across mailbox folders."""
    return emails.deduplicate_emails(
        emails.drop_incomplete(Tables(spark, data_dir).read("emails"))
    )


def month_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank raw bodies by month, as the scoring stage reads them after a CSV round trip."""
    corpus = Corpus(spark, data_dir)
    corpus.folder.write_month_bodies(
        emails.select_month_bodies(corpus.tables.read("emails"))
    )
    return emails.drop_blank_bodies(corpus.folder.read_month_bodies()).drop("file")


def clean_emails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reduce each message in the study period to its content words and write the result partitioned by year."""
    corpus = Corpus(spark, data_dir, settings)
    return stages.clean(
        corpus.folder, corpus.emails, corpus.stop_list, settings, keep=True
    ).rows


def clean_emails_legacy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean bodies without removing stop words adjacent to line breaks, to reproduce legacy results."""
    corpus = Corpus(spark, data_dir, settings)
    return cleaning.clean_bodies(corpus.mail, corpus.stop_list, legacy=True).select(
        schemas.CLEAN_EMAILS.names
    )


def stop_list_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the tokens removed by each entry in the combined stop list."""
    corpus = Corpus(spark, data_dir, settings)
    return cleaning.count_stop_word_hits(corpus.mail, corpus.stop_list)


def refresh_year_folder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the archive's cleaned bodies after rebuilding the last year's partition from the raw dump."""
    corpus = Corpus(spark, data_dir, settings)
    corpus.folder.write_clean_bodies(
        cleaning.clean_bodies(corpus.mail, corpus.stop_list)
    )
    stages.refresh_year(
        corpus.folder, corpus.dump_emails, corpus.stop_list, settings.last_year
    )
    return corpus.folder.read_clean_bodies()


def upsert_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the parsed dump into the archive by `file`, marking each row as inserted, updated or kept."""
    corpus = Corpus(spark, data_dir)
    archive = MailArchive(
        corpus.tables.read("emails"), new_scratch_path(spark, "archive")
    )
    archive.merge(corpus.dump_emails)
    return archive.read()
