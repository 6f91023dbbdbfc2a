"""The five stages of the mail study. Stages exchange data only through a `StudyFolder`."""

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct

from mailtremor import schemas
from mailtremor.functions.dates import in_years, utc_date
from mailtremor.functions.text import first_nonblank_line
from mailtremor.operators.cleaning import clean_bodies, count_cleaned_tokens
from mailtremor.operators.emails import select_month_bodies, filter_by_years
from mailtremor.operators.extraction import parse_emails
from mailtremor.operators.keywords import score_keyword_sentences
from mailtremor.operators.reports import build_negative_report
from mailtremor.operators.trends import find_trends, filter_trending_keywords
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import materialize
from mailtremor.sources.study_folder import StudyFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningResult:
    """The UTC years present before and after the year filter, plus the cleaned rows if they were retained.

    In `years_before`, None represents undated emails.
    """

    years_before: list[int | None]
    years_after: list[int]
    rows: DataFrame | None


def extract(
    folder: StudyFolder, dump: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Parse a raw dump, then write the emails and their bodies keyed by month."""
    folder.write_emails(parse_emails(dump, legacy=settings.legacy))
    folder.write_month_bodies(select_month_bodies(folder.read_emails()))


def clean(
    folder: StudyFolder,
    emails: DataFrame,
    stop_list: DataFrame,
    settings: Settings = DEFAULTS,
    earlier: CleaningResult | None = None,
    *,
    keep: bool = False,
) -> CleaningResult:
    """Write the cleaned bodies for the study's years, and report which years are present.

    Only dates and words are written; `keep` also materializes the newly cleaned rows with file and names.
    Years already written by an `earlier` run with the same emails and rules are left unchanged.
    """
    observation = Observation()
    missing_years = [
        year
        for year in settings.years
        if not earlier or year not in earlier.years_after
    ]
    if earlier:
        # The years present are already known, so the scan can be limited to the missing ones.
        predicates = (
            in_years(col("date_time"), range(year, year + 1))
            for year in missing_years
            if year in earlier.years_before
        )
        emails = emails.filter(reduce(or_, predicates, lit(False)))
    else:
        emails = emails.observe(
            observation,
            collect_set(struct(F.year(utc_date("date_time")))).alias("years"),
        )
    cleaned = clean_bodies(
        filter_by_years(emails, settings.years), stop_list, legacy=settings.legacy
    )
    materialized = (
        materialize(cleaned.select(schemas.CLEAN_EMAILS.names)) if keep else None
    )
    folder.write_clean_bodies(materialized if keep else cleaned, missing_years)
    observed_years = (
        earlier.years_before
        if earlier
        else (year for (year,) in observation.get["years"])
    )
    years_before = sorted(observed_years, key=lambda year: (year is not None, year))
    years_after = [year for year in years_before if year in settings.years]
    log.info("Years in the mail: %s. Years kept: %s.", years_before, years_after)
    return CleaningResult(years_before, years_after, materialized)


def refresh_year(
    folder: StudyFolder, emails: DataFrame, stop_list: DataFrame, year: int
) -> None:
    """Overwrite one year's cleaned bodies from `emails`. Does nothing if there are no emails for that year."""
    folder.write_clean_bodies(
        clean_bodies(filter_by_years(emails, range(year, year + 1)), stop_list)
    )


def trends(folder: StudyFolder, settings: Settings = DEFAULTS) -> None:
    """Rank token frequency spikes in the stored cleaned bodies and write the largest for each year."""
    counts = count_cleaned_tokens(folder.read_clean_bodies(settings.years))
    folder.write_trends(find_trends(counts, settings.trends_per_year), settings.years)


def score(
    folder: StudyFolder, lexicon: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Score the sentences in the stored bodies that mention a trending keyword, and write the results."""
    stored_trends = folder.read_trends(settings.years)
    keywords = filter_trending_keywords(
        stored_trends, settings.keyword_threshold, settings.non_keywords
    )
    # Safe to collect: there are at most `trends_per_year` keywords per year.
    bodies = folder.read_month_bodies(
        {row.month for row in keywords.select("month").collect()}
    )
    if settings.legacy:
        bodies = bodies.withColumn("body", first_nonblank_line("body"))
    folder.write_scored_sentences(
        score_keyword_sentences(bodies, keywords, lexicon), settings.years
    )


def report(folder: StudyFolder, settings: Settings = DEFAULTS) -> None:
    """Write the negative sentiment report, reading only the report year's scored sentences."""
    scored = folder.read_scored_sentences([settings.report_year])
    folder.write_report(build_negative_report(scored, settings), settings)
