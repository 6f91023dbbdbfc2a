"""Configuration parameters and defaults for the email study."""

from dataclasses import dataclass, replace

STUDY_YEARS = range(1999, 2002)
TRENDS_PER_YEAR = 100
KEYWORD_THRESHOLD = 10_000
# Words that may trend but carry no information about an email's topic.
EXCLUDED_KEYWORDS = ("the", "one", "to", "from")
REPORT_YEAR = 2001
MIN_KEYWORDS = 2
MAX_SENTIMENT = -0.7
EVENT_PHASE = "during"
AFTERMATH_PHASE = "after"
WARNING_HORIZON_MONTHS = 3


@dataclass(frozen=True)
class Settings:
    """Date range and thresholds for a study.

    Attributes:
        first_year: First UTC year of emails to include.
        last_year: Last UTC year of emails to include.
        trends_per_year: Number of top accelerations (monthly count increases) to keep as trends per year.
        keyword_threshold: A trend is a keyword if its acceleration is strictly greater than this value.
        non_keywords: Words to exclude from the keywords.
        report_year: Year covered by the negative sentiment report and the charts.
        min_keywords: Minimum number of distinct keywords in a reported sentence.
        max_sentiment: Maximum sentiment score (inclusive) of a reported sentence.
        legacy: Reproduce legacy behavior: loose header matching, cleaning that misses stop words
            at line breaks, and scoring only the first line of each body.
    """

    first_year: int = STUDY_YEARS[0]
    last_year: int = STUDY_YEARS[-1]
    trends_per_year: int = TRENDS_PER_YEAR
    keyword_threshold: int = KEYWORD_THRESHOLD
    non_keywords: tuple[str, ...] = EXCLUDED_KEYWORDS
    report_year: int = REPORT_YEAR
    min_keywords: int = MIN_KEYWORDS
    max_sentiment: float = MAX_SENTIMENT
    legacy: bool = False

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"first_year {self.first_year} lies after last_year {self.last_year}"
            )
        if self.trends_per_year < 1:
            raise ValueError(
                f"trends_per_year must be positive, not {self.trends_per_year}"
            )
        object.__setattr__(self, "non_keywords", tuple(self.non_keywords))

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    def for_report_year(self) -> "Settings":
        """Return a copy restricted to the report year. This is safe because trends never cross year boundaries."""
        return replace(self, first_year=self.report_year, last_year=self.report_year)


DEFAULTS = Settings()
