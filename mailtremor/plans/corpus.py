"""Intermediate results shared by the named queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mailtremor.network.graph import Graph
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.emails import (
    select_month_bodies,
    filter_by_months,
    filter_by_years,
)
from mailtremor.operators.extraction import parse_emails
from mailtremor.operators.keywords import score_keyword_sentences
from mailtremor.operators.reports import build_negative_report
from mailtremor.operators.trends import find_keywords, find_trends
from mailtremor.operators.word_lists import build_lexicon, build_stop_list
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import new_scratch_path
from mailtremor.sources.study_folder import StudyFolder
from mailtremor.sources.tables import Tables, repartition_small_scan


class Corpus:
    """Pipeline stages from the input tables to the negative report, each built lazily on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.tables = Tables(spark, data_dir)
        self.settings = settings

    @classmethod
    def of_report_year(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> "Corpus":
        """Create a corpus restricted to the report year, for results that depend on no other year."""
        return cls(spark, data_dir, settings.for_report_year())

    @cached_property
    def folder(self) -> StudyFolder:
        """A scratch directory for intermediate files passed between stages."""
        return StudyFolder(
            self.tables.spark, new_scratch_path(self.tables.spark, "study")
        )

    @cached_property
    def stop_list(self) -> DataFrame:
        return build_stop_list(
            self.tables.read("stop_words"), self.tables.read("first_names")
        )

    @cached_property
    def lexicon(self) -> DataFrame:
        return build_lexicon(
            self.tables.read("sentiment_lexicon"),
            self.tables.read("sentiment_modifiers"),
        )

    @cached_property
    def phases(self) -> DataFrame:
        return self.tables.read("event_phases")

    @cached_property
    def dump_emails(self) -> DataFrame:
        """Messages parsed from the raw dump, which is separate from the archive."""
        return parse_emails(self.tables.read("raw_emails"))

    @cached_property
    def emails(self) -> DataFrame:
        """The full archive, repartitioned for text processing if the scan is small."""
        return repartition_small_scan(self.tables.read("emails"))

    @cached_property
    def mail(self) -> DataFrame:
        """The archive filtered to the configured years, with calendar columns."""
        return filter_by_years(self.emails, self.settings.years)

    @cached_property
    def counts(self) -> DataFrame:
        return count_tokens(self.mail, self.stop_list)

    @cached_property
    def trends(self) -> DataFrame:
        return find_trends(self.counts, self.settings.trends_per_year)

    @cached_property
    def keywords(self) -> DataFrame:
        """Trending keywords, collected to the driver once since there are at most `trends_per_year` per year."""
        keywords_df = find_keywords(self.counts, self.settings)
        return self.tables.spark.createDataFrame(
            keywords_df.toArrow(), keywords_df.schema
        )

    @cached_property
    def watch_list(self) -> list[str]:
        """The sorted, distinct keywords across all months."""
        return sorted(self._keyword_values("token"))

    @cached_property
    def keyword_mail(self) -> DataFrame:
        """The subset of `mail` from months with keywords; the filter is pushed down to the scan."""
        return filter_by_months(self.emails, self._keyword_values("month"))

    @cached_property
    def compared_mail(self) -> DataFrame:
        """Like `keyword_mail`, but also including each keyword's baseline month (`prev_month`)."""
        return filter_by_months(
            self.emails, self._keyword_values("month", "prev_month")
        )

    @cached_property
    def keyword_sentences(self) -> DataFrame:
        return score_keyword_sentences(
            select_month_bodies(self.keyword_mail), self.keywords, self.lexicon
        )

    @cached_property
    def report(self) -> DataFrame:
        return build_negative_report(self.keyword_sentences, self.settings)

    @cached_property
    def graph(self) -> Graph:
        return Graph.of_mail(self.tables.read("emails"))

    def _keyword_values(self, *columns: str) -> set[str]:
        return {
            value for row in self.keywords.select(*columns).collect() for value in row
        }
