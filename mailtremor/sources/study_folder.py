"""Storage for the datasets passed between the pipeline stages of an email study."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from mailtremor import schemas
from mailtremor.settings import Settings
from mailtremor.sources import filesystem
from mailtremor.sources.csv_files import (
    read_csv,
    read_year_partitions,
    list_year_partitions,
    write_csv,
    write_partitions,
)


@dataclass(frozen=True)
class StudyFolder:
    """A directory with one CSV dataset per stage, each with a header and an explicit schema.

    ::

        emails/                          parsed emails
        month_bodies/sent=YYYY-MM/       raw bodies, partitioned by month
        clean_bodies/year=YYYY/          content words
        trends/year=YYYY/                top accelerations, sorted by rank
        scored_sentences/year=YYYY/      keyword sentences with sentiment scores
        negative_report_YYYY_minK_maxS/  the report for one pair of thresholds

    Writing a dataset partitioned by year overwrites the partitions that have rows, clears any
    other partitions listed in `years`, and leaves the rest untouched.
    """

    spark: SparkSession
    path: str

    def write_emails(self, emails_df: DataFrame) -> None:
        self._write(emails_df, "emails", schemas.EMAILS)

    def read_emails(self) -> DataFrame:
        return self._read("emails", schemas.EMAILS)

    def write_month_bodies(self, bodies_df: DataFrame) -> None:
        output_df = bodies_df.select(
            *schemas.MONTH_BODIES.names, coalesce("month", lit("undated")).alias("sent")
        )
        # Rebalance to avoid writing one small file per task per month. Large partitions are split by size.
        write_csv(
            output_df.hint("rebalance", "sent"),
            f"{self.path}/month_bodies",
            "overwrite",
            folders=["sent"],
        )

    def read_month_bodies(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the bodies for the given months (all by default), pruning the other partitions."""
        bodies_df = self._read(
            "month_bodies", StructType([*schemas.MONTH_BODIES]).add("sent", "string")
        )
        return (
            bodies_df
            if months is None
            else bodies_df.filter(col("sent").isin(list(months)))
        ).drop("sent")

    def write_clean_bodies(
        self, cleaned_df: DataFrame, years: Iterable[int] = ()
    ) -> list[int]:
        """Write the cleaned bodies and return the years that had rows."""
        return self._write_years(
            cleaned_df, "clean_bodies", schemas.CLEAN_BODIES, years
        )

    def read_clean_bodies(self, years: Iterable[int] | None = None) -> DataFrame:
        return self._read_years("clean_bodies", schemas.CLEAN_BODIES, years)

    def write_trends(self, trends_df: DataFrame, years: Iterable[int] = ()) -> None:
        sorted_df = trends_df.repartition("year").sortWithinPartitions("year", "rank")
        self._write_years(sorted_df, "trends", schemas.TRENDS, years)

    def read_trends(self, years: Iterable[int] | None = None) -> DataFrame:
        return self._read_years("trends", schemas.TRENDS, years)

    def write_scored_sentences(
        self, scored_df: DataFrame, years: Iterable[int] = ()
    ) -> None:
        self._write_years(
            scored_df, "scored_sentences", schemas.SCORED_SENTENCES, years
        )

    def read_scored_sentences(self, years: Iterable[int] | None = None) -> DataFrame:
        return self._read_years("scored_sentences", schemas.SCORED_SENTENCES, years)

    def write_report(self, report_df: DataFrame, settings: Settings) -> None:
        self._write(report_df, build_report_name(settings), schemas.REPORT)

    def read_report(self, settings: Settings) -> DataFrame:
        return self._read(build_report_name(settings), schemas.REPORT)

    def holds(self, name: str, years: Iterable[int] = ()) -> bool:
        """Return whether the named dataset exists and has a partition for each of `years`."""
        path = f"{self.path}/{name}"
        return bool(filesystem.find(self.spark, path)) and set(years) <= set(
            list_year_partitions(self.spark, path)
        )

    def _write(self, df: DataFrame, name: str, schema: StructType) -> None:
        write_csv(df.select(schema.names), f"{self.path}/{name}", "overwrite")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_csv(self.spark, f"{self.path}/{name}", schema)

    def _write_years(
        self, df: DataFrame, name: str, schema: StructType, years: Iterable[int]
    ) -> list[int]:
        return write_partitions(
            df.select("year", *schema.names), f"{self.path}/{name}", "year", years
        )

    def _read_years(
        self, name: str, schema: StructType, years: Iterable[int] | None
    ) -> DataFrame:
        return read_year_partitions(
            self.spark, f"{self.path}/{name}", schema, years
        ).select("year", *schema.names)


def build_report_name(settings: Settings) -> str:
    """Build a report name from the year and thresholds, so that reports with different values do not collide."""
    return f"negative_report_{settings.report_year}_min{settings.min_keywords}_max{settings.max_sentiment}"
