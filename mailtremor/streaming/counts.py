"""Streaming jobs that count tokens."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    current_timestamp,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mailtremor import schemas
from mailtremor.functions.dates import in_years, utc_date, utc_midnight, year_of
from mailtremor.operators.cleaning import (
    count_tokens,
    drop_listed_tokens,
    explode_tokens,
    word_rows,
)
from mailtremor.operators.emails import filter_by_years, with_calendar_columns
from mailtremor.operators.trends import filter_counts_by_years, find_trends
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources import filesystem
from mailtremor.sources.study_folder import StudyFolder
from mailtremor.sources.tables import create_empty_df
from mailtremor.sources.versioned import KeyedTable, VersionedTable
from mailtremor.streaming.job import StreamJob, build_update_writer

GRACE_MONTHS = 1

_WATERMARK_POLICY_CONFIG_KEY = "spark.sql.streaming.multipleWatermarkPolicy"


class TokenJob(StreamJob):
    """Base class for jobs that process tokens from a stream of archived emails."""

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        stop_list: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, store)
        self.stop_list = stop_list
        self.settings = settings


class MonthlyCounts(TokenJob):
    """Maintains monthly token counts. Late-arriving emails always count toward the month they were sent."""

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        counts_df = count_tokens(
            filter_by_years(stream, self.settings.years), self.stop_list
        )
        return {"counts": build_update_writer(counts_df, self._store)}

    def result(self) -> DataFrame:
        return self._counts.read()

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.store}/monthly_counts",
            schemas.MONTHLY_COUNTS,
            ["month", "token"],
        )

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        self._counts.add(updates_df, batch_id)


class KeywordTrends(MonthlyCounts):
    """Maintains monthly counts and publishes trends for the affected years after each micro-batch."""

    def result(self) -> DataFrame:
        return StudyFolder(self.spark, self.store).read_trends()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        super()._store(
            updates_df.observe(
                observation, collect_set(year_of("month")).alias("years")
            ),
            batch_id,
        )
        if years := observation.get["years"]:
            trends_df = find_trends(
                filter_counts_by_years(self._counts.read(), years),
                self.settings.trends_per_year,
            )
            StudyFolder(self.spark, self.store).write_trends(trends_df, years)


class ClosedMonthCounts(TokenJob):
    """Emits each month's final counts after a one-month grace period; later emails go to a separate sink.

    The stream must be ordered by `stored_at`, which alone advances the watermark, so an incorrect
    `date_time` cannot close a month. A month's counts stay in the state store until the watermark
    passes its cutoff, and are then appended to the result and evicted from state.
    """

    def start(
        self, stream: DataFrame, *, partitions: int | None = None, **trigger: bool | str
    ) -> list[StreamingQuery]:
        original_policy = self.spark.conf.get(_WATERMARK_POLICY_CONFIG_KEY)
        if original_policy == "min":
            return super().start(stream, partitions=partitions, **trigger)
        self.spark.conf.set(_WATERMARK_POLICY_CONFIG_KEY, "min")
        try:
            return super().start(stream, partitions=partitions, **trigger)
        finally:
            self.spark.conf.set(_WATERMARK_POLICY_CONFIG_KEY, original_policy)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        ingestion_month = _month_boundary("stored_at", 0)
        cutoff = _month_boundary("date_time", 1 + GRACE_MONTHS)
        is_late = col("stored_at") >= cutoff
        is_counted = in_years(col("date_time"), self.settings.years) & ~is_late
        # Uncounted emails must still advance the watermark, so null their body instead of filtering them out.
        emails_df = (
            with_calendar_columns(stream)
            .withColumns(
                {
                    "due": when(is_counted, cutoff).otherwise(ingestion_month),
                    "body": when(is_counted, col("body")),
                }
            )
            .withWatermark("due", "0 seconds")
        )
        # The global watermark is the minimum of the two, which is always the ingestion-time one. State can thus
        # be looked up by key alone; a session window lookup would scan over the deleted counts of closed months.
        heartbeats_df = stream.select(ingestion_month.alias("due")).withWatermark(
            "due", "0 seconds"
        )
        counts_df = (
            explode_tokens(emails_df, self.stop_list, ["due", "month"])
            .unionByName(heartbeats_df, allowMissingColumns=True)
            .groupBy("due", "month", "token")
            .agg(count("token").alias("freq"))
            .filter("freq > 0")
            .select(schemas.MONTHLY_COUNTS.names)
        )
        writers = {
            "closed_months": counts_df.writeStream.partitionBy("month"),
            "late_mail": stream.filter(is_late).writeStream,
        }
        return {
            name: writer.format("parquet").option("path", self._path(name))
            for name, writer in writers.items()
        }

    def result(self) -> DataFrame:
        return self._read("closed_months", schemas.MONTHLY_COUNTS)

    def late_mail(self) -> DataFrame:
        """Return the emails that arrived after their month's cutoff."""
        return self._read("late_mail", schemas.ARCHIVED_EMAILS)

    def _path(self, name: str) -> str:
        return f"{self.store}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not filesystem.find(self.spark, self._path(name)):
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self._path(name))
            .select(schema.names)
        )


class NewTokens(TokenJob):
    """Appends each token once, along with the first email that contained it.

    The stream must be ordered by `stored_at`, then `file`. The state store tracks the tokens already
    emitted, so the cost of a micro-batch does not grow with their number.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        message_cols = ["stored_at", "file", "sender"]
        occurrences_df = word_rows(
            filter_by_years(stream, self.settings.years), message_cols, distinct=True
        )
        # In a streaming query this is the micro-batch timestamp, which stays the same on retry.
        batch_timestamp = current_timestamp()
        first_seen_df = (
            occurrences_df.withColumn("batch", batch_timestamp)
            .groupBy("token")
            .agg(F.min(struct("batch", *message_cols)).alias("first"))
        )
        new_tokens_df = drop_listed_tokens(
            first_seen_df.filter(col("first.batch") == batch_timestamp), self.stop_list
        ).select("token", "first.*")
        return {"tokens": build_update_writer(new_tokens_df, self._sightings.add)}

    def result(self) -> DataFrame:
        return self._sightings.read()

    @property
    def _sightings(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.store}/first_sightings", schemas.FIRST_OCCURRENCES
        )


def _month_boundary(timestamp_col: str, month_offset: int) -> Column:
    return utc_midnight(
        add_months(trunc(utc_date(timestamp_col), "month"), month_offset)
    )
