"""Streaming jobs for keyword monitoring and alerting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from mailtremor import schemas
from mailtremor.functions.arrays import evaluate_once
from mailtremor.functions.dates import month_key, utc_date, year_of
from mailtremor.functions.text import tokenize_body
from mailtremor.operators.cleaning import count_tokens, drop_listed_tokens, word_rows
from mailtremor.operators.emails import select_month_bodies, filter_by_years
from mailtremor.operators.keywords import find_keyword_sentences
from mailtremor.operators.reports import build_negative_report
from mailtremor.operators.sentiment import score_sentences
from mailtremor.operators.trends import (
    filter_counts_by_years,
    compute_point_in_time_accelerations,
    filter_trending_keywords,
    with_acceleration,
)
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import materialize_and_measure
from mailtremor.sources.versioned import KeyedTable, VersionedTable
from mailtremor.streaming.counts import TokenJob
from mailtremor.streaming.job import StreamJob, build_update_writer

_MONTHS_OF_YEAR = range(1, 13)


class KeywordAlerts(TokenJob):
    """Raises an alert when a token's monthly acceleration exceeds the threshold.

    Late-arriving emails may withdraw an alert. The state store holds one row per year and token
    with its twelve monthly counts, so each micro-batch receives the full series for every token it
    updates and never has to read the other counts.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        emails_df = filter_by_years(stream, self.settings.years).withColumn(
            "of_year", F.month("date")
        )
        monthly_freqs = array(
            *(expr(f"count_if(of_year = {month})") for month in _MONTHS_OF_YEAR)
        )
        series_df = (
            word_rows(emails_df, ["year", "of_year"])
            .groupBy("year", "token")
            .agg(monthly_freqs.alias("freqs"))
        )
        # Counts never decrease, so every token with a current or past alert passes this filter.
        frequent_df = drop_listed_tokens(series_df, self.stop_list).filter(
            array_max("freqs") > self.settings.keyword_threshold
        )
        return {"alerts": build_update_writer(frequent_df, self._revise)}

    def result(self) -> DataFrame:
        return self._alerts(before=self._log.next_version())

    def log(self) -> DataFrame:
        """Return every alert `event` ('raised' or 'withdrawn') with the `batch` that caused it."""
        return self._log.read()

    @property
    def _counts(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.store}/frequent_counts",
            schemas.MONTHLY_COUNTS,
            ["month", "token"],
        )

    @property
    def _log(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.store}/alert_log", schemas.ALERT_LOG)

    def _alerts(self, before: int) -> DataFrame:
        accelerations_df = with_acceleration(self._counts.read(before))
        alerts_df = filter_trending_keywords(
            accelerations_df,
            self.settings.keyword_threshold,
            self.settings.non_keywords,
        )
        return alerts_df.select(schemas.ACCELERATIONS.names)

    def _revise(self, series_df: DataFrame, batch_id: int) -> None:
        counts_df = series_df.select(
            "year", "token", posexplode("freqs").alias("place", "freq")
        ).filter("freq > 0")
        self._counts.add(
            counts_df.withColumn(
                "month", expr("format_string('%04d-%02d', year, place + 1)")
            ),
            batch_id,
        )
        previous_df = self._alerts(before=batch_id).withColumn(
            "event", lit("withdrawn")
        )
        current_df = self._alerts(before=batch_id + 1).withColumn(
            "event", lit("raised")
        )
        # An alert that is active both before and after the batch is unchanged and emits no event.
        combined_df = previous_df.union(current_df).withColumn(
            "sides", count("*").over(Window.partitionBy("month", "token"))
        )
        self._log.add(
            combined_df.filter("sides = 1").withColumn(
                "batch", lit(batch_id).cast("long")
            ),
            batch_id,
        )


class MonthlyAlertLog(TokenJob):
    """Logs the alerts raised or withdrawn per ingestion month, even if a micro-batch spans several.

    The stream must be ordered by `stored_at` and deliver complete UTC months of it; the log's `batch`
    column holds that month. The query is stateless: it persists token counts per ingestion month and
    replays them for the few frequent tokens in the years affected by new emails.
    """

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        emails_df = filter_by_years(stream, self.settings.years).withColumn(
            "known", month_key(utc_date("stored_at"))
        )
        return {"log": build_update_writer(emails_df, self._revise)}

    def result(self) -> DataFrame:
        return self._log.read()

    @property
    def _arrivals(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.store}/arrivals", schemas.COUNTS_BY_ARRIVAL
        )

    @property
    def _log(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.store}/alert_log", schemas.MONTHLY_ALERT_LOG
        )

    def _revise(self, emails_df: DataFrame, version: int) -> None:
        counts_df, metrics = materialize_and_measure(
            count_tokens(emails_df, self.stop_list, ["known", "month"]),
            years=collect_set(year_of("month")),
            first=F.min("known"),
        )
        is_new = col("known") >= lit(metrics["first"])
        history_df = filter_counts_by_years(
            self._arrivals.read(before=version), metrics["years"]
        )
        if not history_df.filter(is_new).isEmpty():
            raise ValueError(
                f"More mail stored in {metrics['first']} has come after that month was logged"
            )
        accelerations_df = compute_point_in_time_accelerations(
            history_df.union(counts_df), self.settings.keyword_threshold
        )
        is_active = coalesce(
            col("acceleration") > self.settings.keyword_threshold, lit(False)
        )
        was_active = lag(is_active, 1, False).over(
            Window.partitionBy("month", "token").orderBy("known")
        )
        events_df = (
            accelerations_df.filter(~col("token").isin(*self.settings.non_keywords))
            .withColumn(
                "action",
                when(is_active & ~was_active, "raised").when(
                    was_active & ~is_active, "withdrawn"
                ),
            )
            .filter(is_new & isnotnull("action"))
        )
        self._arrivals.add(counts_df, version)
        self._log.add(events_df.withColumnRenamed("known", "batch"), version)


class KeywordWindows(StreamJob):
    """Counts the keywords of a short watchlist in sliding windows that start at each UTC midnight.

    No watermark is set, because emails are counted however late they arrive. State is still bounded
    by the number of days in the study period times the size of the watchlist.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        watchlist: list[str],
        settings: Settings = DEFAULTS,
        days: int = 7,
    ) -> None:
        super().__init__(spark, store)
        self._watched = watchlist
        self._settings = settings
        self._days = days
        self._windows = KeyedTable(
            spark,
            f"{store}/windows",
            schemas.KEYWORD_WINDOWS,
            ["window_start", "keyword"],
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        keyword_counts = evaluate_once(
            F.filter(tokenize_body("body"), lambda token: token.isin(self._watched)),
            lambda matches: transform(
                array_distinct(matches),
                lambda token: struct(
                    token.alias("keyword"),
                    (size(matches) - size(array_remove(matches, token))).alias("uses"),
                ),
            ),
        )
        window_counts_df = (
            filter_by_years(stream, self._settings.years)
            .select("date_time", inline(keyword_counts))
            .groupBy(window("date_time", f"{self._days} days", "1 day"), "keyword")
            .agg(F.sum("uses").alias("freq"), count("*").alias("messages"))
            .withColumn("window_start", utc_date("window.start"))
        )
        return {"windows": build_update_writer(window_counts_df, self._windows.add)}

    def result(self) -> DataFrame:
        return self._windows.read()


class NegativeReport(StreamJob):
    """Scores incoming emails against fixed `keywords` and appends new findings to the report.

    Sentences are deduplicated in the state store, so the report is never read back.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        keywords: DataFrame,
        lexicon: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, store)
        self._keywords = keywords
        self._lexicon = lexicon
        self._settings = settings
        self._report = VersionedTable(spark, f"{store}/report", schemas.REPORT)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        bodies_df = select_month_bodies(
            filter_by_years(stream, self._settings.for_report_year().years)
        )
        sentences_df = find_keyword_sentences(bodies_df, self._keywords)
        eligible_df = sentences_df.filter(
            col("token_count") >= self._settings.min_keywords
        )
        return {
            "report": build_update_writer(
                eligible_df.dropDuplicates(
                    ["month", "sentence", "sender", "recipient"]
                ),
                self._add,
            )
        }

    def result(self) -> DataFrame:
        return self._report.read()

    def _add(self, sentences_df: DataFrame, batch_id: int) -> None:
        self._report.add(
            build_negative_report(
                score_sentences(sentences_df, self._lexicon), self._settings
            ),
            batch_id,
        )
