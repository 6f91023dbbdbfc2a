"""Incremental updates to an archive of parsed emails and its trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, zeroifnull

from mailtremor import schemas
from mailtremor.functions.dates import year_of
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.emails import filter_by_years, upsert_emails
from mailtremor.operators.joins import build_bloom_filter
from mailtremor.operators.trends import filter_counts_by_years, find_trends
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.scratch import materialize, materialize_and_measure
from mailtremor.sources.study_folder import StudyFolder
from mailtremor.sources.tables import repartition_small_scan
from mailtremor.sources.versioned import KeyedTable, VersionedTable

COMPACTION_INTERVAL = 8


class MailArchive:
    """A versioned table with one row per file, initialized from `emails` and stored at `path`."""

    def __init__(self, emails: DataFrame, path: str) -> None:
        initial = emails.withColumn("action", lit("kept"))
        self._table = VersionedTable(
            emails.sparkSession, path, schemas.MERGED_EMAILS, initial=initial
        )

    def read(self) -> DataFrame:
        """Return the emails, each with the `action` applied to it by the latest merge."""
        return self._table.read()

    def merge(self, incoming: DataFrame) -> None:
        """Upsert emails by file. Readers see the previous version until the merge succeeds."""
        self._table.replace(
            upsert_emails(self.read(), materialize(incoming)),
            self._table.next_version(),
        )


class TrendArchive:
    """Monthly counts and trends, maintained incrementally as emails are upserted into an archive.

    The base archive `emails` is counted once and never copied. After that, only incoming emails and
    the stored emails they replace are tokenized. An update writes counts, then trends, then emails;
    the last write commits it, so an interrupted update can simply be retried. Emails from past
    updates are compacted, if worthwhile, every `compact_every` updates.
    """

    def __init__(
        self,
        emails: DataFrame,
        stop_list: DataFrame,
        path: str,
        settings: Settings = DEFAULTS,
        *,
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        spark = emails.sparkSession
        self._archive = emails.select(schemas.EMAILS.names)
        self._stop_list = stop_list
        self._settings = settings
        self._emails = KeyedTable(
            spark,
            f"{path}/merged_emails",
            schemas.EMAILS,
            ["file"],
            snapshot_every=compact_every,
        )
        self._counts = KeyedTable(
            spark, f"{path}/monthly_counts", schemas.MONTHLY_COUNTS, ["month", "token"]
        )
        self._folder = StudyFolder(spark, path)

    def trends(self) -> DataFrame:
        """Return the largest token frequency spikes for each year."""
        return self._folder.read_trends()

    def counts(self) -> DataFrame:
        """Return the monthly counts as of the latest committed update."""
        return self._counts_before(self._emails.next_version())

    def build(self) -> None:
        """Compute the initial counts and trends from the full archive, unless already built."""
        if self._emails.next_version() == 0:
            self._counts.replace(self._count(repartition_small_scan(self._archive)), 0)
            self._publish(self._settings.years, 0)
            self._emails.add(self._archive.limit(0), 0)

    def update(self, incoming: DataFrame) -> list[int]:
        """Upsert emails by file and return the years whose trends were rewritten."""
        self.build()
        version = self._emails.next_version()
        was_interrupted = self._counts.next_version() > version
        incoming = materialize(incoming.select(schemas.EMAILS.names))
        replaced = self.stored_mail(incoming.select("file"))
        deltas, metrics = materialize_and_measure(
            self._count(incoming)
            .union(self._count(replaced).withColumn("freq", -col("freq")))
            .groupBy("month", "token")
            .agg(F.sum("freq").alias("change"))
            .filter(col("change") != 0),
            years=collect_set(year_of("month")),
        )
        joined = deltas.join(self._counts_before(version), ["month", "token"], "left")
        self._counts.add(
            joined.withColumn("freq", zeroifnull("freq") + col("change")), version
        )

        years = (
            list(self._settings.years) if was_interrupted else sorted(metrics["years"])
        )
        self._publish(years, version)
        self._emails.add(incoming, version)
        return years

    def stored_mail(self, files: DataFrame) -> DataFrame:
        """Look up the current email for each `file`. Keys are matched first, so few unrelated bodies are shuffled."""
        merged_files = files.join(
            self._emails.read().select("file"), "file", "left_semi"
        )
        archived_files = files.join(self._archive.select("file"), "file", "left_semi")
        matched_files = materialize(
            merged_files.select("file", lit(True).alias("merged"))
            .union(archived_files.select("file", lit(False)))
            .groupBy("file")
            .agg(F.max("merged").alias("merged"))
        )
        bloom_filter = build_bloom_filter(matched_files, "file")
        merged = self._emails.read(narrow=bloom_filter).join(
            matched_files, "file", "left_semi"
        )
        return merged.union(
            bloom_filter(self._archive).join(
                matched_files.filter("NOT merged"), "file", "left_semi"
            )
        )

    def _count(self, emails: DataFrame) -> DataFrame:
        return count_tokens(
            filter_by_years(emails, self._settings.years), self._stop_list
        )

    def _counts_before(self, version: int) -> DataFrame:
        # A count that drops to zero is stored as a tombstone to mask the previous row.
        return self._counts.read(before=version).filter(col("freq") > 0)

    def _publish(self, years: Sequence[int], version: int) -> None:
        if years:
            counts = filter_counts_by_years(self._counts_before(version + 1), years)
            self._folder.write_trends(
                find_trends(counts, self._settings.trends_per_year), years
            )
