"""Tests for streaming jobs, including batch parity across restarts. All emails here are synthetic."""

import os
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from mailtremor import schemas
from mailtremor.plans import mail_sql, network_sql, sentiment_sql, trends_sql
from mailtremor.plans.corpus import Corpus
from mailtremor.session import temporary_options
from mailtremor.settings import Settings
from mailtremor.streaming.alerts import (
    KeywordAlerts,
    KeywordWindows,
    MonthlyAlertLog,
    NegativeReport,
)
from mailtremor.streaming.counts import (
    ClosedMonthCounts,
    KeywordTrends,
    MonthlyCounts,
    NewTokens,
)
from mailtremor.streaming.inbox import stream_dumps, stream_emails
from mailtremor.streaming.mail import CorrespondenceEdges, ParsedMail
from tests import odd_tables
from tests.builders import make_arrow_table, parse_utc, make_email, words
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql


class StreamingJobHarness:
    """Writes one input file per micro-batch and runs a new job instance for each delivery."""

    def __init__(self, spark, folder: Path, job_class, *job_args):
        self.inbox = folder / "inbox"
        self.store = folder / "store"
        self.inbox.mkdir()
        self.job = lambda: job_class(spark, str(self.store), *job_args)
        self.raw = job_class is ParsedMail
        self.stream = (stream_dumps if self.raw else stream_emails)(
            spark, str(self.inbox), 1
        )

    def drop(self, rows: list[tuple]) -> None:
        file_index = len(list(self.inbox.iterdir()))
        path = self.inbox / f"delivery-{file_index}"
        if self.raw:
            pyarrow.csv.write_csv(make_arrow_table(schemas.RAW_EMAILS, rows), path)
        else:
            pq.write_table(make_arrow_table(schemas.ARCHIVED_EMAILS, rows), path)
        os.utime(path, (file_index + 1, file_index + 1))

    def deliver(self, *batches: list[tuple]) -> list[tuple]:
        for rows in batches:
            self.drop(rows)
        self.job().catch_up(self.stream)
        return to_sorted_rows(self.job().result())

    def crash_before_commit(self) -> None:
        """Simulate a crash after the last write by deleting its checkpoint commit, so the batch is replayed."""
        for commits_dir in self.store.glob("checkpoints/*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "lookups", "statement"),
    [
        (ParsedMail, [], mail_sql.PARSED_EMAILS),
        (CorrespondenceEdges, [], network_sql.EDGES),
        (MonthlyCounts, ["stop_list"], trends_sql.MONTHLY_COUNTS),
        (KeywordTrends, ["stop_list"], trends_sql.TRENDS),
        (NegativeReport, ["keywords", "lexicon"], sentiment_sql.NEGATIVE_REPORT),
    ],
    ids=["parsed mail", "edges", "counts", "trends", "report"],
)
def test_stream_matches_batch_result_after_crash_recovery(
    spark, awkward_tables, tmp_path, job, lookups, statement
):
    corpus = Corpus(spark, awkward_tables)
    harness = StreamingJobHarness(
        spark, tmp_path, job, *(getattr(corpus, name) for name in lookups)
    )
    rows = odd_tables.ROWS_BY_TABLE["raw_emails" if harness.raw else "emails"]
    assert harness.job().result().isEmpty()
    harness.deliver(rows[0::3], rows[1::3])
    harness.crash_before_commit()
    harness.deliver(rows[2::3], [])
    assert_tables_equal(harness.job().result(), run_sql(statement, awkward_tables))
    assert harness.raw or any(harness.store.rglob("*.changelog"))


def test_stream_reads_dumps_with_lf_or_crlf_line_endings(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ParsedMail)
    (harness.inbox / "windows.csv").write_bytes(
        b'file,message\r\na,"Subject: one\r\n\r\nbody"\r\nb,Subject: two\r\n'
    )
    assert [row[4:] for row in harness.deliver([("c", "Subject: three")])] == [
        ("one", "body"),
        ("two", ""),
        ("three", ""),
    ]


def test_monthly_alert_log_separates_arrival_months_within_one_batch(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        MonthlyAlertLog,
        words(spark, "the"),
        Settings(keyword_threshold=3),
    )
    harness.deliver(
        [
            make_email("1", "2001-01-01", "audit one"),
            make_email("2", "2001-03-01", "audit one " * 5),
        ]
    )
    harness.crash_before_commit()
    late_emails = [
        make_email("3", "2001-02-01", "audit audit", stored="2001-04-01"),
        make_email("4", "2001-03-09", "audit audit", stored="2002-01-01"),
        make_email("5", "2001-03-09", "audit", stored="2002-02-01"),
    ]
    assert harness.deliver(late_emails, []) == [
        ("2001-03", "2001-03", "audit", "raised", 5, 1, 4),
        ("2001-04", "2001-03", "audit", "withdrawn", 5, 2, 3),
        ("2002-01", "2001-03", "audit", "raised", 7, 2, 5),
    ]
    with pytest.raises(Exception, match="after that month was logged"):
        harness.deliver([make_email("6", "2001-03-09", "audit", stored="2002-02-02")])


def test_months_close_by_arrival_time_and_are_immutable(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, ClosedMonthCounts, words(spark, "the")
    )
    open_month_emails = [
        make_email("early", "2001-03-20", "audit", stored="2000-11-05"),
        make_email("prompt", "2001-03-01", "the audit"),
        make_email("wrong clock", "2044-01-01", "audit", stored="2001-03-02"),
        make_email("next month", "2001-04-01", "deal"),
    ]
    just_before_cutoff = [
        make_email(
            "just in time", "2001-03-31", "audit", stored="2001-04-30T23:59:59.999999"
        )
    ]
    assert harness.deliver(open_month_emails, just_before_cutoff) == []

    march_counts = [("2001-03", "audit", 3)]
    assert (
        harness.deliver(
            [make_email("only moves the clock", None, None, stored="2001-05-01")]
        )
        == march_counts
    )
    march_files = set(harness.job().result().inputFiles())
    harness.crash_before_commit()
    assert (
        harness.deliver(
            [make_email("late", "2001-03-31", "audit", stored="2001-05-01")]
        )
        == march_counts
    )

    harness.drop([make_email("later", "2001-04-30", "deal", stored="2001-08-01")])
    counts_query, late_mail_query = harness.job().start(
        harness.stream, availableNow=True
    )
    counts_query.awaitTermination()
    late_mail_query.awaitTermination()
    assert counts_query.lastProgress.stateOperators[0].numRowsTotal == 0
    assert to_sorted_rows(harness.job().result()) == [
        *march_counts,
        ("2001-04", "deal", 1),
    ]
    assert march_files < set(harness.job().result().inputFiles())
    assert to_sorted_rows(harness.job().late_mail().select("file")) == [
        ("late",),
        ("later",),
    ]


@pytest.mark.parametrize("policy", ["min", "max"])
def test_open_months_keep_one_state_row_per_key_under_any_watermark_policy(
    spark, tmp_path, policy
):
    config_key = "spark.sql.streaming.multipleWatermarkPolicy"
    harness = StreamingJobHarness(
        spark, tmp_path, ClosedMonthCounts, words(spark, "the")
    )
    harness.drop(
        [
            make_email("1", "2001-01-05", "audit deal"),
            make_email("early", "2001-03-20", "audit", stored="2001-01-06"),
        ]
    )
    harness.drop([make_email("2", "2001-01-31", "audit", stored="2001-02-28")])
    harness.drop([make_email("3", "2001-03-02", "audit merger")])
    with temporary_options(spark, {config_key: policy}):
        counts_query, late_mail_query = harness.job().start(
            harness.stream, availableNow=True
        )
        assert spark.conf.get(config_key) == policy
    counts_query.awaitTermination()
    late_mail_query.awaitTermination()
    assert to_sorted_rows(harness.job().result()) == [
        ("2001-01", "audit", 2),
        ("2001-01", "deal", 1),
    ]
    # stateStoreSave uses point lookups, so it is unaffected by how many other keys have been deleted.
    (state_operator,) = counts_query.lastProgress.stateOperators
    assert (state_operator.operatorName, state_operator.numRowsTotal) == (
        "stateStoreSave",
        2,
    )


def test_late_arriving_email_withdraws_alert(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        KeywordAlerts,
        words(spark, "the"),
        Settings(keyword_threshold=3),
    )
    january_batch = [make_email("1", "2001-01-01", "audit one the deal")]
    march_batch = [make_email("2", "2001-03-01", "audit one the " * 5 + "deal " * 4)]
    assert harness.deliver(january_batch, march_batch) == [
        ("2001-03", "audit", 5, 1, 4)
    ]
    harness.crash_before_commit()
    february_batch = [make_email("3", "2001-02-01", "audit audit")]
    second_march_batch = [make_email("4", "2001-03-09", "audit " * 2)]
    assert harness.deliver(february_batch, second_march_batch) == [
        ("2001-03", "audit", 7, 2, 5)
    ]
    assert [row[:2] for row in to_sorted_rows(harness.job().log())] == [
        (1, "raised"),
        (2, "withdrawn"),
        (3, "raised"),
    ]


def test_each_new_token_is_emitted_once_with_its_first_message(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, NewTokens, words(spark, "the"))
    harness.deliver(
        [
            make_email("b", "2001-02-01", "audit deal"),
            make_email("a", "2001-02-01", "the audit audit", sender=None),
        ]
    )
    harness.crash_before_commit()
    out_of_order_batch = [
        make_email("0", "1999-01-01", "audit merger", stored="2001-03-01"),
        make_email("c", "2044-01-01", "outside"),
    ]
    assert harness.deliver(out_of_order_batch) == [
        ("audit", "a", None, parse_utc("2001-02-01")),
        ("deal", "b", "Lee, Ann", parse_utc("2001-02-01")),
        ("merger", "0", "Lee, Ann", parse_utc("2001-03-01")),
    ]


@pytest.mark.parametrize(
    ("job", "lookups"),
    [(NewTokens, ["stop_list"]), (NegativeReport, ["keywords", "lexicon"])],
)
def test_append_only_streams_do_not_read_previous_output(
    spark, awkward_tables, tmp_path, monkeypatch, job, lookups
):
    corpus = Corpus(spark, awkward_tables)
    harness = StreamingJobHarness(
        spark, tmp_path, job, *(getattr(corpus, name) for name in lookups)
    )
    initial_rows = harness.deliver(odd_tables.ROWS_BY_TABLE["emails"])
    harness.drop(odd_tables.ROWS_BY_TABLE["emails"])
    with monkeypatch.context() as patch:
        patch.delattr("mailtremor.sources.versioned.VersionedTable.read")
        harness.job().catch_up(harness.stream)
    assert initial_rows and to_sorted_rows(harness.job().result()) == initial_rows


def test_message_is_counted_in_seven_sliding_windows_regardless_of_lateness(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, KeywordWindows, ["audit", "unused"])
    harness.deliver(
        [
            make_email("1", "2001-03-10T00:00:00", "Audit, audit and auditor"),
            make_email("2", "2001-03-10", None),
        ]
    )
    harness.crash_before_commit()
    window_rows = harness.deliver(
        [make_email("3", "2001-03-09T23:59:59", "au-dit", stored="2001-12-01")]
    )
    assert [
        (start.day, keyword, freq, message_count)
        for start, keyword, freq, message_count in window_rows
    ] == [
        (3, "audit", 1, 1),
        *((day, "audit", 3, 2) for day in range(4, 10)),
        (10, "audit", 2, 1),
    ]
