"""End-to-end tests for the batch jobs, including reruns and failures. All emails are synthetic test data."""

import json
import shutil
from pathlib import Path

import pytest

from mailtremor import schemas
from mailtremor.jobs import stages
from mailtremor.jobs.archive import MailArchive, TrendArchive
from mailtremor.jobs.excerpts import export_excerpt_files, read_excerpt_files
from mailtremor.jobs.quarantine import quarantine_dump
from mailtremor.jobs.study import Progress, report_every_year, resume_study, run_study
from mailtremor.operators.cleaning import count_tokens
from mailtremor.operators.emails import filter_by_years
from mailtremor.operators.trends import find_trends
from mailtremor.plans.corpus import Corpus
from mailtremor.plans.mail_sql import PARSED_EMAILS
from mailtremor.plans.sentiment_sql import NEGATIVE_REPORT
from mailtremor.plans.trends_sql import TRENDS
from mailtremor.settings import DEFAULTS, Settings
from mailtremor.sources.csv_files import write_csv
from mailtremor.sources.dumps import read_dump
from mailtremor.sources.filesystem import read_small_file, write_small_file
from mailtremor.sources.study_folder import StudyFolder
from mailtremor.sources.tables import Tables
from tests.builders import make_email, emails, table, words
from tests.comparison import assert_tables_equal, to_sorted_rows, run_sql


@pytest.fixture
def dump(spark, awkward_tables, tmp_path) -> Path:
    write_csv(Tables(spark, awkward_tables).read("raw_emails"), str(tmp_path / "dump"))
    return tmp_path / "dump"


def run_sql_on_raw_emails(query: str, tables_dir: str):
    return run_sql(f"WITH emails AS ({PARSED_EMAILS}) FROM ({query})", tables_dir)


def raise_os_error(*_):
    raise OSError("stopped")


def test_study_runs_end_to_end_and_is_idempotent(spark, awkward_tables, dump, tmp_path):
    for _ in range(2):
        folder = run_study(spark, str(dump), awkward_tables, str(tmp_path / "out"))
        assert_tables_equal(
            folder.read_emails(), run_sql(PARSED_EMAILS, awkward_tables)
        )
        assert_tables_equal(
            folder.read_trends(), run_sql_on_raw_emails(TRENDS, awkward_tables)
        )
        assert (
            assert_tables_equal(
                folder.read_report(DEFAULTS),
                run_sql_on_raw_emails(NEGATIVE_REPORT, awkward_tables),
            )
            > 0
        )
    assert (tmp_path / "out/negative_report_2001_min2_max-0.7").is_dir()
    assert (tmp_path / "out/scored_sentences/year=1999").is_dir()
    assert folder.read_scored_sentences([1999]).isEmpty()

    trend_files = folder.read_trends().inputFiles()
    strict_settings = Settings(keyword_threshold=1_000_000)
    resume_study(spark, folder.path, strict_settings)
    assert folder.read_trends().inputFiles() == trend_files
    assert folder.read_scored_sentences().isEmpty()
    assert folder.read_report(strict_settings).columns == schemas.REPORT.names
    assert folder.read_report(strict_settings).isEmpty()


def test_partially_written_stage_reruns_without_rereading_dump(
    spark, awkward_tables, dump, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    run_study(spark, str(dump), awkward_tables, str(output_dir), until="clean")
    for part_file in dump.glob("part-*"):
        part_file.write_text("no longer a dump")

    def fail_after_partial_write(*_):
        (output_dir / "clean_bodies/year=2001/part-half.csv").write_text(
            "date,cleaned_body\n2001-05-05,half wri"
        )
        raise_os_error()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(stages, "clean", fail_after_partial_write)
        resume_study(spark, str(output_dir), redo="clean")
    assert Progress.load(spark, str(output_dir)).complete == ("extract",)

    resumed_folder = resume_study(spark, str(output_dir), until="trends")
    assert_tables_equal(
        resumed_folder.read_trends(), run_sql_on_raw_emails(TRENDS, awkward_tables)
    )


@pytest.mark.parametrize("lost", ["clean_bodies", "clean_bodies/year=2001"])
def test_stage_reruns_when_output_directory_is_missing(
    spark, awkward_tables, dump, tmp_path, lost
):
    folder = run_study(
        spark, str(dump), awkward_tables, str(tmp_path / "out"), until="clean"
    )
    shutil.rmtree(tmp_path / "out" / lost)
    assert_tables_equal(
        resume_study(spark, folder.path, until="trends").read_trends(),
        run_sql_on_raw_emails(TRENDS, awkward_tables),
    )


def test_rerun_with_new_settings_matches_fresh_run(
    spark, awkward_tables, dump, tmp_path
):
    settings = Settings(
        2001,
        2002,
        trends_per_year=3,
        keyword_threshold=5,
        min_keywords=1,
        max_sentiment=-0.1,
    )
    fresh_folder = run_study(
        spark, str(dump), awkward_tables, str(tmp_path / "fresh"), settings
    )
    rerun_folder = run_study(spark, str(dump), awkward_tables, str(tmp_path / "redone"))
    assert (
        assert_tables_equal(
            report_every_year(spark, rerun_folder.path, settings).drop("year"),
            fresh_folder.read_report(settings),
        )
        > 0
    )
    assert (tmp_path / "redone/negative_report_2002_min1_max-0.1").is_dir()


@pytest.fixture
def cleaned_study(spark, awkward_tables, tmp_path) -> StudyFolder:
    """Run a 1999-2001 study through the clean stage on a dump with duplicate rows and missing fields."""
    rows = [
        ("1", "Date: 1 May 1998 09:00:00 +0000\n\nmerger"),
        *[("2", "Date: 1 May 2000 09:00:00 +0000\n\naudit the\naudit")] * 2,
        ("3", "Date: 1 Jan 2002 00:30:00 +0100\n\nledger"),
        (None, "Date: 31 Dec 2001 23:30:00 -0100\n\nbonus"),
        ("4", "Date: 1 May 2002 09:00:00 +0000\n\n"),
        ("5", "Subject: undated\n\nlonely"),
        ("6", None),
    ]
    write_csv(table(spark, schemas.RAW_EMAILS, rows), f"{tmp_path}/dump")
    return run_study(
        spark, f"{tmp_path}/dump", awkward_tables, f"{tmp_path}/out", until="clean"
    )


def read_cleaned_bodies(folder: StudyFolder, settings: Settings) -> list[tuple]:
    resume_study(folder.spark, folder.path, settings, until="clean")
    assert folder.holds("clean_bodies", settings.years)
    return to_sorted_rows(folder.read_clean_bodies(settings.years).drop("date"))


ALL_CLEANED_BODIES = [
    (1998, "merger"),
    (2000, "audit audit"),
    (2001, "ledger"),
    (2002, ""),
    (2002, "bonus"),
]


@pytest.mark.parametrize(
    "own", [Settings(1998, 2003), Settings(2001, 2002), Settings(2001, 2001)]
)
def test_rerun_cleans_only_new_year_partitions(spark, cleaned_study, own):
    original_files = set(cleaned_study.read_clean_bodies([2000, 2001]).inputFiles())
    expected = [row for row in ALL_CLEANED_BODIES if row[0] in own.years]
    assert read_cleaned_bodies(cleaned_study, own) == expected
    assert (
        set(cleaned_study.read_clean_bodies([2000, 2001]).inputFiles())
        == original_files
    )
    cleaning_stats = Progress.load(spark, cleaned_study.path).cleaning
    assert cleaning_stats.years_before == [None, 1998, 2000, 2001, 2002]
    assert cleaning_stats.years_after == sorted({year for year, _ in expected})


def test_partition_cleaned_with_different_rules_is_not_reused(cleaned_study):
    read_cleaned_bodies(cleaned_study, Settings(2001, 2001, legacy=True))
    assert read_cleaned_bodies(cleaned_study, Settings(2000, 2000, legacy=True)) == [
        (2000, "audit the audit")
    ]


def test_partially_written_new_partition_is_recomputed(cleaned_study, monkeypatch):
    def fail_after_partial_write(*_):
        (partition_dir := Path(cleaned_study.path, "clean_bodies/year=2002")).mkdir()
        (partition_dir / "part-half.csv").write_text(
            "date,cleaned_body\n2002-05-05,half wri"
        )
        raise_os_error()

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StudyFolder, "write_clean_bodies", fail_after_partial_write)
        read_cleaned_bodies(cleaned_study, Settings(1998, 2002))
    assert (
        read_cleaned_bodies(cleaned_study, Settings(1998, 2002)) == ALL_CLEANED_BODIES
    )


def test_missing_cleaning_metadata_recomputes_all_partitions(spark, cleaned_study):
    progress_path = f"{cleaned_study.path}/_progress.json"
    progress = json.loads(read_small_file(spark, progress_path))
    write_small_file(
        spark,
        progress_path,
        json.dumps(
            {key: value for key, value in progress.items() if key != "cleaning"}
        ),
    )
    original_files = set(cleaned_study.read_clean_bodies().inputFiles())
    assert (
        read_cleaned_bodies(cleaned_study, Settings(1998, 2002)) == ALL_CLEANED_BODIES
    )
    assert original_files.isdisjoint(cleaned_study.read_clean_bodies().inputFiles())


@pytest.mark.parametrize(
    ("legacy", "expected"),
    [
        (False, [("audit", "Another audit.", ""), ("audit", "Audit of\naudit.", "")]),
        (True, [("audit", "Audit of", "Staff, All")]),
    ],
)
def test_legacy_mode_preserves_header_stop_word_and_sentence_behavior(
    spark, awkward_tables, tmp_path, legacy, expected
):
    rows = [
        ("1", "Date: 1 Jan 2001 09:00:00 +0000\n\naudit"),
        (
            "2",
            "Date: 1 Feb 2001 09:00:00 +0000\nX-To: all.staff@x\n\nAudit of\naudit. Another audit.",
        ),
    ]
    write_csv(table(spark, schemas.RAW_EMAILS, rows), f"{tmp_path}/dump")
    settings = Settings(keyword_threshold=1, legacy=legacy)
    folder = run_study(
        spark,
        f"{tmp_path}/dump",
        awkward_tables,
        f"{tmp_path}/out",
        settings,
        until="score",
    )
    assert folder.read_trends().filter("token = 'of'").count() == int(legacy)
    assert (
        to_sorted_rows(
            folder.read_scored_sentences().select("tokens", "sentence", "recipient")
        )
        == expected
    )


def test_study_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        resume_study(spark, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown stage"):
        run_study(spark, "dump", "lists", str(tmp_path), until="charts")
    with pytest.raises(ValueError, match="report year"):
        run_study(spark, "dump", "lists", str(tmp_path), Settings(report_year=2005))


def test_clean_stage_reports_years_before_and_after_filtering(spark, awkward_tables):
    corpus = Corpus(spark, awkward_tables)
    cleaning_stats = stages.clean(corpus.folder, corpus.emails, corpus.stop_list)
    assert cleaning_stats.years_before == [None, 1998, 1999, 2000, 2001, 2002, 2044]
    assert cleaning_stats.years_after == [1999, 2000, 2001]


def test_quarantined_and_accepted_rows_reconcile_with_input(
    spark, awkward_tables, tmp_path
):
    raw_df = Tables(spark, awkward_tables).read("raw_emails")
    invalid_files_df = quarantine_dump(raw_df, str(tmp_path)).select("file").distinct()
    accepted_df, quarantined_df = (
        read_dump(spark, f"{tmp_path}/verdict={verdict}")
        for verdict in ("accepted", "quarantine")
    )
    assert_tables_equal(accepted_df.union(quarantined_df), raw_df)
    assert_tables_equal(quarantined_df.select("file").distinct(), invalid_files_df)
    assert accepted_df.join(invalid_files_df, "file").isEmpty()
    quarantine_csv = "".join(
        part_file.read_text()
        for part_file in tmp_path.glob("verdict=quarantine/part-*")
    )
    assert 'r/10,,"no_message,repeated"' in quarantine_csv
    with pytest.raises(FileExistsError):
        quarantine_dump(raw_df, str(tmp_path))
    with pytest.raises(ValueError, match="lacks these columns: file"):
        quarantine_dump(raw_df.drop("file"), str(tmp_path))


ARCHIVED_EMAILS = [
    make_email("1", "1999-05-01", "lonely"),
    make_email("2", "2000-01-01", "audit deal"),
    make_email("3", "2000-02-01", "audit audit the"),
    make_email("4", "2001-01-01", "merger"),
]
NEW_EMAILS = [
    make_email("1", "2000-02-02", "deal deal deal", sender=None),
    make_email("5", None, "undated"),
]


def test_upsert_is_idempotent_except_for_action_column(spark, tmp_path):
    archive = MailArchive(emails(spark, ARCHIVED_EMAILS), str(tmp_path))
    expected_df = emails(spark, ARCHIVED_EMAILS[1:] + NEW_EMAILS).drop("stored_at")
    for last_row_action in ("inserted", "updated"):
        archive.merge(emails(spark, NEW_EMAILS))
        assert_tables_equal(archive.read().drop("action"), expected_df)
        assert [row[-1] for row in to_sorted_rows(archive.read())] == [
            "updated",
            "kept",
            "kept",
            "kept",
            last_row_action,
        ]


def assert_matches_full_recompute(spark, archive, rows):
    counts_df = count_tokens(filter_by_years(emails(spark, rows)), words(spark, "the"))
    assert_tables_equal(archive.counts(), counts_df)
    assert_tables_equal(
        archive.trends(), find_trends(counts_df).select(archive.trends().columns)
    )


def test_trend_update_recomputes_only_affected_years_and_is_idempotent(spark, tmp_path):
    archive = TrendArchive(
        emails(spark, ARCHIVED_EMAILS), words(spark, "the"), str(tmp_path)
    )
    assert archive.update(emails(spark, NEW_EMAILS)) == [1999, 2000]
    assert archive.update(emails(spark, NEW_EMAILS)) == []
    assert_matches_full_recompute(spark, archive, ARCHIVED_EMAILS[1:] + NEW_EMAILS)


def test_upserted_emails_are_compacted_without_copying_base_archive(spark, tmp_path):
    archive = TrendArchive(
        emails(spark, ARCHIVED_EMAILS),
        words(spark, "the"),
        str(tmp_path),
        compact_every=2,
    )
    for body in ("audit", "deal deal", "merger"):
        archive.update(emails(spark, [make_email("1", "2000-03-01", body)]))
    assert spark.read.parquet(f"{tmp_path}/merged_emails/snapshots").count() == 1
    assert_matches_full_recompute(
        spark, archive, [*ARCHIVED_EMAILS[1:], make_email("1", "2000-03-01", "merger")]
    )


def test_export_preserves_text_and_replaces_previous_export(spark, tmp_path):
    page_rows = [(1, 0, "\ufeff a\r\n"), (1, 1, '"b"\t\n'), (2, 1, None)]
    pages_df = table(spark, schemas.INPUT_TABLES["book_pages"], page_rows)
    ranges_df = table(
        spark, schemas.INPUT_TABLES["page_ranges"], [(7, 0, 1, 2), (8, 0, 1, 1)]
    )
    first_export_path = export_excerpt_files(pages_df, ranges_df, str(tmp_path))
    (file,) = Path(first_export_path).glob("doc_id=1/range_id=7/*.txt")
    assert file.read_bytes().decode() == '\ufeff a\r\n"b"\t\n\n'
    assert to_sorted_rows(read_excerpt_files(spark, str(tmp_path)))[1:] == [
        (1, 8, "\ufeff a\r\n"),
        (2, 7, ""),
    ]
    assert export_excerpt_files(pages_df, ranges_df, str(tmp_path)) == first_export_path
    assert len(list(tmp_path.rglob("*.txt"))) == 3
    export_excerpt_files(pages_df.filter("doc_id = 2"), ranges_df, str(tmp_path))
    assert to_sorted_rows(read_excerpt_files(spark, str(tmp_path))) == [(2, 7, "")]


def test_interrupted_trend_update_is_not_committed(spark, tmp_path, monkeypatch):
    archive = TrendArchive(
        emails(spark, ARCHIVED_EMAILS), words(spark, "the"), str(tmp_path)
    )
    archive.build()
    original_write_trends = StudyFolder.write_trends
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            StudyFolder,
            "write_trends",
            lambda *args: raise_os_error(original_write_trends(*args)),
        )
        archive.update(emails(spark, NEW_EMAILS))

    next_batch = [make_email("6", "2001-02-01", "merger merger")]
    archive.update(emails(spark, next_batch))
    assert_matches_full_recompute(spark, archive, ARCHIVED_EMAILS + next_batch)
