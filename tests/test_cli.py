"""Tests for the command-line interface. All emails are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException

from mailtremor.cli import QUERIES, main
from mailtremor.settings import Settings
from mailtremor.sources.study_folder import StudyFolder

RAW_EMAILS_CSV = """file,message
1,"Date: 1 Jan 2000 10:00:00 +0000

audit"
2,"Date: 1 Feb 2000 10:00:00 +0000
From: ann.lee@example.com

The audit is a terrible failure! One more audit. The last audit."
"""


def read_sorted_lines(folder) -> list[str]:
    return sorted(
        line
        for part_file in folder.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


def test_study_stops_and_resumes_with_saved_settings(spark, awkward_tables, tmp_path):
    dump_path = tmp_path / "dump.csv"
    output_dir = str(tmp_path / "out")
    dump_path.write_text(RAW_EMAILS_CSV)
    options = "--report-year 2000 --keyword-threshold 1 --until clean".split()
    main(["study", str(dump_path), output_dir, "--tables", awkward_tables, *options])
    main(["resume", output_dir, "--min-keywords", "1"])
    report_df = StudyFolder(spark, output_dir).read_report(
        Settings(report_year=2000, min_keywords=1)
    )
    assert report_df.collect() == [
        (
            "2000-02",
            "audit",
            1,
            "The audit is a terrible failure!",
            "Lee, Ann",
            "",
            -0.7777,
        )
    ]

    main(
        [
            "charts",
            output_dir,
            "--year",
            "2000",
            "--format",
            "csv",
            "--output",
            f"{tmp_path}/charts",
        ]
    )
    assert {
        "2000,comparison,1,2000-02,audit,3,1",
        "2000,series,1,2000-01,audit,1,",
    } < set(read_sorted_lines(tmp_path / "charts"))
    with pytest.raises(ValueError, match="no finished trends for 2005"):
        main(["charts", output_dir, "--year", "2005"])


def test_malformed_record_fails_study_and_is_quarantined_by_check(
    spark, awkward_tables, tmp_path
):
    (tmp_path / "dump.csv").write_text(RAW_EMAILS_CSV + "3,cut, short\n")
    with pytest.raises(Exception, match="damaged record"):
        main(
            [
                "study",
                f"{tmp_path}/dump.csv",
                f"{tmp_path}/study",
                "--tables",
                awkward_tables,
            ]
        )
    main(["check", f"{tmp_path}/dump.csv", f"{tmp_path}/checked"])
    assert '3,"3,cut, short",damaged' in read_sorted_lines(
        tmp_path / "checked/verdict=quarantine"
    )


def test_excerpts_are_written_to_output_directory(spark, awkward_tables, tmp_path):
    main(["excerpts", str(tmp_path), "--tables", awkward_tables])
    expected = QUERIES["extract_page_ranges"](spark, awkward_tables).collect()
    actual = [file.read_bytes().decode() for file in tmp_path.rglob("*.txt")]
    assert sorted(actual) == sorted(f"{row.text}\n" for row in expected)


def test_query_accepts_settings_only_when_supported(spark, awkward_tables, tmp_path):
    options = [
        "--tables",
        awkward_tables,
        *"--first-year 2002 --last-year 2044 --trends-per-year 1".split(),
    ]
    main(["query", "keyword_trends", *options, "--output", f"{tmp_path}/trends"])
    assert sorted(
        spark.read.parquet(f"{tmp_path}/trends").select("year", "rank").collect()
    ) == [(2002, 1), (2044, 1)]
    with pytest.raises(SystemExit, match="no settings"):
        main(["query", "mail_components", *options])


def test_check_prints_data_quality_issue_counts(spark, tmp_path, capsys):
    (tmp_path / "dump.csv").write_text(RAW_EMAILS_CSV)
    main(["check", str(tmp_path / "dump.csv"), str(tmp_path / "out")])
    assert "|no_recipient|    2|" in capsys.readouterr().out


def test_words_writes_tab_separated_counts(spark, awkward_tables, tmp_path):
    (tmp_path / "text.txt").write_text("The THE Paris\nparis Zorp’s note:")
    command = ["words", f"{tmp_path}/text.txt", "--output"]
    main([*command, f"{tmp_path}/all"])
    assert read_sorted_lines(tmp_path / "all") == [
        "note:\t1",
        "paris\t2",
        "the\t2",
        "zorp\t1",
    ]
    main(
        [
            *command,
            f"{tmp_path}/unknown",
            "--dictionary",
            f"{awkward_tables}/dictionary_words.parquet",
        ]
    )
    assert read_sorted_lines(tmp_path / "unknown") == ["paris\t1", "zorp\t1"]


def test_query_writes_result_without_overwriting_existing_path(
    spark, awkward_tables, tmp_path
):
    command = [
        "query",
        "years_covered",
        "--tables",
        awkward_tables,
        "--format",
        "csv",
        "--output",
    ]
    main([*command, f"{tmp_path}/years"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main([*command, str(tmp_path)])
    assert "2044,1,false" in read_sorted_lines(tmp_path / "years")


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--tables", "anywhere"])
