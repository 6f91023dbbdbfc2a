"""Read and write tests for the file sources. All malformed text here is synthetic."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from mailtremor import schemas
from mailtremor.functions.mail import parse_mail_date
from mailtremor.sources import csv_files, dumps, filesystem, scratch, text_files
from mailtremor.sources.study_folder import StudyFolder
from tests.builders import parse_utc, table
from tests.comparison import assert_tables_equal, to_sorted_rows

EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    "\\",
    ",",
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "\x85",
    "é",
    "👍",
    "null",
]


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_csv_round_trip_preserves_special_characters_nulls_and_empty_strings(
    spark, tmp_path
):
    rng = random.Random(7)

    def random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6)))
        )

    timestamps = [
        None,
        parse_utc("2001-03-04T05:06:07.000008"),
        parse_utc("0100-01-01"),
    ]
    rows = [
        (random_text(), rng.choice(timestamps), random_text()) for _ in range(3_000)
    ] + [("x" * 2_000_000, None, "")]
    original_df = table(spark, "a string, b timestamp, c string", rows)
    csv_files.write_csv(original_df, f"{tmp_path}/rows")
    assert_tables_equal(
        csv_files.read_csv(spark, f"{tmp_path}/rows", original_df.schema), original_df
    )


def test_csv_round_trip_preserves_timestamps_offset_beyond_four_digit_years(
    spark, tmp_path
):
    headers_df = table(
        spark,
        "text string",
        [("1 Jan 0000 00:00:00 +0100",), ("31 Dec 9999 23:00:00 -0800",)],
    )
    timestamps_df = headers_df.select(parse_mail_date("text").alias("instant"))
    csv_files.write_csv(timestamps_df, f"{tmp_path}/rows")
    loaded_df = csv_files.read_csv(spark, f"{tmp_path}/rows", timestamps_df.schema)
    assert (
        assert_tables_equal(
            *(
                df.dropna().select(unix_micros("instant"))
                for df in (loaded_df, timestamps_df)
            )
        )
        == 2
    )


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_text("cleaned_body,date\ntext,2001-01-01\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), schemas.CLEAN_BODIES).collect()


@pytest.mark.parametrize(
    "content",
    [
        'file,message\na,"one ""two""\r\nthree\n"\nb,plain\nc,\n',
        '\ufeff"file","message"\r\n"a","one ""two""\r\nthree\n"\r\nb,plain\r\nc,\r\n',
        'message,size,file\n"one ""two""\r\nthree\n",1,a\nplain,2,b\n,3,c',
    ],
    ids=["plain", "windows", "other columns"],
)
def test_read_dump_supports_third_party_csv_formats(spark, tmp_path, content):
    (tmp_path / "dump.csv").write_bytes(content.encode())
    dump_df = dumps.read_dump(spark, str(tmp_path / "dump.csv"))
    assert to_sorted_rows(dump_df) == [
        ("a", 'one "two"\r\nthree\n'),
        ("b", "plain"),
        ("c", None),
    ]


def test_dump_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        (f"{n}", "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6))))
        for n in range(3_000)
    ]
    original_df = table(
        spark,
        schemas.RAW_EMAILS,
        [*rows, ("long", 'x"\n' * 700_000), ("none", None), (None, "no file")],
    )
    csv_files.write_csv(original_df, f"{tmp_path}/dump")
    assert_tables_equal(dumps.read_dump(spark, f"{tmp_path}/dump"), original_df)


def test_read_dump_handles_different_line_endings_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'file,message\na,"x\r\n"\nb,plain \n')
    (tmp_path / "b.csv").write_bytes(
        b'file,message\r\nc,"x\r"\r\n\r\nd,plain \r\ne,""\r\nf,\r\n'
    )
    expected = [
        ("a", "x\r\n"),
        ("b", "plain "),
        ("c", "x\r"),
        ("d", "plain "),
        ("e", ""),
        ("f", None),
    ]
    assert to_sorted_rows(dumps.read_dump(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "damage",
    [
        "b,one,two\n",
        "b,1,2,3\n",
        "b\n",
        'b,"open\nc,"next"\n',
        'b,"a "stray" quote"\n',
        'b,"cut off',
        "message,file\n",
    ],
    ids=[
        "extra field",
        "two more",
        "missing field",
        "unclosed quote",
        "stray quote",
        "cut off",
        "other header",
    ],
)
def test_read_dump_raises_on_corrupt_record_or_preserves_raw_text(
    spark, tmp_path, damage
):
    (tmp_path / "dump.csv").write_text(f'file,message\na,"sound\nmessage"\n{damage}')
    with pytest.raises(Exception, match="damaged record"):
        dumps.read_dump(spark, str(tmp_path)).dropna().select("file").collect()
    valid_row, corrupt_row = to_sorted_rows(
        dumps.read_dump(spark, str(tmp_path), keep_damaged=True)
    )
    assert (valid_row, corrupt_row[2]) == (
        ("a", "sound\nmessage", None),
        damage.rstrip("\n"),
    )


def test_read_dump_rejects_missing_message_column(spark, tmp_path):
    (tmp_path / "dump.csv").write_text("file,text\na,b\n")
    with pytest.raises(ValueError, match="lacks these columns: message"):
        dumps.read_dump(spark, str(tmp_path))


def test_write_clean_bodies_overwrites_only_target_year_partitions(spark, tmp_path):
    def make_clean_bodies(*rows):
        return table(
            spark,
            "year int, date date, cleaned_body string",
            [(y, date(y, 1, 1), t) for y, t in rows],
        )

    def get_partition_mtimes(year):
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / f"clean_bodies/year={year}").iterdir()
        }

    folder = StudyFolder(spark, str(tmp_path))
    assert folder.write_clean_bodies(
        make_clean_bodies((1999, "old"), (2000, "old"), (2001, "old"))
    ) == [1999, 2000, 2001]
    original_mtimes = get_partition_mtimes(1999)
    folder.write_clean_bodies(make_clean_bodies((2001, "")), years=[2000, 2001])
    for unrelated_file in (".DS_Store", "notes.txt", "year=2001/.DS_Store"):
        (tmp_path / "clean_bodies" / unrelated_file).write_text("stray")

    assert get_partition_mtimes(1999) == original_mtimes
    assert read_output_lines(tmp_path / "clean_bodies/year=2000") == [
        "date,cleaned_body"
    ]
    assert_tables_equal(
        folder.read_clean_bodies(), make_clean_bodies((1999, "old"), (2001, ""))
    )
    assert all(
        "year=2001" in path for path in folder.read_clean_bodies([2001]).inputFiles()
    )
    assert_tables_equal(folder.read_clean_bodies([2000]), make_clean_bodies())
    assert_tables_equal(folder.read_clean_bodies([1980]), make_clean_bodies())


def test_write_trends_sorts_by_rank(spark, tmp_path):
    rows = [
        (2001, rank, "2001-02", "a", 1, None, None)
        for rank in random.Random(3).sample(range(1, 41), 40)
    ]
    schema = f"year int, {schemas.TRENDS.toDDL()}"
    StudyFolder(spark, str(tmp_path)).write_trends(
        table(spark, schema, rows).repartition(4)
    )
    header, *data_lines = read_output_lines(tmp_path / "trends/year=2001")
    assert header == ",".join(schemas.TRENDS.names)
    assert [int(line.split(",")[0]) for line in data_lines] == list(range(1, 41))


def test_write_excerpts_puts_documents_on_separate_lines(spark, tmp_path):
    excerpts_df = table(
        spark,
        "doc_id bigint, range_id bigint, text string",
        [(1, 7, "é\nb"), (2, 7, "c"), (1, 8, "d")],
    )
    text_files.write_excerpts(excerpts_df.coalesce(1), f"{tmp_path}/some")
    assert read_output_lines(tmp_path / "some/range_id=7") == ["é", "b", "c"]
    assert to_sorted_rows(text_files.read_range_lines(spark, f"{tmp_path}/some")) == [
        ("b", 7),
        ("c", 7),
        ("d", 8),
        ("é", 7),
    ]

    text_files.write_excerpts(excerpts_df.limit(0), f"{tmp_path}/none")
    assert text_files.read_range_lines(spark, f"{tmp_path}/none").isEmpty()


def test_write_small_file_overwrites_existing_content(spark, tmp_path):
    path = str(tmp_path / "new" / "_note")
    assert filesystem.read_small_file(spark, path) is None
    for text in ("a long first note", "é"):
        filesystem.write_small_file(spark, path, text)
        assert filesystem.read_small_file(spark, path) == text


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    materialized_df, metrics = scratch.materialize_and_measure(
        spark.range(5), total=F.sum("id")
    )
    assert metrics == {"total": 10}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_shared_root_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        scratch.get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
        == tmp_path.as_uri()
    )


def test_workspace_deletes_only_its_own_unreferenced_tables(spark):
    def all_files_exist(files):
        return all(Path(urlparse(file).path).exists() for file in files)

    preexisting_df = scratch.materialize(spark.range(3))
    workspace = scratch.Workspace(spark)
    intermediate_df = scratch.materialize(preexisting_df)
    current_df = scratch.materialize(intermediate_df).filter("id > 0")
    files_per_table = [
        df.inputFiles() for df in (preexisting_df, intermediate_df, current_df)
    ]
    workspace.keep_only(current_df)
    assert [all_files_exist(files) for files in files_per_table] == [True, False, True]
    assert current_df.count() == 2
