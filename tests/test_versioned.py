"""Tests for versioned tables, using a plain dict as the reference model for upserts."""

import random

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import IntegerType, StructField, StructType

from mailtremor.sources.versioned import KeyedTable, VersionedTable
from tests.builders import table
from tests.comparison import to_sorted_rows

SCHEMA = StructType(
    [StructField("key", IntegerType()), StructField("value", IntegerType())]
)


@pytest.mark.parametrize("keep_smallest", [None, "value"])
def test_upserts_across_snapshots(spark, tmp_path, keep_smallest):
    rng, expected = random.Random(5), {0: 50, 99: 1}
    initial_df = table(spark, SCHEMA, list(expected.items()))
    keyed_table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        keep_smallest=keep_smallest,
        initial=initial_df,
        snapshot_every=2,
    )
    for version in range(5):
        rows = [(key, rng.randrange(100)) for key in rng.sample(range(6), 3)]
        keyed_table.add(table(spark, SCHEMA, rows), version)
        for key, value in rows:
            expected[key] = (
                min(value, expected.get(key, value)) if keep_smallest else value
            )
        assert to_sorted_rows(keyed_table.read()) == sorted(expected.items())
    assert not any("version=0" in path for path in keyed_table.read().inputFiles())


@pytest.mark.parametrize("snapshot_every", [1, 10])
def test_adding_existing_version_overwrites_it(spark, tmp_path, snapshot_every):
    versioned_table = VersionedTable(
        spark, str(tmp_path), SCHEMA, snapshot_every=snapshot_every
    )
    for version, row in [(0, (1, 1)), (1, (2, 2)), (1, (3, 3))]:
        versioned_table.add(table(spark, SCHEMA, [row]), version)
    assert to_sorted_rows(versioned_table.read()) == [(1, 1), (3, 3)]
    assert to_sorted_rows(versioned_table.read(before=1)) == [(1, 1)]
    assert to_sorted_rows(versioned_table.read(before=0)) == []


def test_small_appends_do_not_rewrite_large_snapshot(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA, snapshot_every=1)
    versioned_table.replace(
        spark.range(50_000).selectExpr("int(id) AS key", "hash(id) AS value"), 0
    )
    for version in (1, 2, 3):
        versioned_table.add(table(spark, SCHEMA, [(-version, 0)]), version)
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["version=0"]
    assert versioned_table.read().count() == 50_003


def test_uncommitted_version_is_ignored(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    versioned_table.replace(table(spark, SCHEMA, [(1, 1)]), 0)
    with pytest.raises(Exception, match="lost"):
        versioned_table.replace(
            versioned_table.read().withColumn("value", raise_error("lost").cast("int")),
            1,
        )
    versioned_table.add(table(spark, SCHEMA, [(2, 2)]), 1)
    (tmp_path / "changes/version=1/_SUCCESS").unlink()

    assert to_sorted_rows(versioned_table.read()) == [(1, 1)]
    assert versioned_table.next_version() == 1
