"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new versioned directory and is committed only once Spark writes its `_SUCCESS`
marker. Readers therefore never see a partial write, and a job that retries version N after a
failure overwrites its previous attempt. Streaming jobs use the batch ID as the version.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from mailtremor.sources import filesystem
from mailtremor.sources.tables import create_empty_df

SNAPSHOT_INTERVAL = 32

_SNAPSHOTS_DIR = "snapshots"
_CHANGES_DIR = "changes"


class VersionedTable:
    """A table stored as its latest snapshot plus the deltas appended since.

    Args:
        spark: The Spark session used for reads.
        path: The table's root directory.
        schema: The table's schema.
        initial: The base rows that precede the first version; they are not copied. Defaults to empty.
        snapshot_every: The number of deltas between compaction checks. A new snapshot is written
            once the deltas reach a quarter of the size of the last snapshot, so compaction cost
            stays proportional to the amount of data added.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        initial: DataFrame | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._initial = initial
        self._snapshot_every = snapshot_every

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return (
            max(
                self._complete(_SNAPSHOTS_DIR) + self._complete(_CHANGES_DIR),
                default=-1,
            )
            + 1
        )

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current table, or its state just before version `before`.

        `narrow` filters rows by key at scan time, before the versions are merged.
        """
        snapshot_version, change_versions = self._live_versions(before)
        base_df = narrow(self._read_base(snapshot_version))
        return (
            self._combine(
                base_df, narrow(self._read_folders(_CHANGES_DIR, change_versions))
            )
            if change_versions
            else base_df
        )

    def add(self, df: DataFrame, version: int) -> None:
        """Append `df` as the given version, writing only a delta unless a snapshot is due."""
        snapshot_version, change_versions = self._live_versions(version)
        if not self._snapshot_is_due(snapshot_version, change_versions):
            self._write(df, _CHANGES_DIR, version)
            return
        new_df = df.select(*self._schema.names, lit(version).alias("version"))
        changes_df = self._read_folders(_CHANGES_DIR, change_versions).unionByName(
            new_df
        )
        self.replace(
            self._combine(self._read_base(snapshot_version), changes_df), version
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df` by writing a snapshot at the given version."""
        self._write(df, _SNAPSHOTS_DIR, version)

    def _combine(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return base_df.unionByName(changes_df.drop("version"))

    def _snapshot_is_due(
        self, snapshot_version: int | None, change_versions: list[int]
    ) -> bool:
        if not change_versions or len(change_versions) % self._snapshot_every:
            return False
        changes_size = sum(
            filesystem.size(self._spark, self._folder(_CHANGES_DIR, version))
            for version in change_versions
        )
        return snapshot_version is None or 4 * changes_size >= filesystem.size(
            self._spark, self._folder(_SNAPSHOTS_DIR, snapshot_version)
        )

    def _folder(self, subdir: str, version: int | str) -> str:
        return f"{self._path}/{subdir}/version={version}"

    def _write(self, df: DataFrame, subdir: str, version: int) -> None:
        writer = df.select(self._schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(self._folder(subdir, version))

    def _complete(self, subdir: str, before: int | None = None) -> list[int]:
        markers = filesystem.find(self._spark, f"{self._folder(subdir, '*')}/_SUCCESS")
        versions = (
            int(marker.removesuffix("/_SUCCESS").rpartition("=")[2])
            for marker in markers
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def _live_versions(self, before: int | None) -> tuple[int | None, list[int]]:
        snapshot_version = max(self._complete(_SNAPSHOTS_DIR, before), default=None)
        change_versions = self._complete(_CHANGES_DIR, before)
        return snapshot_version, [
            version
            for version in change_versions
            if snapshot_version is None or version > snapshot_version
        ]

    def _read_base(self, snapshot_version: int | None) -> DataFrame:
        if snapshot_version is not None:
            return self._read_folders(_SNAPSHOTS_DIR, [snapshot_version]).drop(
                "version"
            )
        if self._initial is not None:
            return self._initial.select(self._schema.names)
        return create_empty_df(self._spark, self._schema)

    def _read_folders(self, subdir: str, versions: list[int]) -> DataFrame:
        reader = self._spark.read.schema(self._schema).option(
            "basePath", f"{self._path}/{subdir}"
        )
        return reader.parquet(*(self._folder(subdir, version) for version in versions))


class KeyedTable(VersionedTable):
    """A versioned table with one row per key, where `add` performs an upsert.

    Keys must be unique within a version. Across versions, the latest row for each key is kept or,
    if `keep_smallest` names a column, the row with the minimum value in that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        keep_smallest: str | None = None,
        initial: DataFrame | None = None,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ) -> None:
        super().__init__(
            spark, path, schema, initial=initial, snapshot_every=snapshot_every
        )
        self._keys = list(keys)
        self._keep_smallest = keep_smallest

    def _combine(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        changed_keys_df = changes_df.select(self._keys)
        value_cols = [name for name in self._schema.names if name not in self._keys]
        if self._keep_smallest is None:
            candidates_df = changes_df
            agg_exprs = [max_by(name, "version").alias(name) for name in value_cols]
        else:
            candidates_df = changes_df.drop("version").unionByName(
                base_df.join(changed_keys_df, self._keys, "left_semi")
            )
            min_row = min_by(struct(value_cols), self._keep_smallest)
            agg_exprs = [min_row[name].alias(name) for name in value_cols]
        upserts_df = (
            candidates_df.groupBy(self._keys).agg(*agg_exprs).select(self._schema.names)
        )
        return upserts_df.unionByName(
            base_df.join(changed_keys_df, self._keys, "left_anti")
        )
