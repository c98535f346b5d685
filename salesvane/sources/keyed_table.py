"""A Parquet table that supports upserts and deletes, for environments without a table format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from salesvane.sources import folders
from salesvane.sources.key_ranges import build_key_range_filter

TOMBSTONE_COLUMN = "removed"

_METADATA_FILE = "_note.txt"

# Compact changes into a new snapshot once both the version count and their size relative to the
# current snapshot reach these thresholds, which keeps rewrite cost proportional to change volume.
# At FORCE_COMPACT_AFTER_VERSIONS, compact regardless of size.
COMPACT_AFTER_VERSIONS = 8
COMPACT_AT_CHANGE_RATIO = 0.25
FORCE_COMPACT_AFTER_VERSIONS = 256


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus later changes.

    Each write creates a directory with an increasing version number, containing only the changed
    rows. Writing the current version again is a no-op, so replayed micro-batches and job reruns
    are idempotent. Files are range-partitioned by key; the first key column must be an integer.
    """

    def __init__(
        self, spark: SparkSession, folder: str, columns: str, key: Sequence[str]
    ):
        self.spark = spark
        self.key = list(key)
        self.schema = StructType.fromDDL(columns)
        self._change_columns = (
            f"{columns}, {TOMBSTONE_COLUMN} boolean, {folders.VERSION} long"
        )
        self._snapshots = f"{folder}/snapshots"
        self._changes = f"{folder}/changes"

    def version(self) -> int | None:
        """Return the latest version, or ``None`` before the first write."""
        return max(
            self._versions(self._snapshots) + self._versions(self._changes),
            default=None,
        )

    def read(
        self, at: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table state, or the state as of version ``at``.

        ``matching`` restricts the result to the given key values and must include the first key
        column. Only the key ranges covering those values are scanned, so small lookups are cheap.
        """
        snapshot_version = max(
            self._versions(self._snapshots, through=at), default=None
        )
        change_versions = self._versions(
            self._changes, after=snapshot_version, through=at
        )
        paths = (
            []
            if snapshot_version is None
            else [folders.get_version_path(self._snapshots, snapshot_version)]
        )
        is_lookup = matching is not None and bool(paths or change_versions)
        range_filter = (
            build_key_range_filter(matching, self.key[0]) if is_lookup else None
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if not is_lookup:
                return df
            return df.filter(range_filter).join(matching, matching.columns, "left_semi")

        snapshot_df = filter_by_keys(
            self.spark.read.schema(self.schema).parquet(*paths)
        )
        if not change_versions:
            return snapshot_df.select(*self.schema.names)
        changes_df = filter_by_keys(self._read_changes(change_versions))
        upserts_df = (
            self._newest(changes_df, change_versions)
            .filter(~col(TOMBSTONE_COLUMN))
            .select(*self.schema.names)
        )
        if snapshot_version is None:
            return upserts_df
        return upserts_df.unionByName(
            snapshot_df.join(changes_df, self.key, "left_anti")
        )

    def changes(self, after: int, through: int | None = None) -> DataFrame:
        """Return the latest change per key in a version range, with its ``removed`` flag."""
        versions = self._versions(self._changes, after, through)
        return self._newest(self._read_changes(versions), versions)

    def create(self, df: DataFrame, version: int = 0) -> None:
        """Write the initial snapshot. This is a no-op if the table already has a version."""
        if self.version() is None:
            self._publish(df.to(self.schema), self._snapshots, version)

    def note(self) -> str:
        """Return the metadata text stored with the latest version, or an empty string."""
        path = f"{folders.get_version_path(self._changes, self.version())}/{_METADATA_FILE}"
        return (
            folders.read_text(self.spark, path)
            if folders.exists(self.spark, path)
            else ""
        )

    def upsert(self, df: DataFrame, version: int, metadata: str = "") -> None:
        """Upsert ``df``, which must have one row per key. Rows flagged ``removed`` are deleted."""
        current_version = self.version()
        if current_version is not None and version < current_version:
            raise ValueError(
                f"version {version} is behind the table, which is at {current_version}"
            )
        if version == current_version:
            return
        is_deleted = (
            col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else lit(False)
        )
        typed_columns = (col(field.name).cast(field.dataType) for field in self.schema)
        self._publish(
            df.select(*typed_columns, is_deleted.alias(TOMBSTONE_COLUMN)),
            self._changes,
            version,
            metadata,
        )
        if self._should_fold():
            self._publish(self.read(), self._snapshots, version)

    def expired_folders(self, keep_from: int) -> list[str]:
        """List directories a retention job can delete without affecting reads from ``keep_from`` on.

        If downstream tables consume this one, pass the oldest version that any of them is at.
        """
        snapshot_version = max(
            self._versions(self._snapshots, through=keep_from), default=None
        )
        if snapshot_version is None:
            return []
        return [
            folders.get_version_path(folder, version)
            for folder, max_version in (
                (self._snapshots, snapshot_version - 1),
                (self._changes, snapshot_version),
            )
            for version in self._versions(folder, through=max_version)
        ]

    def _versions(
        self, folder: str, after: int | None = None, through: int | None = None
    ) -> list[int]:
        return [
            version
            for version in folders.list_versions(self.spark, folder)
            if (after is None or version > after)
            and (through is None or version <= through)
        ]

    def _read_changes(self, versions: Sequence[int]) -> DataFrame:
        reader = self.spark.read.schema(self._change_columns)
        if versions:
            reader = reader.option("basePath", self._changes)
        return reader.parquet(
            *(folders.get_version_path(self._changes, v) for v in versions)
        )

    def _newest(self, changes_df: DataFrame, versions: Sequence[int]) -> DataFrame:
        if len(versions) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc(folders.VERSION))
            changes_df = changes_df.withColumn(
                "_age", row_number().over(dedup_window)
            ).filter("_age = 1")
        return changes_df.select(*self.schema.names, TOMBSTONE_COLUMN)

    def _publish(
        self, df: DataFrame, folder: str, version: int, metadata: str = ""
    ) -> None:
        with folders.publish(
            self.spark, folders.get_version_path(folder, version)
        ) as temp_dir:
            df.repartitionByRange(*self.key).sortWithinPartitions(
                *self.key
            ).write.parquet(temp_dir)
            if metadata:
                folders.write_text(self.spark, f"{temp_dir}/{_METADATA_FILE}", metadata)

    def _should_fold(self) -> bool:
        def total_bytes(folder: str, versions: Sequence[int]) -> int:
            return sum(
                folders.size(self.spark, folders.get_version_path(folder, v))
                for v in versions
            )

        latest_snapshot = self._versions(self._snapshots)[-1:]
        change_versions = self._versions(
            self._changes, after=max(latest_snapshot, default=None)
        )
        if len(change_versions) < COMPACT_AFTER_VERSIONS:
            return False
        return len(change_versions) >= FORCE_COMPACT_AFTER_VERSIONS or (
            total_bytes(self._changes, change_versions)
            >= COMPACT_AT_CHANGE_RATIO * total_bytes(self._snapshots, latest_snapshot)
        )
