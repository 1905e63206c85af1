"""Versioned Parquet tables with atomic writes and incremental merges."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from fridayrank.frames import literal_frame
from fridayrank.storage.files import PARQUET_CODEC
from fridayrank.storage.versions import FULL_SNAPSHOT, VersionStore

MAX_CHANGE_SETS = 32


class Table:
    """A merge-on-read table: a full snapshot plus the change sets written since.

    With ``keys``, which must never be null, changes are upserted by key. Without keys, they are
    appended. With ``schema``, a table that was never written reads as empty. Files are sorted by
    ``cluster_by`` to enable data skipping for range filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        cluster_by: str | None = None,
        max_change_sets: int = MAX_CHANGE_SETS,
    ):
        self.keys = list(keys)
        self.versions = VersionStore(spark, path)
        self._spark = spark
        self._change_kind = "upserts" if keys else "additions"
        self._schema = schema
        self._cluster_by = cluster_by
        self._max_change_sets = max_change_sets

    def exists(self) -> bool:
        return bool(self.versions.current())

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current table state, optionally filtered to the keys in ``only``.

        Later writes don't affect the returned DataFrame.
        """
        folders = self.versions.current()
        if not folders:
            if self._schema is None:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.versions.path}"
                )
            return literal_frame(self._spark, [], self._schema)
        if mismatched := [
            folder for folder in folders[1:] if not folder.endswith(self._change_kind)
        ]:
            raise ValueError(
                f"Open the table with the keys that it was merged by: {mismatched[0]}"
            )
        if not self.keys:
            return self._scan(*folders)
        snapshot, *change_sets = (
            (
                df
                if only is None
                else df.join(only, self.keys, "left_semi").select(df.columns)
            )
            for df in map(self._scan, folders)
        )
        if not change_sets:
            return snapshot
        changes = self._newest_changes(change_sets)
        return (
            self._unchanged(snapshot, changes)
            .unionByName(changes)
            .select(snapshot.columns)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows within the min/max range of ``cluster_by`` in ``df``."""
        low, high = df.agg(F.min(self._cluster_by), F.max(self._cluster_by)).first()
        return self.read().where(col(self._cluster_by).between(low, high))

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written snapshot."""
        return self._scan(self._write(df, FULL_SNAPSHOT, partition_by))

    def merge(self, df: DataFrame) -> None:
        """Merge ``df``, which must have unique keys. Compact if ``max_change_sets`` is exceeded."""
        current_versions = self.versions.current()
        self._write(df, self._change_kind if current_versions else FULL_SNAPSHOT)
        if len(current_versions) > self._max_change_sets:
            self.replace(self.read())

    def _write(self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()) -> str:
        self._schema = self._schema or df.schema
        if self._cluster_by:
            df = df.sortWithinPartitions(self._cluster_by)
        with self.versions.new(kind) as folder:
            df.write.partitionBy(*partition_by).parquet(
                folder, compression=PARQUET_CODEC
            )
        return folder

    def _scan(self, *folders: str) -> DataFrame:
        reader = self._spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *folders
        )

    def _unchanged(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Return rows with no matching change. Rows outside the changes' range skip the join."""
        if self._cluster_by not in self.keys:
            return snapshot.join(changes, self.keys, "left_anti")
        low, high = changes.agg(
            F.min(self._cluster_by), F.max(self._cluster_by)
        ).first()
        is_in_range = col(self._cluster_by).between(low, high)
        unchanged_in_range = snapshot.where(is_in_range).join(
            changes, self.keys, "left_anti"
        )
        return snapshot.where(~is_in_range.eqNullSafe(True)).unionByName(
            unchanged_in_range
        )

    def _newest_changes(self, change_sets: Sequence[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        value_cols = [name for name in change_sets[0].columns if name not in self.keys]
        versioned_dfs = [
            df.withColumn("_version", lit(n)) for n, df in enumerate(change_sets)
        ]
        latest_values = [max_by(name, "_version").alias(name) for name in value_cols]
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self.keys)
            .agg(*latest_values)
        )
