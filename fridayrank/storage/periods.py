"""An unbounded, period-partitioned table whose merges rewrite only the affected partitions."""

from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from fridayrank.frames import literal_frame
from fridayrank.storage.files import PARQUET_CODEC, Files
from fridayrank.storage.versions import VersionStore

_TABLE_KIND = "periods"

# Maps (stored, incoming) to (stored rows that may match an incoming key, remaining stored rows).
Splitter = Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]


class PeriodPartitionedTable:
    """A Parquet table partitioned by an integer calendar ``period``, such as a day.

    ``reduce`` merges rows that share a key, and must be insensitive to row order and duplicates.
    A merge reduces and fully rewrites the affected partitions; others are neither read nor
    written. It writes a new version instead of overwriting, so an interrupted write loses no
    data. Readers use the latest version of each partition.

    Stored rows that ``split`` excludes are copied without a shuffle. Files are sorted by
    ``sort_by`` to improve compression.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        schema: str,
        period: Column,
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        split: Splitter = lambda stored, incoming: (stored, stored.limit(0)),
        sort_by: Sequence[str] = (),
    ):
        self.versions = VersionStore(spark, path)
        self._spark = spark
        self._files = Files(spark, path)
        self._schema, self._reduce = schema, reduce
        self._split, self._sort_by = split, sort_by
        self._period = coalesce(period, lit(0))
        self._listed: tuple[str, dict[int, str]] = "", {}

    def merge(self, df: DataFrame) -> list[int]:
        """Atomically merge ``df`` into the table and return the affected periods."""
        # Collects only one row per calendar period.
        affected_periods = sorted(
            period for (period,) in df.select(self._period).distinct().collect()
        )
        candidates, unaffected = self._split(self.read(affected_periods), df)
        reduced = self._reduce(candidates.unionByName(df))
        merged = reduced.withColumn("period", self._period).hint("rebalance", "period")
        combined = merged.unionByName(unaffected.withColumn("period", self._period))
        sorted_df = combined.sortWithinPartitions("period", *self._sort_by)
        with self.versions.new(_TABLE_KIND) as folder:
            sorted_df.write.partitionBy("period").parquet(
                folder, compression=PARQUET_CODEC
            )
        return affected_periods

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the given periods (all by default) in a single scan."""
        folders = self._folders()
        requested_periods = folders if periods is None else periods
        paths = [folders[period] for period in requested_periods if period in folders]
        if not paths:
            return literal_frame(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def periods(self) -> list[int]:
        return sorted(self._folders())

    def superseded(self) -> list[str]:
        """Return the superseded partition paths, which a retention policy can delete."""
        versions = self.versions.newest_first()
        all_paths = {
            path for version in versions for path in self._partitions(version).values()
        }
        return sorted(all_paths - set(self._folders().values()))

    def _folders(self) -> dict[int, str]:
        """Map each period to its latest path. Listings are cached, as commits are immutable."""
        last_listed, folders = self._listed
        new_versions = list(
            takewhile(
                lambda version: version > last_listed, self.versions.newest_first()
            )
        )
        for version in reversed(new_versions):
            folders = folders | self._partitions(version)
            self._listed = version, folders
        return folders

    def _partitions(self, version: str) -> dict[int, str]:
        if not version.endswith(_TABLE_KIND):
            raise ValueError(
                f"{version} does not hold whole periods; use a new output folder"
            )
        names = self._files.names(version)
        return {
            int(name.removeprefix("period=")): f"{version}/{name}" for name in names
        }
