"""An append-only, merge-on-read table maintained by a streaming query."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from safralake.sources.sinks import is_published, publish_table
from safralake.storage import list_child_names, get_dir_size_bytes

# Estimated cost of opening one more small batch, expressed as the equivalent bytes read.
_OPEN_COST_BYTES = 4 << 20


@dataclass(frozen=True)
class BatchLog:
    """A log of numbered batches that ``resolve`` merges into the current state on read.

    ``resolve`` is a per-key aggregation, such as a sum or maximum, that must be safe to apply to
    any subset of the rows first. Batch ``n`` is published atomically as ``since=<m>/batch=<n>``,
    at a cost proportional to its own size. Once there are ``min_batches`` batches and the later
    ones cost more to read than the first, the next append compacts all rows into a new ``since``
    directory. Only the latest such directory is read; set a retention policy for the older ones.
    Nothing is moved or rewritten in place, so concurrent readers are unaffected.
    """

    spark: SparkSession
    path: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]
    min_batches: int = 16

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch. A replay of the last batch, e.g. after a restart, is skipped."""
        batch_paths = self._current_batches()
        if batch_paths and batch_paths[-1].endswith(f"/batch={batch_id}"):
            return
        df = df.select(*self.schema.names)
        since_dir = f"{self.path}/since={batch_id}"
        if self._is_scattered(batch_paths):
            df = df.union(
                df.sparkSession.read.schema(self.schema).parquet(*batch_paths)
            )
        elif batch_paths:
            since_dir = batch_paths[0].rpartition("/")[0]
        publish_table(self._resolved(df), f"{since_dir}/batch={batch_id}")

    def read(self) -> DataFrame:
        """Return the current state. Filters on the key columns are pushed down to the file scan."""
        batch_paths = self._current_batches()
        df = self.spark.read.schema(self.schema).parquet(*batch_paths)
        return self._resolved(df) if len(batch_paths) > 1 else df

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self.resolve(df).select(*self.schema.names)

    def _current_batches(self) -> list[str]:
        for base_batch_id in reversed(self._numbers(self.path, "since")):
            since_dir = f"{self.path}/since={base_batch_id}"
            if is_published(self.spark, f"{since_dir}/batch={base_batch_id}"):
                return [
                    f"{since_dir}/batch={batch_id}"
                    for batch_id in self._numbers(since_dir, "batch")
                ]
        return []

    def _numbers(self, directory: str, partition_key: str) -> list[int]:
        names = [
            name
            for name in list_child_names(self.spark, directory)
            if name[0] not in "._"
        ]
        if not all(name.startswith(f"{partition_key}=") for name in names):
            raise FileExistsError(f"{directory} holds files that are not this table")
        return sorted(int(name.partition("=")[2]) for name in names)

    def _is_scattered(self, batch_paths: list[str]) -> bool:
        if len(batch_paths) < self.min_batches:
            return False
        total_bytes = get_dir_size_bytes(self.spark, batch_paths[0].rpartition("/")[0])
        return total_bytes + _OPEN_COST_BYTES * len(
            batch_paths
        ) > 2 * get_dir_size_bytes(self.spark, batch_paths[0])
