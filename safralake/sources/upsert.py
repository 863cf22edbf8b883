"""Upserts into a partitioned Parquet table."""

import json
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from safralake.session import run_together
from safralake.sources.sinks import write_table
from safralake.storage import (
    list_child_names,
    exists,
    make_unique_path,
    read_text_file,
    rename,
    write_text_atomic,
)

_MAX_PARALLEL_MOVES = 16
_MAX_DIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class UpsertTable:
    """A plain Parquet table in which a merge rewrites only the affected partitions, once each.

    ``partitions`` maps each partition column to the SQL expression that derives it, such as the
    row's month. Values must be non-null numbers, or strings of letters, digits and ``_``. Replaced
    partitions are moved under ``_superseded`` and never deleted here; set a retention policy on
    that directory. Concurrent writers are not supported. For small, frequent changes use a
    ``BatchLog`` instead.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Mapping[str, str]

    def create_if_absent(self) -> "UpsertTable":
        """Record the schema and partition spec, or validate them against the existing table."""
        layout_path = f"{self.path}/_layout.json"
        layout = {"columns": self.schema.simpleString(), **self.partitions}
        if not exists(self.spark, layout_path):
            if any(
                not name.startswith("_")
                for name in list_child_names(self.spark, self.path)
            ):
                raise FileExistsError(
                    f"{self.path} holds files that are not this table"
                )
            write_text_atomic(self.spark, layout_path, json.dumps(layout))
        elif json.loads(read_text_file(self.spark, layout_path)) != layout:
            raise ValueError(
                f"{self.path} holds a table of another layout than {layout}"
            )
        return self

    def with_partitions(self, df: DataFrame) -> DataFrame:
        """Add the partition columns, cast to string."""
        partition_exprs = self.partitions.items()
        return df.withColumns(
            {name: F.expr(expr).cast("string") for name, expr in partition_exprs}
        )

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Return the distinct partitions of ``df``, written out so Spark has size statistics."""
        partitions_df = self.with_partitions(df).select(*self.partitions).distinct()
        return write_table(partitions_df, make_unique_path(self.spark, "partitions"))

    def scan(self) -> DataFrame:
        """Read all rows with their partition columns; filters on those columns prune the scan."""
        self._finish_merges()
        partition_fields = [StructField(name, StringType()) for name in self.partitions]
        return self.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        ).parquet(self.path)

    def read(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions using dynamic partition pruning."""
        df = self.scan()
        partition_cols = list(self.partitions)
        if partitions_df is not None:
            # Dynamic partition pruning needs a filter on the other side; this one is always true.
            df = df.join(
                partitions_df.filter(col(partition_cols[0]) > ""),
                partition_cols,
                "left_semi",
            )
        return df.select(*self.schema.names)

    def merge(
        self, scope_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that ``scope_df`` maps to with ``merge_fn(existing rows)``.

        ``merge_fn`` must be idempotent so that a merge can be safely retried.
        """
        affected_partitions_df = self.partitions_of(scope_df)
        merged_df = self.with_partitions(merge_fn(self.read(affected_partitions_df)))
        self.replace(
            affected_partitions_df, merged_df.hint("rebalance", *self.partitions)
        )

    def replace(self, partitions_df: DataFrame, df: DataFrame) -> None:
        """Overwrite the partitions in ``partitions_df`` with ``df``; both need partition columns.

        New partitions are written to a staging directory and moved into place in parallel. An
        interrupted merge is completed before the table is used again.
        """
        self._finish_merges()
        merge_dir = f"{self.path}/_merges/{uuid.uuid4().hex}"
        partition_cols = list(self.partitions)
        partition_dir_expr = " || '/' || ".join(
            f"'{name}=' || {name}" for name in partition_cols
        )
        data_writer = df.select(*self.schema.names, *partition_cols).write.partitionBy(
            *partition_cols
        )
        manifest_writer = partitions_df.selectExpr(partition_dir_expr).distinct().write
        writes = [
            partial(data_writer.parquet, f"{merge_dir}/new"),
            partial(manifest_writer.text, f"{merge_dir}/folders"),
        ]
        run_together(self.spark, writes)
        write_text_atomic(self.spark, f"{merge_dir}/_READY", "")
        self._finish_merges()

    def _finish_merges(self) -> None:
        for merge_id in list_child_names(self.spark, f"{self.path}/_merges"):
            merge_dir = f"{self.path}/_merges/{merge_id}"
            if exists(self.spark, f"{merge_dir}/_READY"):
                if not exists(self.spark, f"{merge_dir}/_CLEARED"):
                    self._move_folders(merge_dir, self.path, f"{merge_dir}/old")
                    write_text_atomic(self.spark, f"{merge_dir}/_CLEARED", "")
                self._move_folders(merge_dir, f"{merge_dir}/new", self.path)
                rename(self.spark, merge_dir, f"{self.path}/_superseded/{merge_id}")

    def _move_folders(self, merge_dir: str, source_dir: str, target_dir: str) -> None:
        """Move the partitions in a merge's manifest that are still under ``source_dir``."""

        def move_partition(partition_dir: str) -> None:
            if exists(self.spark, f"{source_dir}/{partition_dir}"):
                rename(
                    self.spark,
                    f"{source_dir}/{partition_dir}",
                    f"{target_dir}/{partition_dir}",
                )

        manifest_rows = self.spark.read.text(f"{merge_dir}/folders").toLocalIterator()
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            for batch in batched(
                (row.value for row in manifest_rows), _MAX_DIRS_PER_BATCH
            ):
                list(pool.map(move_partition, batch))
