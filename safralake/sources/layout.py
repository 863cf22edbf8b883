"""Partitioned and bucketed table layouts, for partition pruning and shuffle-free joins.

Spark only gets bucketing metadata from its catalog. The tables registered here are external, so
the catalog references the files without owning them.
"""

import hashlib
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from safralake.functions.columns import sql_literal
from safralake.sources.sinks import read_table
from safralake.storage import get_qualified_path

INTERNAL_DATABASE = "safralake"

_TABLE_OPEN_LOCK = threading.Lock()


@dataclass(frozen=True)
class PartitionLayout:
    """A table layout partitioned by the ``folders`` columns and hash-bucketed by ``bucket_key``."""

    folders: tuple[str, ...] = ()
    bucket_key: str | None = None
    buckets: int = 1

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so each bucket is written as one file per partition."""
        return df.repartition(self.buckets, self.bucket_key) if self.bucket_key else df

    def write(self, df: DataFrame, path: str) -> None:
        """Write the output of :meth:`arrange` as Parquet to a path that does not exist yet."""
        spark = df.sparkSession
        writer = df.write.partitionBy(*self.folders)
        if not self.bucket_key:
            writer.parquet(path)
            return
        staging_table = f"{INTERNAL_DATABASE}.draft_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {INTERNAL_DATABASE}")
        writer = writer.bucketBy(self.buckets, self.bucket_key).sortBy(self.bucket_key)
        writer.saveAsTable(
            staging_table, "parquet", path=get_qualified_path(spark, path)
        )
        spark.sql(f"DROP TABLE {staging_table}")

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a table written with this layout. The table must not change afterwards."""
        if not self.bucket_key:
            return read_table(spark, path, schema)
        path_hash = hashlib.sha256(
            get_qualified_path(spark, path).encode()
        ).hexdigest()[:16]
        table_name = f"stored_{path_hash}"
        with _TABLE_OPEN_LOCK:
            if spark.catalog.tableExists(f"{INTERNAL_DATABASE}.{table_name}"):
                spark.catalog.refreshTable(f"{INTERNAL_DATABASE}.{table_name}")
            else:
                self.register(
                    spark, INTERNAL_DATABASE, table_name, [schema.toDDL()], path
                )
        return spark.table(f"{INTERNAL_DATABASE}.{table_name}").select(*schema.names)

    def register(
        self,
        spark: SparkSession,
        database: str,
        table: str,
        columns: Sequence[str],
        path: str,
    ) -> None:
        """Create or replace the external table ``<database>.<table>`` over ``path``."""
        target_table = f"`{database}`.{table}"
        staging_table = f"`{database}`.draft_{uuid.uuid4().hex}"
        table_exists = spark.catalog.tableExists(target_table)
        if (
            table_exists
            and spark.catalog.getTable(target_table).tableType != "EXTERNAL"
        ):
            raise FileExistsError(f"{target_table} owns its data, and is not replaced")
        clauses = [f"({', '.join(columns)}) USING parquet"]
        if self.folders:
            clauses.append(f"PARTITIONED BY ({', '.join(self.folders)})")
        if key := self.bucket_key:
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        clauses.append(f"LOCATION {sql_literal(get_qualified_path(spark, path))}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # The table appears empty until its partitions are recovered, so use a staging name first.
        spark.sql(f"CREATE TABLE {staging_table} {' '.join(clauses)}")
        if self.folders:
            spark.catalog.recoverPartitions(staging_table)
        if table_exists:
            spark.sql(f"DROP TABLE {target_table}")
        spark.sql(f"ALTER TABLE {staging_table} RENAME TO {target_table}")
