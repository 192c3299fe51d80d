"""Read source tables stored in one directory as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import SOURCE_TABLES
from spokehouse.sources.folders import Folder

# Tasks below the minimum aren't worth the overhead; Spark already splits scans by row group.
_MIN_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


class ParquetSource:
    """Reader for a directory of source tables, each a Parquet file or directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, str] = SOURCE_TABLES,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._schemas = schemas

    def read(self, table_name: str) -> DataFrame:
        """Read a known source table with its declared schema."""
        return self.spark.read.schema(self._schemas[table_name]).parquet(
            self._path(table_name)
        )

    def read_spread(self, table_name: str) -> DataFrame:
        """Like :meth:`read`, but repartition for per-row work that far outweighs a shuffle.

        A table with fewer row groups than the cluster has cores would leave cores idle, so it is
        repartitioned first. Larger tables are never shuffled.
        """
        df = self.read(table_name)
        size_bytes = Folder(self.spark, self._path(table_name)).size()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
        should_repartition = (
            num_partitions > 1 + 2 * size_bytes // _ROW_GROUP_BYTES
            and num_partitions >= 2 * len(df.inputFiles())
        )
        return df.repartition(num_partitions) if should_repartition else df

    def extract(self, table_name: str) -> DataFrame:
        """Read any table, inferring the schema from its Parquet files."""
        if not Folder(self.spark, self.folder).holds(f"{table_name}.parquet"):
            raise FileNotFoundError(f"No source table at {self._path(table_name)}")
        return self.spark.read.parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
