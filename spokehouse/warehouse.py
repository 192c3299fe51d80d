"""Warehouse storage layout and table access."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import (
    KEY_USAGE,
    MANIFEST,
    RAW_FILES,
    SALES_KEY_USAGE,
    STAGED_CSV,
    STAR_TABLES,
)
from spokehouse.session import scratch_path
from spokehouse.sources.folders import Folder
from spokehouse.sources.tables import Table

_TABLE_AREAS = ("raw", "staging", "csv", "star", "running", "rejects", "metrics")


class Warehouse:
    """A catalog of the tables under one root directory, on any file system Spark can write to.

    ========  ===============================================================
    raw       ingested files, byte for byte, and their manifest
    staging   copies of source tables, parsed files and their summaries
    csv       the summaries as CSV, used to load the star schema
    star      nine dimension tables and four fact tables
    running   tables updated incrementally by batch deliveries and streams
    rejects   rejected rows and files, each with a ``reason``
    metrics   model evaluation metrics on held-out data
    streams   streaming query checkpoints
    ========  ===============================================================
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        # Fact tables are loaded concurrently and all share the date dimension.
        self.calendar_lock = threading.Lock()
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a dimension or fact table of the star schema."""
        table_spec = STAR_TABLES[name]
        return self._open(f"star/{name}", table_spec.schema, table_spec.partition_by)

    def read(self, name: str) -> DataFrame:
        """Read a dimension or fact table."""
        return self.table(name).read()

    def raw_files(self) -> Table:
        """Return the table of raw file chunks. Each domain reads only its own partitions."""
        return self._open("raw/files", RAW_FILES, ("file_type", "domain", "chunked"))

    def manifest(self) -> Table:
        """Return the table that records each file's ingestion status."""
        return self._open("raw/manifest", MANIFEST)

    def staging(self, name: str) -> Table:
        """Return a staging table, whose schema is inferred from the staged data.

        Only the sales key counts declare a schema, to keep unknown keys in their own partition.
        """
        if name == SALES_KEY_USAGE:
            return self._open(f"staging/{name}", KEY_USAGE, ("known",))
        return self._open(f"staging/{name}")

    def staged_csv(self, name: str) -> Table:
        """Return one of the three summary tables, stored as CSV with a header row."""
        return self._open(f"csv/{name}", STAGED_CSV[name], file_format="csv")

    def running(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return an incrementally updated table."""
        return self._open(f"running/{name}", schema, partition_by)

    def rejects(self, name: str) -> Table:
        """Return the table of rows or files rejected by a job step."""
        return self._open(f"rejects/{name}")

    def metrics(self, name: str) -> Table:
        """Return the table holding a model's evaluation history."""
        return self._open(f"metrics/{name}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/streams/{name}"

    def names_in(self, area: str) -> list[str]:
        """List the table names in a warehouse area, such as ``staging``."""
        return sorted(Folder(self.spark, self.root).names(area))

    def batch_tables(self) -> list[Table]:
        """Return the star schema tables and all other tables written by the batch jobs."""
        other_tables = [
            self.raw_files(),
            self.manifest(),
            *map(self.staged_csv, STAGED_CSV),
            *map(self.staging, self.names_in("staging")),
            *map(self.rejects, self.names_in("rejects")),
        ]
        return [
            *map(self.table, STAR_TABLES),
            *(table for table in other_tables if table.exists()),
        ]

    def superseded(self) -> list[str]:
        """Return the paths no longer referenced by any table. Deletion is left to the caller."""
        relative_paths = (
            f"{area}/{name}" for area in _TABLE_AREAS for name in self.names_in(area)
        )
        tables = (
            Table(self.spark, f"{self.root}/{relative_path}")
            for relative_path in relative_paths
        )
        return [path for table in tables for path in table.superseded()]

    def _open(
        self,
        relative_path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> Table:
        if relative_path not in self._tables:
            table = Table(
                self.spark,
                f"{self.root}/{relative_path}",
                schema,
                partition_by,
                file_format,
            )
            self._tables.setdefault(relative_path, table)
        return self._tables[relative_path]
