"""Publish the star schema and staged summaries for consumers that don't use this library."""

from __future__ import annotations

import os
import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans.phases import run_phases
from spokehouse.schemas import STAGED_CSV, STAR_TABLES
from spokehouse.session import run_concurrently
from spokehouse.sources.database import Database
from spokehouse.sources.folders import Folder
from spokehouse.sources.stores import is_arrow_accessible, copy_files
from spokehouse.warehouse import Warehouse


def publish_warehouse(
    warehouse: Warehouse, target: Database | str | os.PathLike
) -> None:
    """Overwrite the 16 tables in a SQL database, or in a folder with one Parquet dataset each.

    Dimensions are published first to preserve referential integrity. Other tables in the target
    are not modified. A failed write raises ``PhaseFailed``, and the job is safe to rerun.
    """
    if isinstance(target, Database):
        write_fn = partial(target.write, mode="overwrite")
    else:
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_fn = partial(
            _publish_parquet_table, warehouse.spark, os.fspath(target), run_id
        )

    def publish_tables(names: list[str]) -> None:
        writes = (partial(write_fn, _rows(warehouse, name), name) for name in names)
        run_concurrently(warehouse.spark, *writes)

    groups = {
        "dimensions": [name for name in STAR_TABLES if name.startswith("dim_")],
        "facts and summaries": [
            n for n in (*STAR_TABLES, *STAGED_CSV) if not n.startswith("dim_")
        ],
    }
    phases = {
        f"publish the {group}": partial(publish_tables, names)
        for group, names in groups.items()
    }
    run_phases(warehouse.spark, phases)


def _rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table without partition columns, so it matches a direct copy of its data files."""
    if name in STAR_TABLES:
        return warehouse.read(name).drop(*STAR_TABLES[name].partition_by)
    staging_table = warehouse.staging(name)
    return (
        staging_table if staging_table.exists() else warehouse.staged_csv(name)
    ).read()


def _publish_parquet_table(
    spark: SparkSession, folder: str, run: str, rows: DataFrame, name: str
) -> None:
    """Write to a temporary path and swap it in, so a failure leaves the previous version intact.

    The previous version is archived under ``_earlier`` for rollback or cleanup by a retention job.
    """
    target = Folder(spark, folder)
    temp_path = f"_drafts/{run}/{name}"
    _copy_table(rows, Folder(spark, f"{folder}/{temp_path}"))
    if target.holds(name):
        target.move(name, f"_earlier/{run}/{name}")
    target.move(temp_path, name)


def _copy_table(rows: DataFrame, temp_dir: Folder) -> None:
    """Copy a table's data files directly to avoid decoding and re-encoding every row.

    Falls back to a Spark write if there are no Parquet files or either path is only accessible
    through Spark.
    """
    files = sorted(file for file in rows.inputFiles() if file.endswith(".parquet"))
    temp_dir.touch("_SUCCESS")
    if (
        files
        and is_arrow_accessible(files[0])
        and is_arrow_accessible(f"{temp_dir.uri()}/_SUCCESS")
    ):
        # Use unique file names so readers can't mix files from different published versions.
        part_files = {
            f"part-{i:05}-{uuid.uuid4()}.parquet": file for i, file in enumerate(files)
        }
        copy_files(rows.sparkSession, part_files, temp_dir.path)
    else:
        rows.write.parquet(temp_dir.path, mode="append")
