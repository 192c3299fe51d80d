"""Ingest files from the drop source into the raw zone.

Content is stored in chunks keyed by source path, so files with the same name can't overwrite each
other and no content is shuffled. The manifest assigns each landed file a name that is unique within
its file type.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.paths import unique_name
from spokehouse.operators.routing import (
    DEFAULT_RULES,
    FileRules,
    record_format,
    route_files,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.documents import UNREADABLE_FILE_ERROR
from spokehouse.sources.drop_folder import split_into_chunks, read_chunks
from spokehouse.sources.stores import list_files
from spokehouse.warehouse import Warehouse

# Source of dropped files: a directory, or a DataFrame of ``path``, ``modified_at`` and ``content``.
DropSource = str | os.PathLike | DataFrame


def list_dropped_files(spark: SparkSession, drop: DropSource) -> DataFrame:
    """Return one row per dropped file. Directories are listed without opening any files."""
    return drop if isinstance(drop, DataFrame) else list_files(spark, os.fspath(drop))


def read_routed_chunks(
    drop: DropSource, files_df: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Read and route the chunks of ``files_df``, a subset of :func:`list_dropped_files` rows."""
    chunk_args = record_format(F.col("path"), rules), rules.chunk_bytes
    if isinstance(drop, DataFrame):
        return route_files(split_into_chunks(files_df, *chunk_args), rules)
    return route_files(read_chunks(os.fspath(drop), files_df, *chunk_args), rules)


def land_files(
    warehouse: Warehouse, drop: DropSource, rules: FileRules = DEFAULT_RULES
) -> None:
    """Overwrite the raw zone with the dropped files.

    When file names collide, the first file by path keeps its name. An unreadable file is stored as
    a row without content so that downstream jobs can account for it.
    """
    warehouse.raw_files().replace(
        read_routed_chunks(drop, list_dropped_files(warehouse.spark, drop), rules)
    )
    files_df = _file_metadata(warehouse.raw_files().read())
    first_paths_df = (
        files_df.where(F.col("size_bytes").isNotNull())
        .groupBy("file_name")
        .agg(F.min("path").alias("path"))
        .select("path", F.lit(True).alias("is_first"))
    )
    manifest_df = _build_manifest(
        files_df.join(first_paths_df, "path", "left"), F.col("is_first").isNull()
    )
    failed_df = files_df.where(F.col("size_bytes").isNull())
    rejects_df = failed_df.select("path", F.lit(UNREADABLE_FILE_ERROR).alias("reason"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.manifest().replace(manifest_df),
        lambda: warehouse.rejects("dropped_files").replace(rejects_df),
    )


def land_file_batch(warehouse: Warehouse, routed_df: DataFrame, batch_id: str) -> None:
    """Idempotently append a batch of :func:`read_routed_chunks` output to the raw zone.

    Every file name gets a suffix so that names don't depend on arrival order.
    """
    warehouse.raw_files().append_small(routed_df, batch_id)
    files_df = _file_metadata(warehouse.raw_files().read_batch(batch_id))
    warehouse.manifest().append_small(
        _build_manifest(files_df, renamed=F.lit(True)), batch_id
    )


def _file_metadata(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.where(F.col("offset") == 0).drop("content", "header")


def _build_manifest(files_df: DataFrame, renamed: Column) -> DataFrame:
    is_landed = F.col("size_bytes").isNotNull()
    landed_name = F.when(renamed, unique_name(F.col("path"))).otherwise(
        F.col("file_name")
    )
    return files_df.withColumns(
        {
            "status": F.when(is_landed, "landed").otherwise("failed"),
            "landed_name": F.when(is_landed, landed_name),
            "renamed": F.when(is_landed, renamed),
        }
    )
