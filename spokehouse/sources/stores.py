"""List, read and write raw files on the executors.

Spark's built-in file sources list on the driver, skip names that start with a dot or an
underscore, and only read binary files whole. Arrow's file systems have none of these limitations.
"""

from __future__ import annotations

import math
import re
import sys
import uuid
from collections.abc import Iterator, Mapping
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.session import stored
from spokehouse.sources.folders import Folder

_ENTRIES_PER_TASK = 1000
_COPIES_PER_TASK = 4
_BYTES_PER_TASK = 128 * 1024 * 1024
_ENTRY_SCHEMA = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to an Arrow file system and a path within it."""
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return filesystem, path.rstrip("/")


def is_arrow_accessible(uri: str) -> bool:
    """Return whether Arrow can find this file.

    Arrow supports fewer storage backends than Spark and doesn't use Spark's configuration.
    """
    try:
        filesystem, path = resolve_filesystem(uri)
        return filesystem.get_file_info(path).is_file
    except (OSError, pa.ArrowException):
        return False


def copy_files(
    spark: SparkSession, sources: Mapping[str, str], target_dir: str
) -> None:
    """Copy files to ``target_dir`` on the executors. ``sources`` maps target names to URIs."""
    target_uri = Folder(spark, target_dir).uri()

    def copy_partition(partition: Iterator[tuple[str, str]]) -> None:
        target_fs, base_path = resolve_filesystem(target_uri)
        for name, source_uri in partition:
            source_fs, source_path = resolve_filesystem(source_uri)
            # Use a hidden temp file so that failed or duplicate tasks never expose partial output.
            temp_path = f"{base_path}/.{uuid.uuid4().hex}"
            fs.copy_files(
                source_path,
                temp_path,
                source_filesystem=source_fs,
                destination_filesystem=target_fs,
            )
            target_fs.move(temp_path, f"{base_path}/{name}")

    num_partitions = math.ceil(len(sources) / _COPIES_PER_TASK)
    spark.sparkContext.parallelize([*sources.items()], num_partitions).foreachPartition(
        copy_partition
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with relative ``path``, ``modified_at`` (UTC) and ``size_bytes``.

    Executors traverse the tree breadth-first without opening any files. The listing is
    materialized, so later changes to the directory don't affect it.
    """
    root = Folder(spark, str(folder))
    if not root.holds(""):
        raise FileNotFoundError(f"No folder at {folder}")
    uri = root.uri()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                selector = fs.FileSelector(f"{base_path}/{path}", allow_not_found=True)
                entries = filesystem.get_file_info(selector)
                mtimes_us = [(entry.mtime_ns or 0) // 1000 for entry in entries]
                columns = {
                    "path": pa.array(
                        [e.path[len(base_path) + 1 :] for e in entries], pa.string()
                    ),
                    "modified_at": pa.array(mtimes_us, pa.timestamp("us")),
                    "size_bytes": pa.array([e.size for e in entries], pa.int64()),
                    "is_folder": pa.array(
                        [e.type.name == "Directory" for e in entries], "bool"
                    ),
                }
                yield pa.record_batch(columns)

    parallelism = spark.sparkContext.defaultParallelism
    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        level_dfs.append(
            stored(folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA), "listing")
        )
        folders_df = level_dfs[-1].where("is_folder").select("path")
        if not (folder_count := folders_df.count()):
            return (
                reduce(DataFrame.union, level_dfs)
                .where("not is_folder")
                .drop("is_folder")
            )
        folders_df = folders_df.repartition(
            max(min(folder_count, parallelism), folder_count // _ENTRIES_PER_TASK)
        )


def repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on file count, total size and default parallelism."""
    file_count, total_bytes = listing_df.agg(
        F.count("*"), F.zeroifnull(F.sum("size_bytes"))
    ).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, total_bytes // _BYTES_PER_TASK, file_count // _ENTRIES_PER_TASK
    )
    return listing_df.repartition(max(min(file_count, num_partitions), 1))
