"""File-backed tables with atomic, idempotent writes.

Spark's overwrite mode deletes existing data before writing, and its append mode duplicates rows
when a job is rerun. Here every write goes to a new directory, called a *load*, which is committed
once Spark writes its ``_SUCCESS`` marker::

    fact_sales/table_load=000001-replace-5f1c09aa/order_year=2023/...
    fact_sales/table_load=000002-append-0b77e3d2-june/order_year=2023/...

Readers never see partial writes, a table can be overwritten by a query that reads from it, and
writes are idempotent per batch name. Files are never deleted. Only one application may write to a
table at a time.
"""

from __future__ import annotations

import math
import re
import secrets
from collections.abc import Iterable, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from spokehouse.sources.folders import Folder

MAX_SMALL_LOADS = 16

_SMALL_LOAD_BYTES = 1024**3
_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_LOAD_COLUMN = "table_load"
_LOAD_NAME_PATTERN = rf"(\d+)-(replace|rewrite|append|patch|since\d+)-[0-9a-f]{{8}}(?:-({_BATCH_NAME_PATTERN}))?"
_LOAD_FOLDER_PATTERN = re.compile(f"{_LOAD_COLUMN}={_LOAD_NAME_PATTERN}")

# The CSV options let commas, quotes, newlines and leading/trailing whitespace round-trip.
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class Load(NamedTuple):
    """Metadata for a single write, parsed from its directory name."""

    number: int
    name: str
    mode: str
    batch: str | None

    @property
    def first(self) -> int:
        """The earliest load number compacted into this load, or its own number if there is none."""
        return (
            int(self.mode.removeprefix("since"))
            if "since" in self.mode
            else self.number
        )


class Table:
    """A table stored in a directory.

    Rows are cast to the declared ``schema``, which must list partition columns last. If no schema
    is declared, the table uses the schema of the written DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = tuple(partition_by)
        self._format = file_format
        self._folder = Folder(spark, path)
        # Committed loads are immutable, so their metadata is safe to cache.
        self._finished: set[str] = set()
        self._empty: set[str] = set()
        self._contents: dict[str, set[str]] = {}
        self._sizes: dict[str, int] = {}
        self._written: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed load, even an empty one."""
        return bool(self.loads())

    def loads(self) -> list[Load]:
        """Return the committed loads from the last replace onward, oldest first."""
        committed = []
        for load in reversed(self._attempts()):
            if load.name in self._finished or self._folder.holds(
                f"{load.name}/_SUCCESS"
            ):
                self._finished.add(load.name)
                committed.append(load)
                if load.mode == "replace":
                    break
        return committed[::-1]

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [load.batch for load in self.loads() if load.batch]

    def read(self, parts: Iterable[int] | None = None) -> DataFrame:
        """Read an immutable snapshot, optionally pruned to the top-level partitions ``parts``."""
        return self._scan(self.loads(), parts).drop(_LOAD_COLUMN)

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows of a single load."""
        return self._scan([load]).drop(_LOAD_COLUMN)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written by ``batch``."""
        return self._scan([load for load in self.loads() if load.batch == batch]).drop(
            _LOAD_COLUMN
        )

    def read_before(self, batch: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Read the snapshot preceding ``batch``, whether or not that batch has been committed."""
        prior_loads = takewhile(lambda load: load.batch != batch, self.loads())
        return self._scan(list(prior_loads), parts).drop(_LOAD_COLUMN)

    def read_with_batch(self) -> DataFrame:
        """Read the table with a ``batch`` column naming the batch that wrote each row."""
        batch_col = F.nullif(
            F.regexp_extract(_LOAD_COLUMN, _LOAD_NAME_PATTERN, 3), F.lit("")
        )
        df = self._scan(self.loads())
        # Partition discovery derives the load column from file paths, so an empty table lacks it.
        batch_col = (
            batch_col if _LOAD_COLUMN in df.columns else F.lit(None).cast("string")
        )
        return df.withColumn("batch", batch_col).drop(_LOAD_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and reset its batch history."""
        self._write(df, "replace", None)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append ``df``, skipping the write if ``batch`` is already committed."""
        self._write(df, "append", batch)

    def append_small(self, df: DataFrame, batch: str) -> None:
        """Append a micro-batch like :meth:`append`, auto-compacting earlier small loads.

        Compaction is size-tiered, so a row is rewritten only a few times, and never again once
        its load is large. After compaction, only the latest batch can be read individually.
        """
        loads = self.loads()
        if len(loads) >= MAX_SMALL_LOADS and all(load.batch != batch for load in loads):
            live_folders = set(self._live_folders(loads))
            newest_first = (
                load for load in reversed(loads) if load.name in live_folders
            )
            small_loads = list(
                takewhile(
                    lambda load: self._size(load) < _SMALL_LOAD_BYTES, newest_first
                )
            )
            if len(small_loads) >= MAX_SMALL_LOADS:
                sizes = [*map(self._size, small_loads)]
                count = MAX_SMALL_LOADS // 2
                while count < len(small_loads) and sizes[count] <= sum(sizes[:count]):
                    count += 1
                compacted_df = self._scan(small_loads[:count][::-1]).drop(_LOAD_COLUMN)
                mode = f"since{small_loads[count - 1].first}"
                self._write(
                    compacted_df.hint("rebalance", *self.partition_by), mode, None
                )
        self.append(df, batch)

    def patch(self, df: DataFrame, batch: str | None = None) -> None:
        """Overwrite the top-level partitions present in ``df``. Idempotent per ``batch``.

        An unpartitioned table is treated as a single partition.
        """
        self._write(df, "patch" if self.partition_by else "rewrite", batch)

    def compact(self) -> None:
        """Compact the table into a single load, preserving its batch history."""
        self._write(self.read().hint("rebalance", *self.partition_by), "rewrite", None)

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(self.read().limit(0))
        # With a declared schema, the empty load needs no scan and Spark can optimize joins away.
        if self.schema:
            self._empty.add(self.loads()[-1].name)

    def superseded(self) -> list[str]:
        """Return the paths the table no longer references, for a retention job to delete."""
        loads = self.loads()
        if not loads:
            return []
        past_attempts = (
            load for load in self._attempts() if load.number <= loads[-1].number
        )
        unreferenced = {load.name for load in past_attempts if load not in loads}
        # Keep an overwritten load's directory, since it records that its batch was committed.
        live_folders = set(self._live_folders(loads))
        for load in loads:
            if load.name not in live_folders:
                unreferenced |= {
                    f"{load.name}/{part}" for part in self._parts(load)
                } - live_folders
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def _attempts(self) -> list[Load]:
        """Return all loads, committed or not, oldest first."""
        matches = filter(
            None, map(_LOAD_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return sorted(
            Load(int(match[1]), match[0], match[2], match[3]) for match in matches
        )

    def _scan(
        self, loads: Sequence[Load], parts: Iterable[int] | None = None
    ) -> DataFrame:
        loads = [load for load in loads if load.name not in self._empty]
        partition_filter = (
            None
            if parts is None
            else {f"{self.partition_by[0]}={part}" for part in parts}
        )
        folders = [
            f"{self.path}/{name}"
            for name in self._live_folders(loads, partition_filter)
        ]
        if not folders:
            if self.schema is None:
                raise FileNotFoundError(f"No table at {self.path}")
            columns = (_cast_sql("NULL", field) for field in self.schema)
            return self.spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")
        schema = self.schema or self._written.get(loads[-1].name)
        reader = self.spark.read.options(
            basePath=self.path, **_FORMAT_OPTIONS[self._format]
        )
        if self._format == "csv":
            # A sentinel nullValue keeps "" an empty string, while unquoted empty fields stay null.
            reader = reader.option("nullValue", secrets.token_hex())
        return reader.load(folders, self._format, schema)

    def _write(self, df: DataFrame, mode: str, batch: str | None) -> None:
        if batch is not None and not re.fullmatch(_BATCH_NAME_PATTERN, batch):
            raise ValueError(
                f"A batch name holds only letters, digits, '_', '.', '-': {batch!r}"
            )
        loads = self.loads()
        if batch and any(load.batch == batch for load in loads):
            return
        number = loads[-1].number + 1 if loads else 1
        name = f"{_LOAD_COLUMN}={number:06d}-{mode}-{secrets.token_hex(4)}"
        name += f"-{batch}" if batch else ""
        if self.schema:
            df = df.selectExpr(
                *(_cast_sql(f"`{field.name}`", field) for field in self.schema)
            )
        writer = df.write.options(**_FORMAT_OPTIONS[self._format])
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            f"{self.path}/{name}", self._format, partitionBy=list(self.partition_by)
        )
        self._written[name] = df.schema

    def _live_folders(
        self, loads: Sequence[Load], partition_filter: set[str] | None = None
    ) -> list[str]:
        """Return the directories not superseded by a later load, with optional partition pruning."""
        folders: list[str] = []
        overwritten: set[str] = set()
        compacted_from = math.inf
        for load in reversed(loads):
            if load.number >= compacted_from:
                continue
            compacted_from = load.first
            if overwritten or partition_filter is not None:
                parts = (
                    self._parts(load)
                    if partition_filter is None
                    else self._parts(load) & partition_filter
                )
                folders += [f"{load.name}/{part}" for part in parts - overwritten]
            else:
                folders.append(load.name)
            if load.mode == "rewrite":
                break
            if load.mode == "patch":
                overwritten |= self._parts(load)
        return sorted(folders)

    def _parts(self, load: Load) -> set[str]:
        """Return a load's top-level partitions, or its data files if the table is unpartitioned."""
        if load.name not in self._contents:
            names = self._folder.names(load.name)
            self._contents[load.name] = {name for name in names if name[0] not in "._"}
        return self._contents[load.name]

    def _size(self, load: Load) -> int:
        if load.name not in self._sizes:
            self._sizes[load.name] = self._folder.size(load.name)
        return self._sizes[load.name]


def _cast_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
