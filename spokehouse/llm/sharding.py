"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many points (virtual nodes) on a hash ring, and a row maps to the first point at or
after its key's hash. Overflow from a full shard moves clockwise to the next point whose shard has
spare capacity.

Rows are counted per arc between adjacent points, and overflow is routed using those counts, whose
number is bounded by the ring size. Each row's shard and slot are then derived from its rank within
its arc. This takes one shuffle of the rows and uses only DataFrame functions.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spokehouse.functions.expressions import let
from spokehouse.llm.frames import nested_literal, wrap_rows
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

MAX_POINTS = 1 << 18
ROWS_PER_CELL = 1_000_000

_CELL_KEY = ["arc", "single", "strip"]
_ASSIGNMENTS_TYPE = (
    "array<struct<arc int, single boolean, strip bigint, first bigint, rows bigint, "
    "shard int, first_slot bigint, load bigint, stride bigint>>"
)


@dataclass(frozen=True)
class Ring:
    """A hash ring where each shard may exceed the average load by the fraction ``slack``.

    With no slack, shard loads differ by at most one row. More slack and more points reduce
    overflow, so fewer rows move when a shard is added.
    """

    shards: int
    points_per_shard: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.points_per_shard) < 1 or self.slack < 0:
            raise ValueError(f"Not a usable ring: {self}")
        if self.shards * self.points_per_shard > MAX_POINTS:
            raise ValueError(
                f"A ring has at most {MAX_POINTS} points; give each shard fewer."
            )

    def points(self) -> list[tuple[int, int, int]]:
        """Return ``(position, shard, index within shard)`` for each point, in clockwise order."""

        def hash_point(shard: int, index: int) -> int:
            digest = hashlib.blake2b(
                f"{shard}:{index}".encode(), digest_size=8
            ).digest()
            return int.from_bytes(digest, signed=True)

        indices = range(self.points_per_shard)
        return sorted(
            (hash_point(s, i), s, i) for s in range(self.shards) for i in indices
        )

    def capacities(self, num_rows: int) -> list[int]:
        if self.slack:
            return [math.ceil(num_rows * (1 + self.slack) / self.shards)] * self.shards
        return [
            num_rows // self.shards + (shard < num_rows % self.shards)
            for shard in range(self.shards)
        ]


def assign_shards(
    docs: DataFrame, ring: Ring, key: str = "doc_id", rows_per_cell: int = ROWS_PER_CELL
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, numbered consecutively from 0 within the shard.

    Rows with the same ``key``, including null, form a group. Groups are assigned before singleton
    rows, so a group stays in one shard unless groups alone exceed its capacity. A group larger than
    a shard is distributed by ``doc_id``. Slots are permuted, so a group's rows are not consecutive.
    Every row gets a unique slot, including duplicates. The result is independent of partitioning
    unless rows share both key and ``doc_id``; more than ``rows_per_cell`` such rows are salted.
    """
    rows = wrap_rows(
        docs, ["shard", "slot"], key=F.xxhash64(key), own=F.xxhash64("doc_id", F.lit(0))
    )
    keys = stored(rows.drop("row"), "shard-keys")
    points, total_rows = ring.points(), keys.count()
    capacities = ring.capacities(total_rows)
    group_sizes = broadcast_if_small(
        keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    )
    if not (large_groups := group_sizes.where(F.col("size") > rows_per_cell)).isEmpty():
        key_counts = (
            keys.join(large_groups, "key", "left_semi").groupBy("key", "own").count()
        )
        if not (
            hot_keys := broadcast_if_small(
                key_counts.where(F.col("count") > rows_per_cell)
            )
        ).isEmpty():
            rows = _salt_hot_keys(rows, hot_keys)
            keys = rows.drop("row")

    def add_cell_key(df: DataFrame) -> DataFrame:
        group_size = F.coalesce("size", F.lit(1))
        is_oversized = group_size > min(capacities)
        expected_rows = total_rows / len(points) + F.when(is_oversized, 1).otherwise(
            group_size
        )
        cell_cols = {
            "arc": _find_arc(
                F.when(is_oversized & (group_size > 1), F.col("own")).otherwise(
                    F.col("key")
                ),
                ring,
            ),
            "single": is_oversized | (group_size == 1),
            "strip": F.pmod("own", F.ceil(expected_rows / rows_per_cell)),
        }
        return df.join(group_sizes, "key", "left").withColumns(cell_cols)

    cells = (
        add_cell_key(keys).groupBy(*_CELL_KEY).agg(F.count("*").alias("rows")).collect()
    )
    routes = F.inline(
        nested_literal(
            _route_cells_to_shards(cells, points, capacities), _ASSIGNMENTS_TYPE
        )
    )
    assignments = F.broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(routes)
    )
    rank = F.row_number().over(Window.partitionBy(*_CELL_KEY).orderBy("key", "own")) - 1
    return (
        add_cell_key(rows)
        .withColumn("rank", rank)
        .join(assignments, _CELL_KEY)
        .where("rank >= first AND rank < first + rows")
        .withColumn("slot", F.expr("(first_slot + rank - first) * stride % load"))
        .select("row.*", "shard", "slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)


def _salt_hot_keys(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt ``own`` for hot-key rows, and materialize so that every pass sees the same salts."""
    salt = F.when(
        F.col("count").isNotNull(), F.xxhash64(F.monotonically_increasing_id())
    )
    joined = rows.join(hot_keys, ["key", "own"], "left")
    return stored(
        joined.select("row", "key", F.coalesce(salt, "own").alias("own")), "salted"
    )


def _find_arc(position: Column, ring: Ring) -> Column:
    """Return the index of the first ring point at or after ``position``, using binary search."""
    positions = [point[0] for point in ring.points()]
    points = nested_literal(positions, "array<bigint>")
    steps = F.lit(
        [1 << power for power in reversed(range(len(positions).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            is_below_target = F.try_element_at(points, index + step) < target
            return F.when(is_below_target, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return F.coalesce(let(position, binary_search) % len(positions), F.lit(0))


def _route_cells_to_shards(
    cells: Sequence[Row],
    points: Sequence[tuple[int, int, int]],
    capacities: Sequence[int],
) -> list[dict]:
    """Split each cell's rows into rank ranges and assign each range to a shard."""
    loads, assignments = [0] * len(capacities), []

    def assign_range(cell: Row, first_rank: int, point_index: int) -> int:
        shard = points[point_index % len(points)][1]
        if num_rows := min(cell.rows - first_rank, capacities[shard] - loads[shard]):
            assignment = {
                "first": first_rank,
                "rows": num_rows,
                "shard": shard,
                "first_slot": loads[shard],
            }
            assignments.append(cell.asDict() | assignment)
            loads[shard] += num_rows
        return first_rank + num_rows

    # A shard's points are processed in the same order in any ring, so the same arcs tend to overflow.
    cells = sorted(
        cells, key=lambda cell: (cell.single, points[cell.arc][2], cell.arc, cell.strip)
    )
    primary_shard_counts = [assign_range(cell, 0, cell.arc) for cell in cells]
    for cell, num_assigned in zip(cells, primary_shard_counts):
        next_points = count(cell.arc + 1)
        while num_assigned < cell.rows:
            num_assigned = assign_range(cell, num_assigned, next(next_points))

    # A stride coprime to the load visits every slot exactly once.
    strides = [
        next(s for s in count(load * 5 // 8) if math.gcd(s, load) == 1)
        for load in loads
    ]
    return [
        a | {"load": loads[a["shard"]], "stride": strides[a["shard"]]}
        for a in assignments
    ]
