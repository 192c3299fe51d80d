"""Join strategy selection based on the measured size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HASH_JOIN_ROWS = 1_000_000

# Per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 48


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, otherwise: str = "merge"
) -> DataFrame:
    """Materialize ``df`` and broadcast it if it fits in ``max_bytes``, or else hint ``otherwise``.

    ``df`` is the smaller side of a join and has only numeric and string columns. Broadcasting
    avoids shuffling the other side. If both sides are shuffled, materializing lets Spark split
    skewed keys, which it can't do while one side is still an aggregate. The size is measured
    because Spark's estimates for aggregates are often off by orders of magnitude.
    """
    df = materialize(df)
    string_bytes = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    total_bytes = df.agg(F.sum(sum(string_bytes, fixed_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= max_bytes else df.hint(otherwise)


def choose_shuffle_hint(df: DataFrame) -> str:
    """Return the hint for a shuffle join with ``df``, which must be narrow and have unique keys.

    A shuffle hash join streams the probe side unsorted, so its skewed keys need no extra memory.
    Hash tables can't spill, so use a sort-merge join if there are too many rows per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        "shuffle_hash" if df.count() <= num_partitions * MAX_HASH_JOIN_ROWS else "merge"
    )
