"""Helpers for building column expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Lookup = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark re-evaluates an expression referenced in an array lambda for every element,
    which would make processing quadratic in the length of the text.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def inline_lookup(entries: Mapping[str, Any], value_type: str) -> Lookup:
    """Build a lookup over a small dictionary without a join; missing keys return null.

    Spark map lookups are linear scans, so the entries are hashed into many small
    buckets. The buckets are embedded in the query plan as a single literal.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(entries) // 4 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    return lambda key: hash_table[(F.crc32(key) % len(buckets)).cast("int")][key]
