"""Expressions for parsing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXTENSION_PATTERN = r"\.[^.]*\z"


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def stem(name: Column) -> Column:
    """Return the file name without its last extension, if any."""
    return F.regexp_replace(name, _EXTENSION_PATTERN, "")


def extension(name: Column) -> Column:
    """Return the extension, or the whole name if it has no dot, in lowercase."""
    return F.lower(F.substring_index(name, ".", -1))


def unique_name(path: Column) -> Column:
    """Return the file name with a 128-bit hash of the full path inserted before the extension.

    Unlike a counter, this is deterministic and needs no lookup of other files with the same name.
    """
    name = file_name(path)
    digest = F.substring(F.sha2(path, 256), 1, 32)
    return F.concat(
        stem(name), F.lit("_"), digest, F.regexp_extract(name, _EXTENSION_PATTERN, 0)
    )
