"""String cleaning expressions. Whitespace always means Unicode whitespace."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` only removes ASCII spaces."""
    return F.regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def normalize_label(label: Column) -> Column:
    """Strip the label, uppercase its first character and lowercase the rest; null if blank."""
    stripped = strip(label)
    capitalized = F.concat(
        F.upper(F.substring(stripped, 1, 1)), F.lower(F.substr(stripped, F.lit(2)))
    )
    return F.when(has_text(label), capitalized)


def full_name(first: Column, last: Column) -> Column:
    """Concatenate the first and last names with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as a case-insensitive substring."""
    pattern = "|".join(re.escape(keyword.lower()) for keyword in keywords)
    return F.lower(text).rlike(pattern) if pattern else F.lit(False)


def ensure_prefix(name: Column, prefix: str) -> Column:
    """Prepend ``prefix`` unless it already appears anywhere in the name, ignoring case."""
    return F.when(contains_any(name, [prefix]), name).otherwise(
        F.concat(F.lit(f"{prefix} "), name)
    )


def lines(text: Column) -> Column:
    """Split on any line break, including the file, group and record separators."""
    return F.split(text, r"\R|[\x1c-\x1e]")
