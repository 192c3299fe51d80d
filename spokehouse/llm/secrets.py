"""Detect credentials and use ownership to distinguish copied examples from likely live secrets.

A key copied from a tutorial appears under many owners, while a real key appears under only one.
Each candidate is hashed, and its distinct repositories and owners are counted across the corpus.
The scan emits hashes instead of values, so no table stores a plaintext credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokehouse.llm.spans import (
    SPAN_FIELDS,
    Detector,
    attach_spans,
    detect_spans,
    select_keyed_texts,
    replace_spans,
)
from spokehouse.operators.joins import broadcast_if_small
from spokehouse.session import stored

_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=]"""

# Matches from these detectors are reported regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        f"(?i){_ASSIGNMENT_PATTERN}",
        rf"""(?ai){_ASSIGNMENT_PATTERN} *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 6,
    ),
    Detector("access", "AKIA", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24}", "[0-9a-f]{24,}"),
)
# Known token formats and long random strings. Examples and placeholders are not reported.
EXTRA_DETECTORS = (
    Detector(
        "service_token",
        "gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza",
        r"(?a)\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Detector(
        "web_token", r"\.eyJ", r"(?a)(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"
    ),
    Detector("bearer", "Bearer ", r"(?a)(?<=Bearer )[\w.~+/-]{20,}=*"),
    Detector(
        "url_login", "://[^/@ ]*@", r"(?<=://)[^\s/:@]++:(?P<value>[^\s/@]{4,}+)(?=@)"
    ),
    Detector(
        "private_key",
        "PRIVATE KEY-----",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----))++-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Detector(
        "random",
        "[A-Za-z0-9]{32}",
        "[A-Za-z0-9]{32,}",
        lambda match: _is_random(match[0]),
    ),
)
BASE_KINDS = [detector.kind for detector in BASE_DETECTORS]
VERDICTS = ("example", "placeholder", "owner_specific", "shared")

_PLACEHOLDER_PATTERN = re.compile(
    "example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx", re.I
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        **SPAN_FIELDS,
        "owner": pa.string(),
        "repository": pa.string(),
        "value_hash": pa.string(),
        "looks_live": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Ownership:
    """Ownership column names and thresholds for classifying candidate secrets.

    A value is an *example* if it has at least ``example_owners`` distinct owners and as many
    distinct texts, so mirrors of a single leak don't qualify. Otherwise it is a *placeholder* if it
    contains a placeholder keyword or has less than ``min_bits`` of entropy, *owner_specific* if it
    has one owner, and *shared* if it has several.
    """

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    min_bits: float = 20.0


def find_secrets(docs: DataFrame, config: Ownership = Ownership()) -> DataFrame:
    """Add the ``spans`` of secrets, each with its ``owners``, ``repositories`` and ``verdict``.

    Null owners count as one owner, and an owner's null repositories count as one repository.
    Duplicate rows get the same spans and don't inflate the counts.
    """
    candidates = stored(scan_candidates(docs, config), "secret-candidates")
    classified = candidates.join(
        broadcast_if_small(classify_candidates(candidates, config)), "value_hash"
    )
    is_benign = F.col("verdict").isin("example", "placeholder")
    findings = classified.where(F.col("kind").isin(BASE_KINDS) | ~is_benign).select(
        *SPAN_FIELDS,
        "verdict",
        "owners",
        "repositories",
        F.when(~is_benign, "[secret]").alias("replacement"),
    )
    return attach_spans(docs, findings)


def redact_secrets(docs: DataFrame, config: Ownership = Ownership()) -> DataFrame:
    """Run :func:`find_secrets` and redact matches in ``text``, except examples and placeholders."""
    spans_to_redact = F.filter("spans", lambda span: span["replacement"].isNotNull())
    return find_secrets(docs, config).withColumn(
        "text", replace_spans(F.col("text"), spans_to_redact)
    )


def scan_candidates(docs: DataFrame, config: Ownership = Ownership()) -> DataFrame:
    """Return one row per match, with its owner, repository and the SHA-256 of its value."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, span, match in detect_spans(batch, BASE_DETECTORS + EXTRA_DETECTORS):
                value = match.groupdict().get("value", match[0])
                looks_live = _entropy(
                    value
                ) >= config.min_bits and not _PLACEHOLDER_PATTERN.search(value)
                digest = hashlib.sha256(value.encode()).hexdigest()
                rows.append(span | {"value_hash": digest, "looks_live": looks_live})
            yield pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)

    ownership_cols = {"owner": config.owner, "repository": config.repository}
    texts = select_keyed_texts(
        docs,
        *(
            F.col(col).cast("string").alias(name)
            for name, col in ownership_cols.items()
        ),
    )
    return texts.mapInArrow(scan_batches, from_arrow_schema(_CANDIDATE_SCHEMA))


def classify_candidates(
    candidates: DataFrame, config: Ownership = Ownership()
) -> DataFrame:
    """Count distinct ``owners``, ``repositories`` and ``texts`` per ``value_hash`` and classify it.

    Spark computes distinct counts in two stages, so a value found in every document causes no skew.
    """
    verdict = (
        F.when(F.least("owners", "texts") >= config.example_owners, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("owners") == 1, "owner_specific")
        .otherwise("shared")
    )
    counts = candidates.groupBy("value_hash", "looks_live").agg(
        F.count_distinct(F.struct("owner")).alias("owners"),
        F.count_distinct(F.struct("owner", "repository")).alias("repositories"),
        F.count_distinct("text_key").alias("texts"),
    )
    return counts.withColumn("verdict", verdict).drop("looks_live")


def _is_random(value: str) -> bool:
    """Check for frequent uppercase/digit transitions, which suggest a key, not an identifier."""
    return len(re.findall("[A-Z][0-9]|[0-9][A-Z]", value)) >= len(value) / 16


def _entropy(value: str) -> float:
    """Return the value's total Shannon entropy in bits, based on its own character frequencies."""
    return sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
