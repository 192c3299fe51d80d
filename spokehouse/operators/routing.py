"""Classify and route incoming files by file name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import paths
from spokehouse.functions.text import contains_any
from spokehouse.sources.documents import Decoder
from spokehouse.sources.drop_folder import CHUNK_BYTES

HOME_COMPANY = "Velmarra"

# Extensions stored separately in the raw zone; all other files go to "others".
FILE_TYPES = ("pdf", "csv", "txt")

# File name keywords for each domain. The first matching domain wins.
DOMAIN_KEYWORDS = {
    "sensors": ("sensor", "gudang", "pendingin", "warehouse", "temp"),
    "social": ("tweet", "social_media", "socmed"),
    "financial": ("financial", "laporan", "report", "keuangan", "market", "competitor"),
}


@dataclass(frozen=True)
class FileRules:
    """A company's file routing and decoding rules. Without a ``pdf_decoder``, PDFs are rejected."""

    home_company: str = HOME_COMPANY
    domain_keywords: Mapping[str, Sequence[str]] = field(
        default_factory=DOMAIN_KEYWORDS.copy
    )
    pdf_decoder: Decoder | None = None
    chunk_bytes: int = CHUNK_BYTES

    @property
    def layout_keywords(self) -> Mapping[str, Sequence[str]]:
        """File name keywords for each financial report layout. The first match wins."""
        return {
            "statement": ("competitor",),
            "narrative": (self.home_company,),
            "market": ("market_report",),
        }


DEFAULT_RULES = FileRules()


def route_files(files: DataFrame, rules: FileRules = DEFAULT_RULES) -> DataFrame:
    """Add file name, extension, type, domain and layout columns to a file listing or chunks.

    If the input contains whole files, each row is treated as a single-chunk file.
    """
    name = paths.file_name(F.col("path"))
    extension = paths.extension(name)
    domain = _first_match(name, rules.domain_keywords)
    columns = {
        "file_name": name,
        "extension": extension,
        "file_type": F.when(extension.isin(*FILE_TYPES), extension).otherwise("others"),
        "domain": domain,
        "layout": F.when(
            domain == "financial", _first_match(name, rules.layout_keywords)
        ),
    }
    if "size_bytes" not in files.columns:
        columns |= {
            "size_bytes": F.octet_length("content").cast("bigint"),
            "is_utf8": F.is_valid_utf8(F.col("content").cast("string")),
            "chunked": F.lit(False),
            "offset": F.lit(0).cast("bigint"),
            "header": F.lit(None).cast("binary"),
        }
    return files.withColumns(columns)


def record_format(path: Column, rules: FileRules = DEFAULT_RULES) -> Column:
    """Return the record format used to find a file's split points, or null if any split is safe."""
    name = paths.file_name(path)
    format_key = F.concat_ws(
        " ", _first_match(name, rules.domain_keywords), paths.extension(name)
    )
    return (
        F.when(format_key == "sensors csv", "csv_lines")
        .when(format_key == "social csv", "csv_quoted")
        .when(format_key == "social txt", "text_lines")
    )


def _first_match(name: Column, keywords: Mapping[str, Sequence[str]]) -> Column:
    return F.coalesce(
        *(F.when(contains_any(name, terms), key) for key, terms in keywords.items())
    )


def build_inventory(routed_files: DataFrame) -> DataFrame:
    """Return the metadata of routed files, without their content."""
    return routed_files.select(
        "path",
        "file_name",
        paths.stem(F.col("file_name")).alias("stem"),
        "extension",
        "file_type",
        "domain",
        "layout",
        "size_bytes",
        "modified_at",
    )


def volume_by_domain(inventory: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes from :func:`build_inventory` by domain and file type."""
    domain = F.coalesce("domain", F.lit("unrouted")).alias("domain")
    return inventory.groupBy(domain, "file_type").agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("size_bytes").isNull()).alias("unreadable_count"),
        F.zeroifnull(F.sum("size_bytes")).alias("total_bytes"),
    )
