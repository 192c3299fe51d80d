"""Extract annual revenue and net profit per company from financial reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.amounts import (
    MONEY_TYPE,
    SCALE_EXPONENTS,
    grouped_integer,
    parse_scaled_amount,
)
from spokehouse.functions.dates import year_start
from spokehouse.functions.expressions import let
from spokehouse.functions.paths import file_name
from spokehouse.functions.text import ensure_prefix
from spokehouse.operators.routing import DEFAULT_RULES, FileRules
from spokehouse.sources.decoders import docx_text
from spokehouse.sources.documents import decode_files, reassemble_files

REPORT_TYPE = "Annual"
PARSED_LAYOUTS = ("statement", "narrative")

# Patterns for competitor statements. A header cannot span multiple lines.
_INLINE_WHITESPACE = r"[^\S\n]++"
_COMPANY_NAME = r"\S(?:[^\n]*?\S)??"
_HEADER = rf"(?iU)Competitor{_INLINE_WHITESPACE}({_COMPANY_NAME}){_INLINE_WHITESPACE}-{_INLINE_WHITESPACE}Year:{_INLINE_WHITESPACE}([0-9]{{4}})"
_FIGURES = r"(?isU)Revenue:\s+IDR\s+([0-9,]++)(?:.*?Net\s+Income:\s+IDR\s+([0-9,]++))?"

# Patterns for the home company's narrative reports, which are written in Indonesian.
_FISCAL_YEAR = r"(?i)tahun fiskal ([0-9]{4})"
_GROSS_REVENUE = "pendapatan kotor"
_NET_PROFIT = "laba bersih"
_SCALED_AMOUNT = rf" IDR ([0-9.,]++ (?:{'|'.join(SCALE_EXPONENTS)}))"


def extract_report_texts(
    routed_files: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the full ``text`` of each financial file, recording any failure in ``error``."""
    decoders = {"docx": docx_text} | (
        {"pdf": rules.pdf_decoder} if rules.pdf_decoder else {}
    )
    documents = reassemble_files(routed_files.where(F.col("domain") == "financial"))
    texts = decode_files(documents, ["txt"], decoders)
    normalized_text = F.when(
        F.col("extension") == "txt", F.regexp_replace("text", r"\r\n?", "\n")
    )
    return texts.withColumn("text", normalized_text.otherwise(F.col("text")))


def scan_report_files(
    routed_files: DataFrame, rules: FileRules = DEFAULT_RULES
) -> DataFrame:
    """Parse statements and narratives into one row per record, including incomplete records.

    An unreadable file produces a single row with the cause in ``error``. Files with other
    layouts are never opened.
    """
    texts = extract_report_texts(
        routed_files.where(F.col("layout").isin(*PARSED_LAYOUTS)), rules
    )
    text = F.col("text")
    records = F.when(
        F.col("layout") == "statement", _parse_statement_records(text)
    ).when(text.isNotNull(), F.array(_parse_narrative_record(text, rules.home_company)))
    return texts.select(
        "path", "modified_at", "layout", F.inline_outer(records), "error"
    ).where(F.col("company_name").isNotNull() | F.col("error").isNotNull())


def _parse_statement_records(text: Column) -> Column:
    """Parse a statement, splitting on headers so a record cannot match the next one's figures."""

    def parse_record(header: Column, body: Column) -> Column:
        return _build_record(
            ensure_prefix(header["name"], "Competitor"),
            header["year"],
            grouped_integer(F.regexp_extract(body, _FIGURES, 1)),
            grouped_integer(F.regexp_extract(body, _FIGURES, 2)),
        )

    headers = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(_HEADER), 1).alias("name"),
        F.regexp_extract_all(text, F.lit(_HEADER), 2).alias("year"),
    )
    bodies = F.filter(F.split(text, _HEADER), lambda _, i: i > 0)
    return F.zip_with(headers, bodies, parse_record)


def _parse_narrative_record(text: Column, company: str) -> Column:
    def extract_amount_after(phrase: str) -> Column:
        raw_amount = F.regexp_extract(
            text, rf"(?is)\A(?>.*?{phrase}).*?{_SCALED_AMOUNT}", 1
        )
        return let(
            F.split(raw_amount, " "),
            lambda parts: parse_scaled_amount(parts[0], F.get(parts, 1)),
        )

    year = F.regexp_extract(text, _FISCAL_YEAR, 1)
    return _build_record(
        F.lit(company),
        year,
        extract_amount_after(_GROSS_REVENUE),
        extract_amount_after(_NET_PROFIT),
    )


def _build_record(
    company: Column, year: Column, revenue: Column, net_profit: Column
) -> Column:
    return F.struct(
        company.alias("company_name"),
        year.try_cast("int").alias("report_year"),
        revenue.alias("revenue"),
        net_profit.alias("net_profit"),
    )


def _reject_reason() -> Column:
    """Return the reject reason, or null if valid. Net profit is optional only for narratives."""
    return (
        F.when(F.col("report_year").isNull(), "no_year")
        .when(F.col("revenue").isNull(), "no_revenue")
        .when(
            F.col("net_profit").isNull() & (F.col("layout") == "statement"),
            "no_net_profit",
        )
    )


def complete_records(records: DataFrame) -> DataFrame:
    """Return the rows from :func:`scan_report_files` that have all required fields."""
    return records.where(_reject_reason().isNull())


def incomplete_records(records: DataFrame) -> DataFrame:
    """Return records that are missing a required field, with a ``reason`` column."""
    return records.withColumn("reason", _reject_reason()).dropna(subset="reason")


def build_report_summary(records: DataFrame) -> DataFrame:
    """Map complete records to the staging schema."""
    return records.select(
        file_name(F.col("path")).alias("original_filename"),
        "company_name",
        "report_year",
        F.lit(REPORT_TYPE).alias("report_type"),
        F.col("revenue").alias("extracted_revenue"),
        F.col("net_profit").alias("extracted_net_profit"),
    )


def to_financial_figures(summary: DataFrame) -> DataFrame:
    """Map summary rows to fact column names. ``report_date`` is null for year 0."""
    return summary.select(
        year_start(F.col("report_year")).alias("report_date"),
        "company_name",
        F.col("extracted_revenue").cast(MONEY_TYPE).alias("revenue"),
        F.col("extracted_net_profit").cast(MONEY_TYPE).alias("net_profit"),
        "report_type",
    )


def newest_figures(records: DataFrame) -> DataFrame:
    """Return the figures from the latest file per company and year, flagging restated revenue."""
    return merge_figures(
        records.withColumns(
            {
                "reported_at": F.col("modified_at"),
                "record_count": F.lit(1),
                "lowest_revenue": F.col("revenue"),
                "highest_revenue": F.col("revenue"),
            }
        )
    )


def merge_figures(figures: DataFrame) -> DataFrame:
    """Merge rows from :func:`newest_figures`, breaking ties by highest revenue, then profit."""
    merged = figures.groupBy("company_name", "report_year").agg(
        F.max(F.struct("reported_at", "revenue", "net_profit")).alias("newest"),
        F.sum("record_count").alias("record_count"),
        F.min("lowest_revenue").alias("lowest_revenue"),
        F.max("highest_revenue").alias("highest_revenue"),
    )
    return merged.select(
        "company_name",
        "report_year",
        "newest.revenue",
        "newest.net_profit",
        "newest.reported_at",
        "record_count",
        (F.col("lowest_revenue") != F.col("highest_revenue")).alias("restated"),
        "lowest_revenue",
        "highest_revenue",
    )
