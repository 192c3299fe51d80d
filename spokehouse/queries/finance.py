"""Queries over financial reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import serving
from spokehouse.analytics import finance
from spokehouse.operators import reports
from spokehouse.operators.routing import FileRules
from spokehouse.plans.lake_facts import load_financial_facts
from spokehouse.plans.summaries import summarise_report_files
from spokehouse.queries import inputs
from spokehouse.schemas import REPORT_SUMMARY
from spokehouse.session import materialize
from spokehouse.sources.decoders import plain_pdf_text
from spokehouse.sources.documents import Decoder, readable
from spokehouse.warehouse import Warehouse

_RECORD_COLUMNS = ("path", "company_name", "report_year", "revenue", "net_profit")


def _with_extraction_status(texts_df: DataFrame) -> DataFrame:
    is_readable = F.col("error").isNull().alias("readable")
    return texts_df.select(
        "path", is_readable, F.col("text").alias("doc_text"), "error"
    )


def document_text_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text or the extraction error for each financial TXT and DOCX file."""
    documents_df = inputs.routed_files(spark, data_dir).where(
        F.col("extension").isin("txt", "docx")
    )
    return _with_extraction_status(reports.extract_report_texts(documents_df))


def pdf_text_extract(
    spark: SparkSession, data_dir: str, decoder: Decoder = plain_pdf_text
) -> DataFrame:
    """Return the text, in page order, or the extraction error for each financial PDF."""
    pdfs_df = inputs.routed_files(spark, data_dir).where(F.col("extension") == "pdf")
    return _with_extraction_status(
        reports.extract_report_texts(pdfs_df, FileRules(pdf_decoder=decoder))
    )


def pdf_report_records(
    spark: SparkSession, data_dir: str, decoder: Decoder = plain_pdf_text
) -> DataFrame:
    """Return the complete PDF report records, which the summary includes if a decoder is set."""
    pdfs_df = inputs.routed_files(spark, data_dir).where(F.col("extension") == "pdf")
    scan_df = reports.scan_report_files(pdfs_df, FileRules(pdf_decoder=decoder))
    return reports.complete_records(scan_df).select(*_RECORD_COLUMNS)


def statement_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete records (company, year, revenue, net income) from competitor statements."""
    statements_df = inputs.routed_files(spark, data_dir).where(
        F.col("layout") == "statement"
    )
    return reports.complete_records(reports.scan_report_files(statements_df)).select(
        *_RECORD_COLUMNS
    )


def narrative_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fiscal year, revenue and profit per in-house narrative report, even if incomplete."""
    narratives_df = inputs.routed_files(spark, data_dir).where(
        F.col("layout") == "narrative"
    )
    return readable(reports.scan_report_files(narratives_df)).select(*_RECORD_COLUMNS)


def financial_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the yearly figures from both report layouts."""
    warehouse = Warehouse.scratch(spark)
    summarise_report_files(warehouse, inputs.routed_files(spark, data_dir))
    return warehouse.staging(REPORT_SUMMARY).read()


def _read_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.complete_records(
        reports.scan_report_files(inputs.routed_files(spark, data_dir))
    )


def _read_financial_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    summary_df = reports.build_report_summary(_read_complete_records(spark, data_dir))
    return reports.to_financial_figures(summary_df).dropna(subset="report_date")


def _build_financial_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    load_financial_facts(
        warehouse, reports.build_report_summary(_read_complete_records(spark, data_dir))
    )
    return warehouse


def fact_financial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the financial facts and return them with company names and IDs."""
    return serving.financial_facts(_build_financial_star(spark, data_dir)).select(
        "datekey", "company_id", "company_name", "revenue", "net_profit", "report_type"
    )


def financial_summary(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] | None = None
) -> DataFrame:
    """Return reported revenues from the star schema, omitting the companies in ``exclude``."""
    return serving.revenues(_build_financial_star(spark, data_dir), exclude)


def competitor_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor's revenue time series, with points numbered chronologically."""
    return finance.compute_competitor_trend(_read_financial_figures(spark, data_dir))


def selected_company_revenue(
    spark: SparkSession, data_dir: str, companies: Sequence[str] | None = None
) -> DataFrame:
    """Return each selected company's revenue and its position in the full company list."""
    return finance.get_selected_revenues(
        materialize(_read_financial_figures(spark, data_dir)), companies
    )


def company_financials(
    spark: SparkSession, data_dir: str, company: str = "Competitor X"
) -> DataFrame:
    """Return all reported revenue for one company."""
    return finance.get_company_revenue(
        _read_financial_figures(spark, data_dir), company
    )


def company_growth_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly growth, margin and market share per company from the latest figures."""
    return finance.compute_growth_and_share(
        reports.newest_figures(_read_complete_records(spark, data_dir))
    )
