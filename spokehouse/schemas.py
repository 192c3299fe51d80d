"""Schema definitions for the source tables, raw zone, staged summaries and star schema."""

from __future__ import annotations

from typing import NamedTuple

LANDING_FILES = "path string, modified_at timestamp_ntz, content binary"

ORDER_TABLES = {
    "raw_salesorderdetail": """
        salesorderdetailid bigint, salesorderid bigint, carriertrackingnumber string,
        orderqty smallint, productid bigint, specialofferid bigint, unitprice decimal(19,4),
        unitpricediscount decimal(19,4), modifieddate timestamp_ntz""",
    "raw_salesorderheader": """
        salesorderid bigint, orderdate timestamp_ntz, duedate timestamp_ntz,
        shipdate timestamp_ntz, status smallint, onlineorderflag boolean, customerid bigint,
        salespersonid bigint, territoryid bigint, freight decimal(19,4), comment string,
        modifieddate timestamp_ntz""",
    "raw_customer": """
        customerid bigint, personid bigint, storeid bigint, territoryid bigint,
        modifieddate timestamp_ntz""",
    "raw_productvendor": """
        productid bigint, businessentityid bigint, averageleadtime int,
        standardprice decimal(19,4), modifieddate timestamp_ntz""",
    "raw_product": """
        productid bigint, name string, productnumber string, color string,
        standardcost decimal(19,4), listprice decimal(19,4), size string, weight decimal(19,4),
        productsubcategoryid bigint, modifieddate timestamp_ntz""",
    "raw_person": """
        businessentityid bigint, persontype string, title string, firstname string,
        middlename string, lastname string, additionalcontactinfo string, demographics string,
        jobtitle string, modifieddate timestamp_ntz""",
    "raw_employeedepartmenthistory": """
        businessentityid bigint, departmentid bigint, shiftid bigint, startdate date,
        enddate date, modifieddate timestamp_ntz""",
    "raw_orgunit": "unitid bigint, unittype string, name string, modifieddate timestamp_ntz",
}

SOURCE_TABLES = {
    **ORDER_TABLES,
    "landing_files": LANDING_FILES,
    "sensor_readings": """
        source_file string, reading_time string, zone_id string, temperature_c double,
        humidity_percent double, reading_date string, temperature double,
        received_at timestamp_ntz""",
    "social_posts": """
        post_id bigint, source_file string, tweet_text string, collected_at timestamp_ntz,
        hand_label string""",
    "sentiment_lexicon": "word string, polarity double, intensity double",
}

# One row per chunk of a file; only `offset`, `header` and `content` differ between its chunks.
RAW_FILES = """
    path string, modified_at timestamp_ntz, file_name string, extension string, layout string,
    size_bytes bigint, content_sha256 string, is_utf8 boolean, offset bigint, header binary,
    content binary, file_type string, domain string, chunked boolean"""

MANIFEST = """
    path string, file_type string, domain string, status string, landed_name string,
    renamed boolean, size_bytes bigint, content_sha256 string, modified_at timestamp_ntz"""

# Staging table names for the three summaries.
SENSOR_SUMMARY = "warehouse_daily_sensor_summary"
POST_SUMMARY = "social_media_analysis_summary"
REPORT_SUMMARY = "financial_reports_summary"

STAGED_CSV = {
    SENSOR_SUMMARY: """
        date date, zone_id string, avg_temperature_c double, avg_humidity_percent double""",
    POST_SUMMARY: """
        tweet_text string, sentiment_score double, sentiment_category string,
        top_words_json string, date_processed date, original_filename string""",
    REPORT_SUMMARY: """
        original_filename string, company_name string, report_year int, report_type string,
        extracted_revenue bigint, extracted_net_profit bigint""",
}


class StarTable(NamedTuple):
    """A dimension or fact table. ``member`` is the natural key column for a surrogate ``key``."""

    schema: str
    key: str
    member: str | None = None
    partition_by: tuple[str, ...] = ()


STAR_TABLES = {
    "dim_date": StarTable(
        "datekey int, fulldate date, day int, month int, year int", "datekey"
    ),
    "dim_product": StarTable(
        "productid bigint, name string, color string, size string, weight decimal(19,4)",
        "productid",
    ),
    "dim_customer": StarTable(
        "customerid bigint, name string, title string, demographic string", "customerid"
    ),
    "dim_store": StarTable("storeid bigint, storename string", "storeid"),
    "dim_vendor": StarTable("vendorid bigint, vendorname string", "vendorid"),
    "dim_employee": StarTable(
        "employeeid bigint, fullname string, jobtitle string, department string",
        "employeeid",
    ),
    "dim_warehouse_zone": StarTable(
        "zone_id bigint, zone_name string", "zone_id", "zone_name"
    ),
    "dim_sentiment_category": StarTable(
        "sentiment_id bigint, category_name string", "sentiment_id", "category_name"
    ),
    "dim_company": StarTable(
        "company_id bigint, company_name string, industry string, modified_date timestamp_ntz",
        "company_id",
        "company_name",
    ),
    "fact_sales": StarTable(
        """factid bigint, productid bigint, customerid bigint, storeid bigint, vendorid bigint,
        employeeid bigint, datekey int, qtyproduct int, unitprice decimal(19,4),
        unitpricedisc decimal(19,4), totalpenjualan decimal(38,4), order_year int""",
        "factid",
        partition_by=("order_year",),
    ),
    "fact_warehouse_temperature": StarTable(
        """fact_temp_id bigint, datekey int, zone_id bigint, avg_temperature_c double,
        avg_humidity_percent double""",
        "fact_temp_id",
    ),
    "fact_social_media_sentiment": StarTable(
        """fact_sentiment_id bigint, datekey int, sentiment_id bigint, tweet_count bigint,
        avg_sentiment_score double, top_words_json string""",
        "fact_sentiment_id",
    ),
    "fact_financial": StarTable(
        """fact_financial_id bigint, datekey int, company_id bigint, revenue decimal(38,4),
        net_profit decimal(38,4), report_type string""",
        "fact_financial_id",
    ),
}

# Categories seeded into every warehouse, with IDs 1, 2 and 3.
SENTIMENT_CATEGORIES = ("Positive", "Negative", "Neutral")


class LakeFact(NamedTuple):
    """A fact table sourced from files.

    Outside the star schema, rows are keyed by the ``day`` column and the dimension's natural key.
    """

    table: str
    dimension: str
    day: str


TEMPERATURE = LakeFact(
    "fact_warehouse_temperature", "dim_warehouse_zone", "measurement_date"
)
SENTIMENT = LakeFact(
    "fact_social_media_sentiment", "dim_sentiment_category", "date_processed"
)
FINANCIAL = LakeFact("fact_financial", "dim_company", "report_date")


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in ``fact`` to the column of the same name in ``dimension``."""

    fact: str
    column: str
    dimension: str


FOREIGN_KEYS = (
    ForeignKey("fact_sales", "productid", "dim_product"),
    ForeignKey("fact_sales", "customerid", "dim_customer"),
    ForeignKey("fact_sales", "storeid", "dim_store"),
    ForeignKey("fact_sales", "vendorid", "dim_vendor"),
    ForeignKey("fact_sales", "employeeid", "dim_employee"),
    ForeignKey("fact_sales", "datekey", "dim_date"),
    ForeignKey("fact_warehouse_temperature", "datekey", "dim_date"),
    ForeignKey("fact_warehouse_temperature", "zone_id", "dim_warehouse_zone"),
    ForeignKey("fact_social_media_sentiment", "datekey", "dim_date"),
    ForeignKey("fact_social_media_sentiment", "sentiment_id", "dim_sentiment_category"),
    ForeignKey("fact_financial", "datekey", "dim_date"),
    ForeignKey("fact_financial", "company_id", "dim_company"),
)

SALES_FOREIGN_KEYS = tuple(key for key in FOREIGN_KEYS if key.fact == "fact_sales")

# Staging table of sales fact row counts per month and key value.
SALES_KEY_USAGE = "sales_key_usage"
KEY_USAGE = """
    key_column string, key_value bigint, year int, month int, fact_rows bigint,
    total_sales decimal(38,4), known boolean"""
