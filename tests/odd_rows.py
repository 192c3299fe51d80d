"""Edge-case input rows for the jobs. All data is synthetic, including the corrupt files."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from tests.helpers import docx, pdf

_parse_timestamp = datetime.fromisoformat


def _make_rows(columns, *rows, **common_fields):
    return [
        dict(zip(columns.split(), row, strict=True)) | common_fields for row in rows
    ]


def _format_statement(name, year, revenue, income):
    return f"Competitor {name} - Year: {year}\nRevenue: IDR {revenue}\nNet Income: IDR {income}\n"


_STATEMENTS = "".join(
    [
        "Competitor Watch\n\n",
        _format_statement('"Quote", Comma & Co', 2020, "1,000", "10"),
        _format_statement("Zero", 2020, "0", "0"),
        _format_statement("Zero", 2021, "5", "1"),
        _format_statement("Ancient", "0000", "7", "1"),
        _format_statement("Early", 1987, "0", "1"),
        _format_statement("Huge", 2020, "9,223,372,036,854,775,807", "1"),
        _format_statement("Huge", 2021, "9,223,372,036,854,775,808", "1"),
        _format_statement("Loss", 2020, "100", "-5"),
        _format_statement("Commas", 2020, ",", "5"),
        _format_statement("A - B", 2020, "12", "3"),
        "Competitor Lender - Year: 2020\nRevenue: IDR 1\n",
        "Competitor Swapped - Year: 2020\nNet Income: IDR 1\nRevenue: IDR 2\n",
        "our competitor COMPETITOR Y\t-\tYEAR:\u00a02030 revenue:\r\nidr 4 net\nincome: IDR 2",
    ]
)

_FILES = _make_rows(
    "path content",
    ("sensors/report_folder/notes", b"no keyword in the name itself"),
    ("a/csv", b""),
    ("b/csv", b"a namesake without a dot"),
    ("0/sensor_export.csv", None),
    ("é/sensor_export.csv", b"timestamp,zone_id,temperature_c,humidity_percent"),
    ("x.y/Warehouse_Report.PDF", pdf(b"BT (routed to sensors) Tj ET")),
    (
        "sensor_latin.csv",
        "timestamp,zone_id\n2023-01-01 1:00:00,K\xfchl\n".encode("latin-1"),
    ),
    (
        "SENSOR odd.CSV",
        b'\xef\xbb\xbf"zone_id",extra,temperature_c,timestamp\r\n\r\n'
        b'" Z9 ",x,20.12,2023-03-12 2:30:00,surplus\r\n Z9 ,x,20.13,2023-03-12 02:45:00\r\n'
        b"Z9,x,70F,2023-03-12 02:45:00\r\nZ9,x,inf,2023-02-30 02:45:00\r\nZ9\r\n \r\n"
        b"Z9,x,-1e1,2031-01-01 0:00:00",
    ),
    (
        "tweets_breaks.txt",
        "one\x0btwo\x1cthree\x85 four \u2028\u00a0\r\n\tnot lovely!\r".encode(),
    ),
    ("tweets_latin.txt", b"caf\xe9"),
    ("tweets.docx", docx("")),
    (
        "socmed odd.csv",
        b'\xef\xbb\xbftweet_text,n\n"a, ""b""\r\nc ",1\n5" wheel,2\n"",3\n\\N\\,4\n#tag,5\n'
        b'"lone\rreturn",6\n"cut off',
    ),
    ("competitor_odd.txt", _STATEMENTS.encode()),
    ("again/competitor_odd.txt", _format_statement("Zero", 2021, "5", "2").encode()),
    ("competitor_empty.txt", b""),
    ("competitor_cut.docx", docx("<w:p/>")[:-30]),
    (
        "competitor_flat.pdf",
        pdf(b"BT (Competitor P - Year: 2020 Revenue: IDR 9) Tj ET")[:-20],
    ),
    ("market_report_2020.txt", _format_statement("Ignored", 2020, "1", "1").encode()),
    (
        "laporan_velmarra_a.txt",
        b"TAHUN FISKAL 2019\rpendapatan kotor\r\n IDR 8,2 juta, tanpa laba",
    ),
    (
        "laporan_velmarra_b.txt",
        b"tahun fiskal 2018 laba bersih dan pendapatan kotor IDR 1.4 Triliun",
    ),
    (
        "laporan_velmarra_c.txt",
        b"tahun fiskal 2017 pendapatan kotor IDR 1,2,3 Juta IDR 5 Juta laba bersih IDR ,5 Juta",
    ),
    (
        "laporan_velmarra_d.txt",
        b"pendapatan kotor IDR 99.999.999 Triliun laba bersih IDR 0,1234567 Juta",
    ),
    modified_at=_parse_timestamp("2023-03-12 02:30:00"),
)

_READINGS = _make_rows(
    "reading_time zone_id temperature_c humidity_percent",
    # New York DST transitions skip the 02:00 hour on 12 March and repeat an hour on 5 November.
    *((f"2023-03-12 {hour}:30:00", "Shift", 30.0, 50.0) for hour in (1, 2, 3)),
    *((f"2023-11-05 0{hour}:00:00", "Shift", 10.0, None) for hour in (0, 2, 2, 4)),
    ("2023-11-05 06:00:01", "Shift", math.nan, math.inf),
    ("2023-11-06 06:00:00", "Shift", None, 40.0),
    ("2023-01-01 00:00:00", "A1", -math.inf, 1.0),
    ("2023-01-05 1:00:00", "", 20.12, -20.12),
    ("2023-01-05 01:00:00", "", 20.13, -20.13),
    ("2023-01-05 01:00:00", "\U0001f9ca", 1.015, 1.025),
    ("2023-01-05 01:00:00", "\uff3a", None, None),
    ("2023-01-05 24:00:00", "A1", 1.0, 1.0),
    ("2023-01-05 23:59:60", "A1", 1.0, 1.0),
    ("2023-01-05 01:00:00\n", "A1", 1.0, 1.0),
    (" 2023-01-05 01:00:00", "A1", 1.0, 1.0),
    ("2023-01-05T01:00:00", "A1", 1.0, 1.0),
    ("0000-01-05 01:00:00", "A1", 1.0, 1.0),
    ("2023-01-05 01:00:00", None, 1.0, 1.0),
    *((f"2023-02-0{day} 12:00:00", "Edge", 0.1, 9.0) for day in (1, 2, 3)),
    ("2023-02-04 12:00:00", "Edge", 2.1, 9.0),
    source_file="odd.csv",
    received_at=_parse_timestamp("2023-12-31 23:59:59"),
)

_POSTS = _make_rows(
    "post_id tweet_text collected_at hand_label",
    (-1, None, _parse_timestamp("2023-01-01 00:00:00"), "\u00a0éH WELL\t"),
    (-2, "\u2003\u00a0\t", _parse_timestamp("2023-01-01 00:00:00"), "\u2003"),
    (-3, "?! 42", _parse_timestamp("2024-02-29 23:59:59"), "positive\n"),
    (
        -4,
        "never oddly swell!! plain words! swell oddly swell",
        _parse_timestamp("2023-03-12 02:30:00"),
        None,
    ),
    (
        -5,
        "2023-02-30 10:00:00 - #VELMARRA tenth tenth tenth",
        _parse_timestamp("2023-01-02 00:00:00"),
        None,
    ),
    (-6, "2022-12-31 23:00:00 - velmarra Odd-Tent, odd tent 2!", None, "NEGATIVE"),
    (-7, "Didn't, wouldn’t, can't; rock-solid 40km x--yes", None, None),
    (
        -8,
        "bell ring " * 3000 + "bell swell " + "!" * 40,
        _parse_timestamp("2023-01-08 12:00:00"),
        None,
    ),
)

_LEXICON = _make_rows(
    "word polarity intensity",
    ("swell", 0.75, None),
    ("oddly", -0.25, 2.0),
    ("tenth", 0.1, None),
    ("words", None, None),
)

_PRICE = Decimal("999999999999999.9999")
_OFF = Decimal("0.0001")

_LINES = _make_rows(
    "salesorderdetailid salesorderid orderqty productid unitprice unitpricediscount",
    (-1, -1, 32767, -1, _PRICE, _OFF),
    (-1, -1, 32767, -1, _PRICE, _OFF),
    (-2, -1, None, -2, _PRICE, _OFF),
    (-3, -1, -2, None, Decimal(0), _OFF),
    (-4, -2, 1, -1, _OFF, None),
    (-5, -2, 1, -2, _OFF, _OFF),
    (-6, -3, 1, -1, _OFF, _OFF),
    (-7, -4, 2, -3, _PRICE, _OFF),
    (-8, -99, 1, -3, _PRICE, _OFF),
)

_HEADERS = _make_rows(
    "salesorderid orderdate customerid salespersonid modifieddate",
    (
        -1,
        _parse_timestamp("2010-12-31 23:59:59"),
        -1,
        -1,
        _parse_timestamp("2019-12-31 23:59:59"),
    ),
    (-2, None, -1, -1, None),
    (
        -3,
        _parse_timestamp("2027-01-01 00:00:00"),
        -99,
        -2,
        _parse_timestamp("2020-01-01 00:00:00"),
    ),
    (-4, _parse_timestamp("2011-01-01 00:00:00"), None, -1, None),
    (-5, _parse_timestamp("2008-02-29 00:00:00"), -2, None, None),
)

_CUSTOMERS = _make_rows(
    "customerid personid storeid",
    (-1, -1, -1),
    (-2, -1, -5),
    (-3, -2, -5),
    (-4, -2, None),
    (-5, -5, None),
    (-6, None, None),
)

_PERSONS = _make_rows(
    "businessentityid persontype firstname lastname",
    (-1, "SP", "Ana ", ""),
    (-2, "EM", None, "Solo"),
    (-3, "em", "Not", "Staff"),
)

_ASSIGNMENTS = _make_rows(
    "businessentityid departmentid enddate",
    (-1, -2, None),
    (-1, -3, None),
    (-2, -2, None),
    (-2, -1, None),
    (-2, -3, date(2020, 1, 1)),
    (-3, -3, None),
    shiftid=1,
    startdate=date(2010, 1, 1),
)

TABLES = {
    "landing_files": _FILES,
    "sensor_readings": _READINGS,
    "social_posts": _POSTS,
    "sentiment_lexicon": _LEXICON,
    "raw_salesorderdetail": _LINES,
    "raw_salesorderheader": _HEADERS,
    "raw_customer": _CUSTOMERS,
    "raw_person": _PERSONS,
    "raw_employeedepartmenthistory": _ASSIGNMENTS,
    "raw_product": _make_rows(
        "productid name",
        (-1, "Odd Tent"),
        (-2, "ODD  tent"),
        (-4, "Tent 2"),
        (-5, "?!"),
        (-6, None),
    ),
    "raw_productvendor": _make_rows("productid businessentityid", (-1, -4), (-1, -99)),
    "raw_orgunit": _make_rows(
        "unitid unittype name",
        (-1, "store", "A store"),
        (-2, "department", None),
        (-3, "department", "Z"),
        (-4, "vendor", None),
        (-5, "Store", "Not a store"),
    ),
}
