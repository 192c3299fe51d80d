"""Tests for file formats and database sources. The malformed files are synthetic."""

import random
from datetime import datetime

import pytest

from spokehouse.operators.posts import scan_post_files
from spokehouse.operators.readings import scan_sensor_files
from spokehouse.operators.reports import scan_report_files
from spokehouse.operators.routing import FileRules, route_files
from spokehouse.queries.finance import pdf_report_records, pdf_text_extract
from spokehouse.schemas import LANDING_FILES
from spokehouse.sources.decoders import docx_text, plain_pdf_text
from spokehouse.sources.documents import readable
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    docx,
    create_in_memory_database,
    pdf,
    write_tables,
)

NOON = datetime(2023, 1, 5, 12)


def route_test_files(spark, content_by_path, rules=FileRules()):
    rows = [(path, NOON, content) for path, content in content_by_path.items()]
    return route_files(spark.createDataFrame(rows, LANDING_FILES), rules)


def test_routing_applies_custom_file_rules(spark):
    rules = FileRules(
        "Acme & Co", {"financial": ["bilanz"], "sensors": ["probe", "bilanz"]}
    )
    files = route_test_files(
        spark, {"ACME & CO Bilanz.txt": b"", "probe.csv": b"", "sensor.csv": b""}, rules
    )
    expected = [
        ("ACME & CO Bilanz.txt", "financial", "narrative"),
        ("probe.csv", "sensors", None),
        ("sensor.csv", None, None),
    ]
    assert_rows_equal(files.select("path", "domain", "layout"), expected)


def test_sensor_columns_resolve_by_name_and_unclosed_quote_affects_only_one_line(spark):
    files = {
        "sensor_a.csv": b'timestamp,zone_id,temperature_c\nt1,"A,""1""", 1.5 \nt2,"B\nt3,C,0x1p3\n',
        "sensor_b.csv": b"\ntemperature_c,Zone_ID,timestamp,timestamp\n2,D,t4,t5\n",
    }
    parsed_df = readable(scan_sensor_files(route_test_files(spark, files)))
    expected = [
        ("t1", 'A,"1"', 1.5),
        ("t2", "B", None),
        ("t3", "C", None),
        ("t4", None, 2.0),
    ]
    assert_rows_equal(
        parsed_df.select("reading_time", "zone_id", "temperature_c"), expected
    )


def test_post_parsing_matches_standard_csv_reader(spark):
    rng = random.Random(11)
    tokens = [*',,,""" \n\n\rabé', '""', "\r\n"]
    texts = {
        f"tweets_{i}.csv": "id,tweet_text\n" + "".join(rng.choices(tokens, k=40))
        for i in range(1000)
    }
    texts["tweets_long.csv"] = 'tweet_text\n"' + 'a""\n' * 30_000 + '"' + ",x" * 30_000
    expected = [
        (path, row["tweet_text"])
        for path, text in texts.items()
        for row in brute_force.csv_rows(text)
        if not brute_force.is_blank(row.get("tweet_text"))
    ]
    files = route_test_files(
        spark, {path: text.encode() for path, text in texts.items()}
    )
    assert_rows_equal(readable(scan_post_files(files)), expected)


def test_report_parsing_does_not_hang_on_long_whitespace_runs(spark):
    padding = " " * 200_000
    text = f"competitor{padding}x{padding}\nCompetitor{padding}A{padding}- Year: 2020 Revenue: IDR 2"
    records = scan_report_files(
        route_test_files(spark, {"competitor.txt": text.encode()})
    )
    assert_rows_equal(records.select("company_name", "revenue"), [("Competitor A", 2)])


def test_docx_text_extracts_body_paragraphs():
    body = """
        <w:p><w:pPr><w:tabs><w:tab w:pos="720"/></w:tabs></w:pPr>
          <w:r><w:t>R&amp;</w:t></w:r><w:r><w:t>D </w:t><w:tab/><w:t/><w:br/></w:r>
          <w:hyperlink><w:r><w:t>link</w:t><w:br w:type="page"/></w:r></w:hyperlink>
          <w:del><w:r><w:delText>gone</w:delText></w:r></w:del></w:p>
        <w:tbl><w:tr><w:tc><w:p><w:r><w:t>cell</w:t></w:r></w:p></w:tc></w:tr></w:tbl>
        <w:p/><w:p><w:r><w:t>end</w:t></w:r></w:p>"""
    assert docx_text(docx(body)) == "R&D \t\nlink\n\nend"


@pytest.mark.parametrize("compress", [False, True])
def test_plain_pdf_text_extracts_pages_in_order(compress):
    first_page = rb"BT /F1 9 Tf 40 800 Td (a \(b\) (c) \351\\) Tj T* () Tj T* [(d) -20 <65>] TJ ET"
    second_page = b"BT (f) Tj 12 0 Td (g) Tj 0 -20 Td (h) Tj (i) ' ET"
    text = plain_pdf_text(pdf(first_page, second_page, compress=compress))
    assert text == "a (b) (c) é\\\n\nde\nfg\nh\ni\n"


def test_plain_pdf_text_handles_absolute_positioning_and_keywords_in_text():
    page = b"BT 1 0 0 1 40 800 Tm (/Differences) Tj 1 0 0 1 40 780 Tm (Do TJ) Tj ET"
    assert plain_pdf_text(pdf(page)) == "/Differences\nDo TJ\n"


@pytest.mark.parametrize(
    "content",
    [
        b"",
        pdf(b"")[:-10],
        pdf(b"").replace(b"/Catalog", b"/Catalog /Subtype /Type0"),
        pdf(b"") + b"/Encrypt 9 0 R",
        pdf(b"BT [(Competitor) -278 (X)] TJ ET"),
        pdf(b"BT 1 0 0 1 40 800 Tm (Competitor) Tj 1 0 0 1 99 800 Tm (X) Tj ET"),
        pdf(b"BT 40 800 Td (Competitor) Tj 1 0 0 1 99 800 Tm (X) Tj ET"),
        pdf(b"q /Form1 Do Q"),
    ],
)
def test_plain_pdf_text_rejects_malformed_or_unsupported_pdfs(content):
    with pytest.raises(ValueError, match="PDF"):
        plain_pdf_text(content)


def test_records_span_pdf_pages_and_decoder_is_configurable(spark, tmp_path):
    pages = (
        b"(Competitor P - Year: 2020) Tj T*",
        b"(Revenue: IDR 9 Net Income: IDR 1) Tj",
    )
    files = [
        {"path": "competitor.pdf", "modified_at": NOON, "content": pdf(*pages)},
        {"path": "competitor_2.pdf", "modified_at": NOON, "content": b""},
    ]
    data_dir = write_tables(tmp_path, {"landing_files": files})
    records = pdf_report_records(spark, data_dir)
    assert_rows_equal(records, [("competitor.pdf", "Competitor P", 2020, 9, 1)])

    texts = pdf_text_extract(spark, data_dir, decoder=lambda content: chr(content[1]))
    expected = [("competitor.pdf", True, "P"), ("competitor_2.pdf", False, None)]
    assert_rows_equal(texts.drop("error"), expected)


@pytest.fixture
def url(spark):
    return create_in_memory_database(spark)
