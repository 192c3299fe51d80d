"""Naive Python reference implementations of the file and text rules, to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import zipfile
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction
from xml.dom import minidom

import regex

from spokehouse.queries.files_sql import FILE_INVENTORY

WHITESPACE_PATTERN = r"\p{White_Space}"


def is_blank(text):
    return text is None or bool(regex.fullmatch(f"{WHITESPACE_PATTERN}*", text))


def words(text):
    normalized = regex.sub(r"n't(?![\p{L}\p{Nd}])", "", text.lower())
    tokens = regex.findall(r"[\p{L}\p{Nd}]+(?:-[\p{L}\p{Nd}]+)*", normalized)
    return [
        token
        for token in tokens
        if len(token) >= 3 and regex.fullmatch(r"\p{L}+", token)
    ]


def top_words(text):
    counts = Counter(words(text))
    return sorted(counts.items(), key=lambda entry: -entry[1])[:10]


def top_counts(counts, limit):
    return sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:limit]


def score(text, lexicon):
    """Compute the sentiment score. ``lexicon`` maps each word to its polarity and intensity."""
    values, prev_tokens = [], [None, None]
    for token in regex.findall(r"\p{L}+|!", text.lower()):
        polarity = lexicon.get(token, (None, None))[0]
        intensity = lexicon.get(prev_tokens[-1], (None, None))[1]
        if polarity is not None:
            negation_window = (
                prev_tokens[-1:] if intensity is None else prev_tokens[-2:]
            )
            value = polarity * (1 if intensity is None else intensity)
            values.append(
                value * -0.5 if {"no", "not", "never"} & set(negation_window) else value
            )
        elif token == "!" and values:
            values[-1] *= 1.25
        prev_tokens.append(token)
    return (
        sum(max(-1.0, min(1.0, value)) for value in values) / len(values)
        if values
        else 0.0
    )


def category(value):
    if abs(round(value, 9)) <= 0.1:
        return "Neutral"
    return "Positive" if value > 0 else "Negative"


def exact_mean(values):
    finite = [Fraction(repr(v)) for v in values if v is not None and math.isfinite(v)]
    return float(round(sum(finite) / len(finite), 2)) if finite else None


def csv_rows(text):
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    header, *rows = [row for row in reader if row] or [[]]
    return [dict(zip(header, row)) for row in rows]


def docx_text(content):
    xml = zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml")
    body = minidom.parseString(xml).getElementsByTagName("w:body")[0]
    whitespace_by_tag = {"w:tab": "\t", "w:br": "\n"}
    return "\n".join(
        "".join(
            (
                "".join(child.data for child in node.childNodes)
                if node.tagName == "w:t"
                else whitespace_by_tag.get(node.tagName, "")
            )
            for node in paragraph.getElementsByTagName("*")
        )
        for paragraph in body.childNodes
        if paragraph.nodeName == "w:p"
    )


def _null_on_overflow(amount):
    return amount if amount < 2**63 else None


def parse_statement_records(text):
    separator = rf"(?:(?!\n){WHITESPACE_PATTERN})+"
    header_pattern = rf"(?i)competitor{separator}(.+?){separator}-{separator}year:{separator}([0-9]{{4}})"
    parts = regex.split(header_pattern, text)[1:]
    for name, year, body in zip(parts[::3], parts[1::3], parts[2::3]):
        amounts, start = [], 0
        for label in ("revenue:", f"net{WHITESPACE_PATTERN}+income:"):
            if match := regex.search(
                f"(?i){label}{WHITESPACE_PATTERN}+idr{WHITESPACE_PATTERN}+([0-9,]+)",
                body,
                pos=start,
            ):
                digits = match[1].replace(",", "")
                start = match.end()
                amounts.append(_null_on_overflow(int(digits)) if digits else None)
        if len(amounts) == 2 and None not in amounts:
            prefix = "" if "competitor" in name.lower() else "Competitor "
            yield prefix + name.strip(), int(year), *amounts


def parse_narrative_record(text):
    def parse_amount_after(phrase):
        remainder = text.lower().partition(phrase)[2]
        match = regex.search(r" idr ([0-9.,]+) (juta|miliar|triliun)", remainder)
        if not match or match[1].count(",") > 1 or not match[1].strip(".,"):
            return None
        number = Fraction(match[1].translate({ord("."): None, ord(","): "."}))
        return _null_on_overflow(
            int(number * 1000 ** (2 + ["juta", "miliar", "triliun"].index(match[2])))
        )

    years = [
        int(year) for year in regex.findall("tahun fiskal ([0-9]{4})", text.lower())
    ]
    year = years[0] if years else None
    return (
        "Velmarra",
        year,
        parse_amount_after("pendapatan kotor"),
        parse_amount_after("laba bersih"),
    )


def _try_convert(convert, value):
    try:
        return convert(value)
    except (ValueError, TypeError, zipfile.BadZipFile):
        return None


def _parse_reading_date(cell):
    if regex.fullmatch(r"\d{4}-\d\d-\d\d \d\d?:\d\d:\d\d", cell):
        return datetime.strptime(cell, "%Y-%m-%d %H:%M:%S").date()
    return None


class ExpectedFileResults:
    """Expected outputs of the file processing jobs for a table of input files."""

    _READS = {
        "sensors": ["csv"],
        "social": ["csv", "txt"],
        "financial": ["txt", "docx"],
    }

    def __init__(self, duck):
        self.lexicon = {
            word: rest for word, *rest in duck.sql("FROM sentiment_lexicon").fetchall()
        }
        self.documents = []
        self.posts = []
        self.accounts = []
        self.statements = []
        self.narratives = []
        self.records = []
        self._readings = defaultdict(list)
        files = duck.sql(f"""
            SELECT path, domain, layout, extension, modified_at, content
            FROM ({FILE_INVENTORY}) JOIN landing_files USING (path, modified_at)""")
        for file in files.fetchall():
            self._take(*file)

    def _take(self, path, domain, layout, extension, modified_at, content):
        text = None
        if extension in self._READS.get(domain, []):
            text = _try_convert(
                docx_text if extension == "docx" else bytes.decode, content
            )
            if domain == "financial":
                text = (
                    regex.sub("\r\n?", "\n", text)
                    if text and extension == "txt"
                    else text
                )
                self.documents.append((path, text is not None, text))

        if domain not in ("sensors", "social") and layout not in (
            "statement",
            "narrative",
        ):
            status, count = "ignored", 0
        elif text is None:
            status, count = "rejected", 0
        elif domain == "sensors":
            status, count = "read", self._take_readings(text)
        elif domain == "social":
            status = "read"
            count = self._take_posts(path, extension, text)
        else:
            status = "read"
            count = self._take_report(path, layout, modified_at, text)
        self.accounts.append((path, domain, status, count))

    def _take_readings(self, text):
        parsed_rows = [
            (_try_convert(_parse_reading_date, row.get("timestamp")), row)
            for row in csv_rows(text)
        ]
        valid_rows = [
            (day, row) for day, row in parsed_rows if day and row.get("zone_id")
        ]
        for day, row in valid_rows:
            measures = [
                _try_convert(float, row.get(m))
                for m in ("temperature_c", "humidity_percent")
            ]
            self._readings[day, row["zone_id"]].append(measures)
        return len(valid_rows)

    def _take_posts(self, path, extension, text):
        if extension == "csv":
            raw_posts = [row.get("tweet_text") for row in csv_rows(text)]
        else:
            raw_posts = text.splitlines()
        valid_posts = [(path, post) for post in raw_posts if not is_blank(post)]
        self.posts += valid_posts
        return len(valid_posts)

    def _take_report(self, path, layout, modified_at, text):
        if layout == "statement":
            records = list(parse_statement_records(text))
            self.statements += [(path, *record) for record in records]
        else:
            record = parse_narrative_record(text)
            self.narratives.append((path, *record))
            records = [] if None in record[:3] else [record]
        self.records += [(path, modified_at, *record) for record in records]
        return len(records)

    def climate(self):
        return [
            (*key, *map(exact_mean, zip(*rows))) for key, rows in self._readings.items()
        ]

    def analysed_posts(self):
        scored = ((text, score(text, self.lexicon)) for _, text in self.posts)
        return [
            (text, value, category(value), top_words(text)) for text, value in scored
        ]

    def sentiment(self):
        groups = defaultdict(list)
        for _, value, label, word_counts in self.analysed_posts():
            groups[label].append((value, word_counts))
        for label, posts in groups.items():
            counts = Counter(
                word for _, word_counts in posts for word, _ in word_counts
            )
            yield label, len(posts), sum(v for v, _ in posts) / len(posts), top_counts(
                counts, 50
            )

    def figures(self):
        """Return (company, year, revenue, profit) for every record with a valid year."""
        return [record[2:] for record in self.records if record[3]]

    def newest_figures(self):
        """Yield the latest figures per company and year, with timestamp, count and restated flag."""
        versions = defaultdict(list)
        for _, modified_at, company, year, revenue, profit in self.records:
            versions[company, year].append((modified_at, revenue, profit))
        for key, reports in versions.items():
            reported_at, revenue, profit = max(
                reports, key=lambda r: (*r[:2], r[2] is not None, r[2])
            )
            restated = any(report[1] != revenue for report in reports)
            yield *key, revenue, profit, reported_at, len(reports), restated


def components(edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def page_rank(weights, steps):
    """Return (node, degree, weighted degree, PageRank score) from undirected edge weights."""
    adjacency = defaultdict(dict)
    for (a, b), weight in weights.items():
        adjacency[a][b] = adjacency[b][a] = weight
    total_weights = {node: sum(edges.values()) for node, edges in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(steps):
        contribs = {
            n: sum(scores[m] * w / total_weights[m] for m, w in adjacency[n].items())
            for n in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * contrib
            for node, contrib in contribs.items()
        }
    return [
        (node, len(adjacency[node]), total_weights[node], scores[node])
        for node in adjacency
    ]
