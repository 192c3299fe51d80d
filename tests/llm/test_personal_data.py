"""Tests for PII detection and sanitisation. All names, addresses and numbers are synthetic."""

import math
import random
import re
from collections import defaultdict

import pytest

from spokehouse.llm.personal_data import (
    BASE_KINDS,
    Disclosure,
    find_personal_data,
    sanitise,
)
from spokehouse.llm.spans import summarize_spans
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, PII_RULES, documents, span_digest


def fisher_exact_p_value(left_docs, right_docs, num_docs):
    """Return the one-sided Fisher's exact p-value for two document sets, summed in exact integers."""
    tail_counts = (
        math.comb(len(left_docs), overlap)
        * math.comb(num_docs - len(left_docs), len(right_docs) - overlap)
        for overlap in range(len(left_docs & right_docs), len(right_docs) + 1)
    )
    return sum(tail_counts) / math.comb(num_docs, len(right_docs))


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(10)
    fragments = [
        *"..-- +@(_a",
        "é😀",
        "1.2",
        "0255.",
        "256",
        "4111 1111 1111 1111",
        "0000",
        "@b.c",
    ]
    fragments += ["+1 (017) 555-", "x" * 40]
    texts = [
        "".join(rng.choices(fragments, k=25)) for _ in range(2000)
    ] + EDGE_CASE_TEXTS[:7]
    pii_df = find_personal_data(documents(spark, texts))
    expected = [
        (doc_id, *span_digest(text, PII_RULES)) for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[kind_index] for row in expected) for kind_index in (1, 2, 3, 4))
    assert_rows_equal(
        pii_df.select("doc_id", *summarize_spans(BASE_KINDS)).drop("spans"), expected
    )


def test_disclosing_terms_match_reference_implementation(spark):
    rng, texts = random.Random(4), []
    for _ in range(400):
        person_id = rng.randrange(12)
        words = [f"{rng.randrange(10, 40)}word" for _ in range(9)]
        words[rng.randrange(9)] = f"{40 + person_id}name"
        words[4] = (
            f"p{person_id}@mail.example" if rng.random() < person_id / 12 else words[4]
        )
        texts.append(" ".join(words))

    docs_by_word = defaultdict(set)
    cooccurrences = defaultdict(set)
    for doc_id, words in enumerate(map(str.split, texts)):
        for word in words:
            docs_by_word[word].add(doc_id)
        for term in words[:4] + words[5:] if "@" in words[4] else ():
            cooccurrences[words[4], term].add(doc_id)
    disclosing_terms = {
        term
        for (entity, term), shared_docs in cooccurrences.items()
        if fisher_exact_p_value(docs_by_word[entity], docs_by_word[term], 400) <= 0.001
        and math.log(
            len(shared_docs) * 400 / len(docs_by_word[entity]) / len(docs_by_word[term])
        )
        >= 0.7 * math.log(400 / len(docs_by_word[entity]))
    }
    assert 2 < len(disclosing_terms) < 10
    expected = [
        (doc_id, *match.span())
        for doc_id, text in enumerate(texts)
        for match in re.finditer(r"\S+", text)
        if match[0] in disclosing_terms
    ]
    pii_df = find_personal_data(documents(spark, texts), Disclosure(max_share=0.7))
    terms_df = pii_df.selectExpr("doc_id", "inline(spans)").where("kind = 'term'")
    assert_rows_equal(terms_df.select("doc_id", "start", "end"), expected)


def test_terms_are_generalised_when_safe_and_otherwise_redacted(spark):
    texts = [
        f"{verb} Ölmann, Xyzzy: om@mail.example"
        for verb in ("ask", "see", "try", "mail")
    ]
    texts += [
        "😀 İ ÖLMANN—xyzzy",
        "pay 4111 1111 1111 1111 from 10.0.0.1 or +1 (017) 555-0100",
    ]
    texts += ["copied rare phrase at cp@mail.example"] * 5
    texts += [f"ask see try mail about öl {i}" for i in range(100)] + EDGE_CASE_TEXTS
    text_by_id = dict(collect_rows(sanitise(documents(spark, texts)).drop("spans")))
    assert text_by_id[0] == "ask öl…, [term]: [email]"
    assert text_by_id[4] == "😀 İ öl…—[term]"
    assert text_by_id[5] == "pay [card] from [ip] or [phone]"
    assert text_by_id[6] == "[term] [term] [term] [term] [email]"
    assert [text_by_id[doc_id] for doc_id in range(11, len(texts))] == texts[11:]


@pytest.mark.parametrize(
    "ids", [range(2000), [7] * 2000], ids=["copies", "repeated rows"]
)
def test_sanitises_name_in_heavily_duplicated_signature(spark, ids):
    rows = [(doc_id, "regards, Jane Doe, jd@mail.example") for doc_id in ids]
    rows += [(doc_id, "regards to jam and dogs") for doc_id in range(2000, 5000)]
    sanitised_df = sanitise(spark.createDataFrame(rows, "doc_id bigint, text string"))
    expected = [("regards, ja… do…, [email]", 2000), ("regards to jam and dogs", 3000)]
    assert_rows_equal(sanitised_df.groupBy("text").count(), expected)


@pytest.mark.parametrize(("others", "single"), [(100, "Xyzzy"), (2000, "[term]")])
def test_redacts_rare_terms_only_when_statistically_significant(spark, others, single):
    texts = [
        "ask Xyzzy: a@mail.example",
        "ask Quux: b@mail.example",
        "see Quux: b@mail.example",
    ]
    expected = [f"ask {single}: [email]", "ask [term]: [email]", "see [term]: [email]"]
    background_texts = ["ask and see"] * others
    sanitised_df = sanitise(documents(spark, texts + background_texts))
    assert_rows_equal(
        sanitised_df.drop("spans"), list(enumerate(expected + background_texts))
    )


@pytest.mark.parametrize("near", [0, 50])
def test_redacts_name_regardless_of_distance_from_email(spark, near):
    body = "thank you for the letter that you sent us last week"
    texts = [f"{body} Xyzzy x@mail.example"] * near
    texts += [f"Xyzzy, {body} x@mail.example"] * (100 - near) + [body] * 9900
    name_redacted_texts = (text.replace("Xyzzy", "[term]") for text in texts)
    expected = (
        text.replace("x@mail.example", "[email]") for text in name_redacted_texts
    )
    assert_rows_equal(
        sanitise(documents(spark, texts)).drop("spans"), list(enumerate(expected))
    )


def test_sanitises_every_name_in_long_contact_list(spark):
    text = ", ".join(f"xy{i} p{i}@mail.example" for i in range(20_000))
    result = (
        sanitise(documents(spark, [text] + ["plain"] * 2000))
        .where("doc_id = 0")
        .first()
    )
    assert result.text == ", ".join(["[term] [email]"] * 20_000)
    assert len(result.spans) == 40_000


def test_sanitises_every_email_in_long_list(spark):
    text = "é " + ", ".join(["a@mail.example"] * 30_000)
    expected = "é " + ", ".join(["[email]"] * 30_000)
    assert sanitise(documents(spark, [text])).select("text").first().text == expected
