"""Test secret detection and redaction. All credentials are synthetic test data."""

import random

from spokehouse.llm.secrets import BASE_KINDS, Ownership, find_secrets, redact_secrets
from spokehouse.llm.spans import summarize_spans
from tests.helpers import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, SECRET_RULES, documents, span_digest

FILE_SCHEMA = "doc_id bigint, owner string, repo string, text string"
BY_REPOSITORY = Ownership(owner="owner", repository="repo")


def files(spark, rows):
    return spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], FILE_SCHEMA
    )


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    fragments = [
        "Token",
        "API_key",
        "passwd",
        "ſecret",
        "=",
        " : ",
        "'",
        "é😀",
        " ",
        "\n",
        "AKIA",
    ]
    fragments += ["Q7W2E9R4", "0a1b2c3d", "0a1b2c3d4e5f6789", "abcde"]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    actual = find_secrets(documents(spark, texts), Ownership(owner="doc_id"))
    expected = [
        (doc_id, *span_digest(text, SECRET_RULES)) for doc_id, text in enumerate(texts)
    ]
    assert all(any(row[kind_index] for row in expected) for kind_index in (1, 2, 3))
    assert_rows_equal(
        actual.select("doc_id", *summarize_spans(BASE_KINDS)).drop("spans"), expected
    )


def test_classifies_secrets_by_distinct_owners(spark):
    rows = [
        (owner, "demo", f"{owner} uses token=k8Zq41LmXw")
        for owner in ("ann", "bo", None)
    ]
    rows += [
        ("ann", repo, f"{repo}: secret=Jd93nVq0sP")
        for repo in ("a", "b", "c", "c", None)
    ]
    rows += [(owner, "mirror", "passwd=T5rr81oQzb") for owner in ("ann", "bo", "cy")]
    rows += [("ann", "a", "password=changeme api_key=aaaaaaaa")]
    spans = find_secrets(files(spark, rows), BY_REPOSITORY).selectExpr("inline(spans)")
    expected = [
        ("example", 3, 3, 3),
        ("owner_specific", 1, 4, 5),
        ("shared", 3, 3, 3),
        ("placeholder", 1, 1, 2),
    ]
    assert_rows_equal(
        spans.groupBy("verdict", "owners", "repositories").count(), expected
    )


def test_redacts_live_secrets_and_preserves_examples(spark):
    hex_token = "0a1b2c3d4e5f6789" * 2
    pem_boundary = "-----{} PRIVATE KEY-----".format
    examples = [
        (owner, "docs", f"{owner}: ghp_{'Zq8' * 4}{'Lm4x' * 4}") for owner in "abc"
    ]
    redacted = {
        f'é😀 token = "{hex_token}", then {hex_token[::-1]}': 'é😀 [secret]", then [secret]',
        "db://root:V9x2Lq7Rt1@host/": "db://[secret]@host/",
        f"{pem_boundary('BEGIN')}\nTm90IGEga2V5\n{pem_boundary('END')}!": "[secret]!",
        f"Bearer {'Hk3' * 4}{'w9Ps' * 4} and glpat-{'Nn5Uy' * 5}": "Bearer [secret] and [secret]",
        f"eyJ{'hbG7' * 3}.eyJ{'zdW1' * 3}.{'Sf8K' * 5}": "[secret]",
        f"{'q7X2mB9z' * 4} of {'LongClassName' * 3}2": f"[secret] of {'LongClassName' * 3}2",
        None: None,
    }
    docs = files(spark, examples + [("a", "app", text) for text in redacted])
    expected = [text for *_, text in examples] + list(redacted.values())
    assert_rows_equal(
        redact_secrets(docs, BY_REPOSITORY).select("doc_id", "text"),
        enumerate(expected),
    )
