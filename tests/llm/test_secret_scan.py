"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
import time
from hashlib import sha256

import pytest

from rainspark.llm.queries import secret_spans
from rainspark.llm.secret_scan import find_secret_spans, redact_secrets, scan_secrets
from rainspark.sources.tables import load_table
from tests.llm.corpora import documents
from tests.support import records, values


def detect_secrets(text):
    return [
        (span.kind, text[span.start : span.end]) for span in find_secret_spans(text)
    ]


@pytest.mark.parametrize(
    "text",
    [
        'db_password = "Tr0ub4!"',
        "const dbPassword: string = `Tr0ub4!`;",
        '{"user": "ann", "clientSecret": "Tr0ub4!"}',
        "database:\n  pwd: Tr0ub4!\n  port: 5432",
        "export PRIVATE_KEY=Tr0ub4!",
        "$config['passphrase'] => 'Tr0ub4!'",
        '#define AUTH_TOKEN "Tr0ub4!"',
        "<login><password>Tr0ub4!</password></login>",
        "connect(host='db', password='Tr0ub4!')",
        "run --password=Tr0ub4! now",
        "GET /login?user=ann&pwd=Tr0ub4!&next=1",
    ],
)
def test_detects_secret_literal_in_each_syntax(text):
    assert detect_secrets(text) == [("literal", "Tr0ub4!")]


@pytest.mark.parametrize(
    "text",
    [
        'a = "Tr0u"\nb = "b4d!"\nboth = a + b\nother = "N0t-it!"\npassword = both',
        'A=Tr0u\nB="b4d!"\nSECRET="${A}$B"',
        'x = "Tr0u"\nx += "b4d!"\ntoken = f"{x}"',
    ],
)
def test_detects_secrets_through_constant_propagation(text):
    assert detect_secrets(text) == [("constant", "Tr0u"), ("constant", "b4d!")]


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Tr0ub4!"',
        'a = "Tr0ub4!"\na = input()\npassword = a',
        'password_file = "/etc/App1/pw"',
        'password = "<fill in>"\ntoken = "${TOKEN}"\nsecret = "********"',
        'if password == "Tr0ub4!":',
        "password = vault2.read()",
        "The secret: nothing. Password: Required.",
        'tokenizer = "Byte50k!"',
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert detect_secrets(text) == []


def test_allows_overlap_between_kinds_and_drops_short_matches():
    hex_digits = "0123456789abcdef"
    access_key = "AKIA" + "X" * 14
    text = f"☔ API_key: '{hex_digits}' {access_key} {access_key[:-1]} {hex_digits[:-1]} toKen=abcdefghijklm"
    expected = [
        ("assign", f"API_key: '{hex_digits}"),
        ("hex", hex_digits),
        ("access", access_key),
    ]
    assert detect_secrets(text) == expected


def test_scans_adversarial_input_in_linear_time():
    exponential_concat = 'a = "Tr0ub4!"\n' + "a = a + a\npassword = a\n" * 20_000
    start_time = time.perf_counter()
    assert detect_secrets(exponential_concat) == [("constant", "Tr0ub4!")]
    for text in (
        "a" * 10**6 + ":",
        "a=" * 10**5 + "(",
        'a="' + "x" * 10**6,
        "<a>" * 10**5 + "</",
    ):
        find_secret_spans(text)
    assert time.perf_counter() - start_time < 20


def test_query_matches_reference_regexes(spark, fleet):
    assign_pattern = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    texts = values(load_table(spark, fleet, "documents"), "text", "doc_id")
    actual = records(secret_spans(spark, fleet), "doc_id")
    for text, row in zip(texts, actual, strict=True):
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        entries = [entry for _, _, entry in spans]
        assert row["base_sha256"] == sha256(",".join(entries).encode()).hexdigest()
        assert set(entries) <= set(row["spans"].split(","))
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(entries)
    assert any(row["spans"] for row in actual)


def test_redaction_preserves_key_names_and_removes_all_secrets(spark):
    docs = documents(spark, ['é token = "0123456789abcdef0" pwd=Tr0ub4! end', "f" * 16])
    redacted_df = redact_secrets(docs)
    expected = ['é token = "[REDACTED]" pwd=[REDACTED] end', "[REDACTED]"]
    assert values(redacted_df, "text", "doc_id") == expected
    assert values(scan_secrets(redacted_df), "secrets") == [[], []]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert values(scan_secrets(odd_docs), "secrets") == [[]] * odd_docs.count()
    assert redact_secrets(odd_docs).collect() == odd_docs.collect()
    assert redact_secrets(scan_secrets(no_docs)).collect() == []
