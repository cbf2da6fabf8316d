"""Tests for secret detection patterns and ownership-based classification. All credentials here are fake test data."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from tagatlas.llm.queries import secret_ownership
from tagatlas.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    make_edge_case_documents,
    sort_records,
    read_stored_rows,
    table,
    write_data_folder,
)

SCHEMA = "doc_id bigint, text string, owner string, repository string"
SECRET_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}
COPIED = "q7Zr2LmX9vB4nT6kW1yH8dF3"
OWNED = "J5hG0sP3cV7xN2bR9mK4wQ6z"


def expected_base_columns(text):
    spans = sorted(
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rule_idx == target_idx for _, rule_idx, _ in spans)
        for target_idx in range(3)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span for _, _, span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_reference_regexes(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "\N{LATIN SMALL LETTER LONG S}ecret",
        "to\N{KELVIN SIGN}en",
    ]
    fragments += ["=", ": ", "'", " ", "\n", "😀", "AKIA", "Q7Z2X9", "0f3a9c1b" * 2]
    docs = [(n, "".join(rng.choices(fragments, k=40))) for n in range(10_000, 10_500)]
    docs += [
        *make_edge_case_documents(),
        *read_stored_rows(data_dir, "documents", "doc_id", "text"),
    ]
    input_dir = write_data_folder(
        tmp_path, documents=[(*doc, None, None, None) for doc in docs]
    )
    actual = secret_ownership(spark, input_dir).collect()
    assert sort_records(row[:5] for row in actual) == sort_records(
        (doc_id, *expected_base_columns(text)) for doc_id, text in docs
    )
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in SECRET_RULES
        )
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f"😀 Token = '{'0f3a9c1b' * 4}'",
        "apikey:AKIAQ7Z2X9Q7Z2X9",
        "password=1234567",
    ]
    input_dir = write_data_folder(
        tmp_path,
        documents=[(n, text, None, None, None) for n, text in enumerate(texts)],
    )
    spans = dict(secret_ownership(spark, input_dir).select("doc_id", "spans").collect())
    assert spans == {0: "assign:2:43,hex:11:43", 1: "assign:0:23,access:7:23", 2: ""}


@pytest.mark.usefixtures("small_batches")
def test_ownership_distinguishes_examples_from_live_secrets(spark):
    docs = [
        (n, f"use {COPIED} or token={COPIED[:12]}", f"owner{n % 5}", "docs")
        for n in range(60)
    ]
    docs += [(100 + n, f"é {OWNED}", "alone", f"app{n % 2}") for n in (0, 1, 2, 2)]
    docs += [
        (200, "password=changeme1", "alone", "app0"),
        (201, "AVeryLongButOrdinaryClassName2", "alone", "app0"),
    ]
    docs += [
        (300, "secret=r8Tq2Lx7", None, None),
        (301, "secret=r8Tq2Lx7", "second", None),
    ]
    actual = scan_secrets(
        table(spark, SCHEMA, docs), col("repository"), col("owner")
    ).collect()
    findings_by_id = {row.doc_id: list(map(tuple, row.findings)) for row in actual}
    assert len(actual) == len(docs)
    assert findings_by_id[0] == [("assign", 38, 50, "example", 5, 5)]
    assert (
        findings_by_id[100] == findings_by_id[102] == [("opaque", 2, 26, "live", 2, 1)]
    )
    assert findings_by_id[200] == [("assign", 9, 18, "uncertain", 1, 1)]
    assert findings_by_id[201] == []
    assert findings_by_id[300] == [("assign", 7, 15, "uncertain", 2, 2)]


def test_redaction_merges_overlapping_findings_and_preserves_other_content(spark):
    docs = [
        (1, f"😀 token='{'0f3a9c1b' * 4}' and {OWNED}.", "a", "b"),
        (1, "clean", "a", "b"),
    ]
    docs = table(spark, SCHEMA, [*docs, (None, None, None, None)])
    redacted_df = redact_secrets(docs, col("repository"), col("owner"))
    assert redacted_df.columns == docs.columns
    expected = [(1, "😀 token='[SECRET]' and [SECRET]."), (1, "clean"), (None, None)]
    assert sort_records(redacted_df.select("doc_id", "text").collect()) == sort_records(
        expected
    )
