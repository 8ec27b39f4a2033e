"""Tests for credential detection. All keys, passwords and hosts are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from dimledger.llm.plans import credential_spans
from tests.llm.texts import create_documents_df
from tests.support import to_multiset

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "madeUp0/" * 5
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
BASE_RULES = [
    ("assign", rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
# Maps each input text to its expected matches.
CASES = {
    f"{ACCESS} \U0001f33f {OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"only {OPAQUE} and pin = 1234": [],
    "user=ida host=db.example.com https://example.com/docs": [],
    f"{ACCESS}{' ' * 256}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
    f"{OPAQUE}{' ' * 257}{ACCESS}": [("opaque", OPAQUE), ("access", ACCESS)],
    f"{ACCESS}\r\n \r\n{OPAQUE}": [("access", ACCESS)],
    "[a]\nuser=ida\n[b]\nhost=db:5432\npwd=x!y?": [
        ("host", "db:5432"),
        ("passcode", "x!y?"),
    ],
    "see pg://ida:pw@db.example.com/x.": [
        ("url_user", "ida"),
        ("url_password", "pw"),
        ("url", "db.example.com/x"),
    ],
    f"https://example.com/{OPAQUE}": [],
    "client_id: app7, secret: 'made-up'": [
        ("account", "app7"),
        ("assign", "secret: 'made-up"),
    ],
    "x " * 500_000 + ACCESS: [("access", ACCESS)],
}


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    text = f"\U0001f33f Token = '{'0a' * 12}' password=short"
    create_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spans = "assign:2:35,hex:11:35"
    expected = 1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans
    assert to_multiset(credential_spans(spark, str(tmp_path))) == to_multiset(
        [expected]
    )
