"""Test the secret scanner against unanchored regexes. All credentials here are fake test values."""

import hashlib
import re
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit, size

from tallyband.llm import checksums, queries
from tallyband.llm.secret_scan import (
    SECRET_TYPES,
    PATTERN_SECRET_TYPES,
    SecretScanner,
    find_secrets,
    mask_secrets,
)
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
FRAGMENTS = [
    "token",
    "Secret",
    "PASSWD",
    "api_key",
    "apiKey",
    "=",
    ":",
    " ",
    '"',
    "AKIA",
    "akia",
    "ABCDEFG1",
    "abc",
]
FRAGMENTS += ["0123456789ab", "0" * 12, "é", "😀", "ſecret", "İ", "\n"]


def find_secrets_brute_force(text: str) -> list[tuple]:
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def encode_base_n(value: int, alphabet: bytes, num_digits: int) -> str:
    return bytes(
        alphabet[value // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(num_digits))
    ).decode()


def make_fake_token(prefix: str) -> str:
    body = "MadeUpForThisTest".ljust(30, "x")
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), checksums.BASE62, 6)


def make_fake_wallet_key() -> str:
    payload = bytes.fromhex("0488ade4") + bytes(74)
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        checksums.BASE58,
        111,
    )


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_prefiltered_scan_matches_brute_force(text):
    assert SecretScanner(PATTERN_SECRET_TYPES).spans(text) == find_secrets_brute_force(
        text
    )


def test_match_below_min_length_still_consumes_input():
    assert SecretScanner(SECRET_TYPES).spans("secret=token: longvalue") == []


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("github", make_fake_token("ghp_")),
        ("npm", make_fake_token("npm_")),
        ("wallet", make_fake_wallet_key()),
    ],
    ids=["github", "npm", "wallet"],
)
def test_single_corrupted_character_fails_checksum(kind, secret):
    assert SecretScanner(SECRET_TYPES).spans(f"é {secret} z") == [
        (kind, 2, 2 + len(secret))
    ]
    assert SecretScanner(SECRET_TYPES).spans(f"é {secret[:20]}Z{secret[21:]} z") == []


def test_bech32_matches_published_test_vectors():
    assert checksums.is_bech32(b"A12UEL5L") and checksums.is_bech32(
        b"abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert not checksums.is_bech32(b"A12UEL5M") and not SecretScanner(
        SECRET_TYPES
    ).spans("AGE-SECRET-KEY-1" + "Q" * 58)


def test_jwt_requires_valid_header_and_pem_requires_end_marker():
    token = "eyJhbGciOiJub25lIn0.eyJ4IjoxfQ." + "x" * 20
    pem_block = "-----BEGIN PRIVATE KEY-----\n" + "made up\n" * 9
    spans = SecretScanner(SECRET_TYPES).spans(
        f"{token} eyJxx{token[3:]} {pem_block} {pem_block}-----END PRIVATE KEY-----"
    )
    assert [span.kind for span in spans] == ["jwt", "private_key"]


def test_secret_scan_query_matches_brute_force_digests(spark, medium_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        load_table(spark, medium_dir, "documents").select("doc_id", "text")
    ):
        spans = find_secrets_brute_force(text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sum(bool(row[-1]) for row in expected) > 5
    assert_same_rows(queries.secret_scan(spark, medium_dir), expected)


def test_edge_case_rows_are_fully_scanned_and_masked(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (None, "a token=" + "ab" * 15 + " b"),
        (3, long_text + "f" * 10**6),
        *[(4, "passwd:123456")] * 2,
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(0).cast("long"))
    counts_df = find_secrets(docs_df).select("doc_id", size("secrets"))
    assert_same_rows(counts_df, [(1, 0), (2, 0), (None, 2), (3, 1), (4, 1), (4, 1)])
    masked_rows = [
        (1, None),
        (2, ""),
        (None, "a [REDACTED] b"),
        (3, long_text + "[REDACTED]"),
        *[(4, "[REDACTED]")] * 2,
    ]
    assert_same_rows(
        mask_secrets(docs_df),
        documents(spark, masked_rows).withColumn("n_chars", length("text")),
    )
    assert find_secrets(documents(spark, [])).isEmpty()
