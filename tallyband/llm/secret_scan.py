"""Detect and mask credentials in a single pass, without a shuffle.

An Aho-Corasick automaton searches for the keywords of all secret types at once. Each type's regex runs only at the
offsets of its keywords, and a match is reported only if its embedded checksum, if any, is valid.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from tallyband.llm import checksums
from tallyband.llm.columns import recount_chars, sanitised_text

MASK = "[REDACTED]"

# A bare hex key has no keyword, so search for this run of zeros in a copy of the text with all hex digits mapped to 0.
HEX_RUN = "0" * 24
HEX_TO_ZERO_TABLE = bytes.maketrans(b"123456789abcdef", b"0" * 15)


class SecretType(NamedTuple):
    """A secret detection rule. Every ``pattern`` match starts with one of the lowercase ``keywords``, ignoring case."""

    name: str
    keywords: tuple[str, ...]
    pattern: bytes
    is_valid: Callable[[bytes], bool] = bool


# Detected by pattern only. If a pattern has a capture group, the group is the secret value and the rest is its label.
PATTERN_SECRET_TYPES = (
    SecretType(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 6,
    ),
    SecretType("access", ("akia",), rb"AKIA[A-Z0-9]+", lambda key: len(key) >= 20),
    SecretType("hex", (HEX_RUN,), rb"[0-9a-f]{24,}"),
)

# Publicly documented credential formats that can be validated to rule out false positives.
VERIFIED_SECRET_TYPES = (
    SecretType(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rb"gh[pousr]_[A-Za-z0-9]{36}",
        checksums.has_crc32_suffix,
    ),
    SecretType("npm", ("npm_",), rb"npm_[A-Za-z0-9]{36}", checksums.has_crc32_suffix),
    SecretType(
        "age",
        ("age-secret-key-1",),
        rb"AGE-SECRET-KEY-1[02-9AC-HJ-NP-Z]{58}",
        checksums.is_bech32,
    ),
    SecretType(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rb"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        checksums.is_base58check,
    ),
    SecretType(
        "jwt",
        ("eyj",),
        rb"(?<![\w-])eyJ[\w-]++\.eyJ[\w-]++\.[\w-]{16,}",
        checksums.has_signed_header,
    ),
    SecretType(
        "private_key",
        ("-----begin ",),
        rb"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!-))++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        lambda block: len(block) >= 100,
    ),
)

SECRET_TYPES = PATTERN_SECRET_TYPES + VERIFIED_SECRET_TYPES


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class SecretScanner:
    """Keyword automaton and compiled regexes for the given secret types. Built once per task."""

    def __init__(self, secret_types: Sequence[SecretType]):
        self.kinds = secret_types
        self.patterns = [
            re.compile(secret_type.pattern) for secret_type in secret_types
        ]
        types_by_keyword = defaultdict(list)
        for type_idx, secret_type in enumerate(secret_types):
            for keyword in secret_type.keywords:
                types_by_keyword[keyword].append(type_idx)
        self.automaton = ahocorasick.Automaton()
        for keyword, type_indices in types_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), type_indices))
        self.automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the spans of all secrets in ``text``, sorted by start offset and then by secret type order."""
        ascii_bytes = text.encode("ascii", "replace")
        hex_zeroed = ascii_bytes.translate(HEX_TO_ZERO_TABLE).decode()
        variants = (
            [ascii_bytes.lower().decode(), hex_zeroed]
            if HEX_RUN in hex_zeroed
            else [ascii_bytes.lower().decode()]
        )
        keyword_hits = heapq.merge(*map(self.automaton.iter, variants))
        matches, scan_offsets = [], [0] * len(self.kinds)
        for last_idx, (length, type_indices) in keyword_hits:
            start = last_idx + 1 - length
            for type_idx in type_indices:
                if start >= scan_offsets[type_idx] and (
                    match := self.patterns[type_idx].match(ascii_bytes, start)
                ):
                    scan_offsets[type_idx] = match.end()
                    if self.kinds[type_idx].is_valid(match[match.lastindex or 0]):
                        matches.append((start, type_idx, match.end()))
        return [
            Span(self.kinds[type_idx].name, start, end)
            for start, type_idx, end in sorted(matches)
        ]

    def masked(self, text: str, mask: str) -> str:
        """Replace each secret in ``text`` with ``mask``, merging overlapping spans."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], mask]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame, secret_types: Sequence[SecretType] = SECRET_TYPES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` ordered by start, then type.

    Matches of the same type are leftmost and non-overlapping; a match that fails validation still consumes its span.
    Matches of different types may overlap. Null and empty texts yield an empty array. Each row is scanned in full
    and independently, so null or duplicate IDs have no effect. Other columns are ignored.
    """
    spans_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    @arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(secret_types)
        for texts in batches:
            yield pa.array([scanner.spans(text.as_py()) for text in texts], spans_type)

    return docs.select("doc_id", scan_texts(sanitised_text()).alias("secrets"))


def mask_secrets(
    docs: DataFrame, secret_types: Sequence[SecretType] = SECRET_TYPES, mask: str = MASK
) -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects with ``mask``, preserving all rows, columns and nulls."""

    @arrow_udf("string")
    def mask_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(secret_types)
        for texts in batches:
            yield pa.array(
                [scanner.masked(text.as_py(), mask) for text in texts], texts.type
            )

    return recount_chars(
        docs.withColumn(
            "text", when(col("text").isNotNull(), mask_texts(sanitised_text()))
        )
    )
