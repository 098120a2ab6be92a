"""Checksum and header validation to distinguish real credentials from strings that only match their format."""

import base64
import hashlib
import json
import string
import zlib

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
BASE62 = (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = b"qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: bytes, alphabet: bytes) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def has_crc32_suffix(token: bytes) -> bool:
    """Check that the token's last six base-62 digits are the CRC-32 of the payload that follows its prefix."""
    body = token.partition(b"_")[2]
    return zlib.crc32(body[:-6]) == _decode_base_n(body[-6:], BASE62)


def is_base58check(key: bytes) -> bool:
    """Check that the last four decoded bytes match the first four bytes of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def is_bech32(key: bytes) -> bool:
    """Verify the Bech32 checksum: the polymod of the prefix and data must equal 1."""
    prefix, _, data = key.lower().rpartition(b"1")
    values = [
        *(char >> 5 for char in prefix),
        0,
        *(char & 31 for char in prefix),
        *map(BECH32.index, data),
    ]
    checksum = 1
    for value in values:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def has_signed_header(token: bytes) -> bool:
    """Check that a JWT's header decodes to a JSON object with an ``alg`` field."""
    try:
        header = json.loads(base64.urlsafe_b64decode(token.partition(b".")[0] + b"=="))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header
