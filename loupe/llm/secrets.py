"""Secrets in text, confirmed by their structure.

Three plain patterns find assigned passwords and tokens, cloud access keys and long hex
strings. Beyond them, base64 and hex candidates are decoded and parsed: a private key counts
only if its encoding's nested lengths fit together, and a signed token only if its header is
JSON that names an algorithm.

Null texts count as empty and have no secrets. Spans are in code points, end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "private_key", "signed_token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# An ASN.1 sequence begins with the byte 0x30: M in base64.
# It may follow a line break that is written as backslash and letter.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nr]))(?:M[A-P]|b3BlbnNza)[A-Za-z0-9+/]{30}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{40,}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[yw][A-Za-z0-9_-]{8,})\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]+")
# Base64 up to a line break, real or written out, with blanks around it.
BASE64_LINE = re.compile(r"([A-Za-z0-9+/]+)(?:[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*)?")
# Object identifiers of password-based encryption begin so (PKCS #5 and PKCS #12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
MAX_KEY_BYTES = 65_536  # no private key comes near this; longer claims are not keys


def _header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, and start and end of the value, of the ASN.1 element at ``at``."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length >= 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > len(data):
            return None
        length, start = int.from_bytes(data[start : start + size], "big"), start + size
    return tag, start, start + length


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` is one whole private key: PKCS #1, PKCS #8 (encrypted or not), SEC 1, DSA or OpenSSH."""
    if data.startswith(b"openssh-key-v1\0"):
        return _openssh_length(data) == len(data)
    whole = _header(data, 0)
    if not whole or whole[0] != 0x30 or whole[2] != len(data):
        return False
    if _is_encrypted_key(data, whole[1]):
        return True
    tags, at = [], whole[1]
    while at < len(data):
        part = _header(data, at)
        if not part or part[2] > len(data):
            return False
        if not tags and (part[0] != 2 or part[2] - part[1] != 1 or data[part[1]] > 3):
            return False  # all begin with a small version number; certificates and public keys don't
        tags.append(part[0])
        at = part[2]
    if set(tags[:9]) == {2}:
        return len(tags) == 6 or len(tags) >= 9  # the numbers of a DSA or an RSA key
    return tags[1:3] in ([0x30, 4], [4, 0xA0], [4, 0xA1]) or tags[1:] == [4]


def _is_encrypted_key(data: bytes, at: int) -> bool:
    """Whether what stands from ``at`` on names a password-based encryption and holds bytes encrypted so."""
    method = _header(data, at)
    name = _header(data, method[1]) if method and method[0] == 0x30 else None
    if not name or name[0] != 6 or not data[name[1] : name[2]].startswith(PASSWORD_BASED):
        return False
    content = _header(data, method[2])
    return content is not None and content[0] == 4 and content[2] == len(data)


def _openssh_length(data: bytes) -> int:
    """Length of an OpenSSH key by its nested lengths, or 0 if they run past the end."""
    at = len(b"openssh-key-v1\0")

    def skip(at: int) -> int:
        return at + 4 + int.from_bytes(data[at : at + 4], "big") if 0 < at <= len(data) - 4 else 0

    for _ in range(3):  # cipher, key derivation and its options
        at = skip(at)
    if not 0 < at <= len(data) - 4:
        return 0
    count, at = int.from_bytes(data[at : at + 4], "big"), at + 4
    if not 1 <= count <= 16:
        return 0
    for _ in range(count + 1):  # public keys, and the private part
        at = skip(at)
    return at if at <= len(data) else 0


def _base64_key(text: str, start: int) -> int | None:
    """The end of the private key whose base64 begins at ``start``, line breaks included."""
    lines, at = [], start
    while line := BASE64_LINE.match(text, at, start + MAX_KEY_BYTES * 2):
        lines.append(line)
        at = line.end()
    letters = "".join(line[1] for line in lines)
    data = base64.b64decode(letters[: len(letters) // 4 * 4] + (letters[-(len(letters) % 4) :] + "==" if len(letters) % 4 > 1 else ""))[:MAX_KEY_BYTES]
    whole = _header(data, 0)
    length = _openssh_length(data) if data.startswith(b"openssh") else whole[2] if whole else 0
    if not 0 < length <= len(data) or not is_private_key(data[:length]):
        return None
    left = -(-length * 4 // 3)
    for line in lines:
        end = line.start() + min(left, len(line[1]))
        left -= len(line[1])
        if left <= 0:
            break
    while text[end : end + 1] == "=":
        end += 1
    return end


def _is_signed_token(header: str) -> bool:
    try:
        fields = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(fields, dict) and isinstance(fields.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end, by start and then by kind."""
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    after = 0
    for m in BASE64_KEY.finditer(text):
        if m.start() >= after and (end := _base64_key(text, m.start())):
            found.append(("private_key", m.start(), end))
            after = end
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and len(m[0]) <= 2 * MAX_KEY_BYTES and is_private_key(bytes.fromhex(m[0])):
            found.append(("private_key", *m.span()))
    found += [("signed_token", *m.span()) for m in SIGNED.finditer(text) if _is_signed_token(m[1])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secrets_of(text: Column) -> Column:
    """The array of secrets of each text."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(value)] for value in batch]
            yield pd.Series(spans, dtype=object)

    return scan(text)


def run_scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets of every document: counts of the plain patterns, and all spans."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = docs.select("doc_id", secrets_of(F.col("text")).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
