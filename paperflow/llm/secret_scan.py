"""Finds credentials in texts, with structural confirmation.

Assignments to secret-like names, cloud access keys and long hexadecimal runs are reported by
their pattern.  Encoded keys and signed tokens look like any other base64, so a candidate is
decoded and parsed first: nested lengths of a key encoding must add up, and the header of a
signed token must name its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperflow.sources.tables import read_table, spread

# Kinds reported by pattern alone, then those that need a parsed structure; spans sort in this order.
PATTERN_KINDS = ("assign", "access", "hex")
PARSED_KINDS = ("private_key", "openssh_key", "signed_token")
KINDS = PATTERN_KINDS + PARSED_KINDS

_assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_names = ("password", "passwd", "secret", "token", "api")
_access = re.compile(r"AKIA[A-Z0-9]+")
_hex = re.compile(r"[0-9a-f]{24,}")
_hex_bytes = bytes(120 if chr(b) in "0123456789abcdefABCDEF" else 32 for b in range(256))
# A DER sequence starts with byte 0x30, which is M in base64; an escaped line break may stand before it.
_base64_key = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))M[A-Za-z0-9+/]{15,}")
# Lines of a folded key: real or escaped line breaks, with spaces or tabs around them or in their place.
_folded = re.compile(r"[A-Za-z0-9+/]+(?:(?:[ \t\r\n]|\\n)+[A-Za-z0-9+/]+)*")
_line = re.compile(r"\\n|[A-Za-z0-9+/]+")
_hex_key = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){20,}")
_openssh = re.compile(r"b3BlbnNzaC1rZXktdjEA[A-Za-z0-9+/]*(?:(?:\r?\n|\\n)[A-Za-z0-9+/]+)*={0,2}")
_token = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, folded or not, padded or not; b"" when it is none."""
    plain = re.sub(r"\\n|[\r\n=]", "", text).translate({45: 43, 95: 47})
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """DER elements (tag, content) that fill ``data`` exactly, else None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 128:
            more = size & 127
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size, at = int.from_bytes(data[at:at + more], "big"), at + more
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """True for a PKCS#1, PKCS#8, DSA or EC private key in DER whose nested lengths all fit."""
    outer = _elements(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = _elements(outer[0][1])
    if not inner or inner[0][0] != 2 or len(inner[0][1]) != 1:
        return False
    tags = [tag for tag, _ in inner[1:]]
    if tags[:2] == [0x30, 4]:  # PKCS#8: algorithm, then the key
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 6
    # EC: the key, then optional parameters; RSA and DSA: whole numbers only.
    return tags[:1] == [4] and all(t in (0xA0, 0xA1) for t in tags[1:]) or len(tags) in (5, 8) and set(tags) == {2}


def private_key_end(text: str, start: int) -> int | None:
    """Where the base64 private key that begins at ``start`` ends, or None if there is none.

    The key says how long it is, so text right after it does no harm.
    """
    head = base64.b64decode(text[start:start + 8])
    more = head[1] & 127 if head[1] & 128 else 0
    if more > 4:
        return None
    size = 2 + more + (int.from_bytes(head[2:2 + more], "big") if more else head[1])
    missing, lines = -(-size * 4 // 3), []
    # Folds take less room than the key itself, indented ones included.
    for line in _line.finditer(_folded.match(text, start, start + 2 * missing + 100)[0]):
        if line[0] != "\\n":
            lines.append(line[0][:missing])
            missing -= len(lines[-1])
            if not missing:
                end = start + line.start() + len(lines[-1])
                padding = re.compile("={0,2}").match(text, end)
                return padding.end() if is_private_key(_decoded("".join(lines))[:size]) else None
    return None


def is_openssh_key(data: bytes) -> bool:
    """True if the length-prefixed fields of an OpenSSH private key fit its size."""
    at = 15
    for _ in range(3):  # cipher, key derivation and its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return data[:15] == b"openssh-key-v1\0" and at + 4 < len(data) and int.from_bytes(data[at:at + 4], "big") >= 1


def is_signed_token(text: str) -> bool:
    """True if the first two parts are JSON objects and the header names an algorithm."""
    try:
        header, claims = (json.loads(_decoded(part)) for part in text.split(".")[:2])
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind; positions are code points."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in _names):
        found += [("assign", *m.span()) for m in _assign.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _access.finditer(text) if m.end() - m.start() >= 20]
    if b"x" * 24 in text.encode("utf-8", "surrogatepass").translate(_hex_bytes):
        found += [("hex", *m.span()) for m in _hex.finditer(text)]
        found += [("private_key", *m.span()) for m in _hex_key.finditer(text) if is_private_key(bytes.fromhex(m[0]))]
    keys = ((m.start(), private_key_end(text, m.start())) for m in _base64_key.finditer(text))
    found += [("private_key", start, end) for start, end in keys if end]
    if "b3BlbnNzaC1rZXktdjEA" in text:
        found += [("openssh_key", *m.span()) for m in _openssh.finditer(text) if is_openssh_key(_decoded(m[0]))]
    if "eyJ" in text:
        found += [("signed_token", *m.span()) for m in _token.finditer(text) if is_signed_token(m[0])]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row; ``spans`` lists kind, start and end of each secret in the text.

    Null and empty texts have none.  Rows repeat and ids may be null as in ``docs``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)] for t in frame["text"]]
            yield pd.DataFrame({"id": frame["id"].astype("Int64"), "spans": spans})

    rows = spread(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInPandas(run, "id long, spans array<struct<kind: string, start: long, end: long>>")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and the places of all of them."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan(read_table(spark, folder, "documents", ["doc_id", "text"]))
    plain = F.filter("spans", lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select(F.col("id").alias("doc_id"), *map(count, PATTERN_KINDS),
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
