"""Credentials in text: pattern matches, and encoded keys confirmed by structure.

Plain patterns find assignments (``token = "..."``), access key ids and long
hexadecimal strings.  Longer base64 or hexadecimal strings may also be keys;
they are reported only when decoding them gives what such a key must look
like: nested DER lengths that fill the value exactly, the length-prefixed
fields of an SSH key, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellgate.llm.columns import read_documents, share_library, whole_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
_ARMOUR = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s]+)-----END [A-Z0-9 ]+-----")
_HEX_ONLY = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
_SSH_NAME = re.compile(rb"(ssh|ecdsa|sk-ssh|sk-ecdsa)-[a-z0-9@.-]+")

Span = tuple[str, int, int]


def _decoded(text: str) -> bytes | None:
    """Bytes of a base64 text, in either alphabet and with or without padding."""
    body = re.sub(r"\s+", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of the DER values in ``data``, if they fill it exactly."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            width = length & 0x7F
            if width > 4 or at + width > len(data):
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def _is_der_key(data: bytes) -> bool:
    """One SEQUENCE of at least two values, its nested sequences well formed, with a key-sized value."""
    outer = _der_fields(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = _der_fields(outer[0][1])
    if not inner or len(inner) < 2:
        return False
    if any(tag == 0x30 and _der_fields(value) is None for tag, value in inner):
        return False
    return any(tag in (0x02, 0x03, 0x04) and len(value) >= 16 for tag, value in inner)


def _is_ssh_key(data: bytes) -> bool:
    """Length-prefixed fields that fill the value, the first one an algorithm name."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        length = int.from_bytes(data[at:at + 4], "big")
        if at + 4 + length > len(data):
            return False
        fields.append(data[at + 4:at + 4 + length])
        at += 4 + length
    return at == len(data) and len(fields) >= 2 and _SSH_NAME.fullmatch(fields[0]) is not None


def _is_signed_header(text: str) -> bool:
    data = _decoded(text)
    try:
        header = json.loads(data) if data and data[:1] == b"{" else None
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _key_kind(data: bytes | None) -> str | None:
    if not data:
        return None
    return "der_key" if _is_der_key(data) else "ssh_key" if _is_ssh_key(data) else None


def pattern_spans(text: str) -> Iterator[Span]:
    """Matches of the plain patterns, as (kind, start, end) in code points."""
    for m in _ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 8:
            yield "assign", m.start(), m.end()
    for m in _ACCESS.finditer(text):
        yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def confirmed_spans(text: str) -> Iterator[Span]:
    """Encoded keys and signed tokens whose decoded structure is right."""
    armoured = []
    if "-----BEGIN " in text:
        for m in _ARMOUR.finditer(text):
            if kind := _key_kind(_decoded(m[1])):
                armoured.append((m.start(), m.end()))
                yield kind, m.start(), m.end()
    signed = []
    if "." in text:
        for m in _SIGNED.finditer(text):
            if _is_signed_header(m[1]):
                signed.append((m.start(), m.end()))
                yield "signed_token", m.start(), m.end()
    for m in _ENCODED.finditer(text):
        if any(a <= m.start() < b for a, b in armoured) or any(a <= m.start() < b for a, b in signed):
            continue
        found = m[0]
        kind = _key_kind(bytes.fromhex(found)) if _HEX_ONLY.fullmatch(found) else None
        if kind := kind or _key_kind(_decoded(found)):
            yield kind, m.start(), m.end()


def find_spans(text: str) -> list[Span]:
    spans = [*pattern_spans(text), *confirmed_spans(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPAN_TYPE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


@F.arrow_udf(T.ArrayType(_SPAN_TYPE))
def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], type=kind)


def redacted(text: str) -> str:
    """``text`` with each found secret, overlapping ones together, replaced by its kind."""
    out, at = [], 0
    for kind, start, end in find_spans(text):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([None if (t := x.as_py()) is None else redacted(t) for x in texts], type=pa.string())


def scan(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """``df`` with an array of the spans found in each whole text.

    NULL and empty texts have no spans.  Positions count code points and the
    end is exclusive.  A column named ``output`` is replaced.
    """
    return df.withColumn(output, _spans(whole_text(text)))


def redact(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with secrets in ``text`` replaced by their kind in brackets; NULL stays NULL."""
    return df.withColumn(text, _redacted(F.col(text)))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds and all spans as text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = scan(docs).select("doc_id", "secrets")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = of_kind(*BASE_KINDS)
    return found.select("doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def redact_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their secrets masked; a changed text gets a new length."""
    share_library(spark)
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns) if "n_chars" in docs.columns else clean
