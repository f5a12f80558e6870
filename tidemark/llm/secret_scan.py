"""Find secrets in text: known formats, and literals assigned to sensitive names.

Three formats are always reported: values behind words such as ``password`` or ``token``, access key
ids, and long runs of hexadecimal digits.  Beyond them, source and configuration syntax is read as
pairs of a name and a literal (``name = "x"``, ``name: x``, ``"name": "x"``, ``name := 'x'``).  A name
assigned from another name takes over its literal, however long the chain.  A literal is reported as
``literal`` when one of its names is sensitive and the text looks like a secret: long enough, of
several kinds of characters, and no placeholder.

Defined cases: a missing or empty text has no secret; a name assigned to itself in a circle has no
literal; other columns are ignored, or kept by ``redact_secrets``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import utf8

KINDS = ("assign", "access", "hex", "literal")
#: Parts of names that hold secrets, with the weight each gives a literal.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 2, "secret": 3, "credential": 3, "credentials": 3, "token": 3,
             "apikey": 3, "key": 2, "auth": 2, "private": 1, "access": 1, "signing": 1, "encryption": 1, "bearer": 2}
ENOUGH = 4

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_OPERATOR = re.compile(r":=|=>|[:=](?![:=/])")
_VALUE = re.compile(r"""[\x20\t]*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;(){}\[\]]+))""")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER = re.compile(r"(?i)^(?:[$%<{].*|.*(?:example|changeme|placeholder|your[_-]).*|(.)\1*|https?:.*)$")

Span = tuple[int, int, int]


def pairs(text: str) -> Iterator[tuple[str, str, int, bool]]:
    """Name, value, start of the value and whether it is quoted, for each assignment."""
    for m in _OPERATOR.finditer(text):
        end = m.start()
        while end and text[end - 1] in " \t\"']":
            end -= 1
        start = end
        while start and text[start - 1] in _NAME:
            start -= 1
        value = _VALUE.match(text, m.end())
        if start < end and value:
            kind = value.lastindex
            yield text[start:end].strip(".-"), value[kind], value.start(kind), kind < 3


def name_weight(name: str) -> int:
    parts = [p.lower() for p in _PART.findall(name)]
    return sum(SENSITIVE.get(p, 0) for p in {*parts, *(a + b for a, b in zip(parts, parts[1:]))})


def literal_weight(literal: str) -> int:
    """How much a literal looks like a secret: length and kinds of characters."""
    if len(literal) < 8 or _PLACEHOLDER.match(literal) or re.search(r"\s", literal):
        return 0
    kinds = sum(bool(re.search(k, literal)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return (kinds > 1) + (kinds > 2) + (len(literal) >= 16)


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, tuple[int, str]] = {}
    found = set()
    for name, value, at, quoted in pairs(text):
        if not quoted and value in literals:
            at, value = literals[value]
        elif not quoted and not re.search(r"\d", value):
            # A bare word is a reference to a name not seen, or prose.
            literals.pop(name, None)
            continue
        literals[name] = at, value
        named, looks = name_weight(name), literal_weight(value)
        if named > 1 and looks and named + looks >= ENOUGH:
            found.add((at, at + len(value)))
    return sorted(found)


def find_secrets(text: str, maybe_hex: bool = True) -> list[Span]:
    """Start, kind and end of every secret, in order of start and kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(w in lower for w in _WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    if maybe_hex:
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        base = list(spans)
        spans += [(a, 3, b) for a, b in assigned_secrets(text) if not any(s <= a and b <= e for s, _, e in base)]
    return sorted(spans)


_HEXADECIMAL = np.isin(np.arange(256), list(b"0123456789abcdef"))


def long_hex(texts: pa.Array) -> np.ndarray:
    """Which texts may hold 16 hexadecimal digits in a row."""
    data, bounds = utf8(texts)
    other = np.concatenate([[-1], np.flatnonzero(~_HEXADECIMAL[data]), [len(data)]])
    run = np.flatnonzero(np.diff(other) > 16)
    edge = np.zeros(len(texts) + 1, np.int64)
    # A run may reach over the border of texts; each text it touches is looked at.
    np.add.at(edge, np.searchsorted(bounds, other[run] + 1, "right") - 1, 1)
    np.add.at(edge, np.searchsorted(bounds, other[run + 1] - 1, "right"), -1)
    return np.cumsum(edge[:-1]) > 0


def _scan(part: pa.RecordBatch) -> tuple[list[str], list[list[Span]]]:
    texts = [t or "" for t in part["text"].to_pylist()]
    return texts, [find_secrets(t, h) for t, h in zip(texts, long_hex(part["text"]))]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (``kind``, ``start``, ``end`` in characters, end exclusive) of every document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for part in _pieces(batches):
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in _scan(part)[1]]
            yield pa.record_batch([part["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redact_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mask``; all columns and rows stay."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            texts, secrets = _scan(part)
            out = part["text"].to_pylist()
            for i, spans in enumerate(secrets):
                if spans:
                    kept, at = [], 0
                    for start, _, end in spans:
                        if start >= at:
                            kept += [texts[i][at:start], mask]
                        at = max(at, end)
                    out[i] = "".join([*kept, texts[i][at:]])
            yield part.set_column(part.schema.get_field_index("text"), "text", pa.array(out, pa.string()))

    return documents.mapInArrow(redact, documents.schema)


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many secrets of each known format it holds, and where all secrets stand."""
    found = scan_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(text(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"),
                        text(F.col("secrets")).alias("spans"))
