"""Secrets in texts: known shapes, and literals assigned to sensitive names.

Besides patterns for tokens and keys, a small lexer reads the assignments of source
code, configuration files and XML as pairs of a name and a literal. A name assigned to
another name takes over the constant that the other one holds. A literal counts as a
secret if a name that it reaches sounds sensitive and the literal looks random enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_VALUE_CHARS = 12

# What is assigned to: a name, perhaps quoted or with a type behind it, and the sign.
TARGET = re.compile(
    r"""(?<![\w.-])(?P<name>[^\W\d][\w.-]*+)["'\]]{0,2}+"""
    r"""(?:[ \t]*+:[ \t]*+[^\W\d][\w.\[\]|]{0,60}+(?=[ \t]*+=(?!=)))?+"""
    r"""[ \t]*+(?::=|=>|=(?!=)|:(?!:))[ \t]*+"""
)
# What is assigned: a string with its escapes, or characters up to the next break.
VALUE = re.compile(
    r"""[bfru]{0,2}(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)')"""
    r"""|(?P<bare>[^\s"',;()<>\[\]{}]++)(?P<call>[(\[])?"""
)
ELEMENT = re.compile(r"<(?P<name>[A-Za-z][\w.-]{0,99}+)>(?P<text>[^\s<>]++)</")
NAMING_ATTRIBUTES = {"name", "key", "id"}
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# How much a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "pwd": 0.9,
    "secret": 1.0,
    "credential": 0.9,
    "credentials": 0.9,
    "token": 0.9,
    "bearer": 0.8,
    "private": 0.6,
    "key": 0.6,
    "auth": 0.6,
    "salt": 0.6,
}
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|xxxx|^[<${]", re.I)
MIN_SCORE = 0.5
MIN_LITERAL_CHARS = 8


def name_score(name: str) -> float:
    """0 to 1: how sensitive a variable's name sounds."""
    parts = [SENSITIVE.get(p.lower(), 0.0) for p in NAME_PART.findall(name)]
    return 1 - math.prod(1 - p for p in parts)


def literal_score(value: str) -> float:
    """0 to 1: how random a literal looks, by the information in its characters."""
    if len(value) < MIN_LITERAL_CHARS or re.search(r"\s", value) or PLACEHOLDER.search(value):
        return 0.0
    counts = Counter(value).values()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts)
    return min(1.0, entropy / 3)


def assignments(text: str) -> Iterator[tuple[str, str, int, int]]:
    """(name, literal, start, end) of each assignment in source code, configuration files
    and XML, in order.

    A name on the right side stands for the constant last assigned to it. Other names,
    calls and plain words are no literals: without quotes, only values with a digit are.
    """
    constants: dict[str, tuple[str, int, int]] = {}
    named, named_until = "", -1
    target = TARGET.search(text)
    while target:
        name, at = target["name"], target.end()
        value = VALUE.match(text, at)
        if value:
            group = value.lastgroup
            literal = (value[group], value.start(group), value.end(group))
            if group == "bare":
                known = constants.get(value["bare"])
                literal = known or (literal if any(c.isdigit() for c in value["bare"]) else None)
            elif group == "call":
                literal = None
            else:
                at = value.end()
            if literal:
                if name.lower() in NAMING_ATTRIBUTES:
                    named, named_until = literal[0], text.find(">", at, at + 1_000)
                elif name.lower() == "value" and at <= named_until:
                    name = named
                constants[name] = literal
                yield (name, *literal)
        target = TARGET.search(text, at)
    for element in ELEMENT.finditer(text):
        yield element["name"], element["text"], element.start("text"), element.end("text")


def secret_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name."""
    for name, literal, start, end in assignments(text):
        if name_score(name) * literal_score(literal) >= MIN_SCORE:
            yield start, end


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets by start, in characters; a literal inside a
    span of another kind is not listed again."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_VALUE_CHARS]
    found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    if "=" in text or ":" in text or "</" in text:
        shapes = sorted(found)
        new = sorted(set(secret_literals(text)))
        i, reach = 0, -1
        for start, end in new:
            while i < len(shapes) and shapes[i][0] <= start:
                reach = max(reach, shapes[i][1])
                i += 1
            if end > reach:
                found.append((start, end, "literal"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
    for batch in batches:
        spans = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t.as_py() or "")] for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row (doc_id, spans) per document, from its whole text; ``spans`` is an array
    of (start, end, kind) in characters. Null texts have none; repeated rows give
    repeated results."""
    return docs.select("doc_id", "text").mapInArrow(_scan, "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def secret_summary(docs: DataFrame) -> DataFrame:
    """Counts of each document's secrets by kind, and their places as text. The secrets
    themselves are not repeated."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    shapes = F.filter("spans", lambda s: s["kind"] != "literal")
    return scan_secrets(docs).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(shapes), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("literal")
    )
