"""Secret scanning that links the parts of a credential.

Three patterns are strong enough to be reported wherever they match: assigned
secrets, access key ids and long hexadecimal strings. Many credentials have
several parts that look harmless alone: an identifier, a secret and an endpoint.
Such weak candidates are reported only when the parts that complete them lie
in the same scope: the lines around the candidate up to the next blank ones, and at
least a fixed stretch of text. A single long line, such as a paragraph of prose, is
no block of settings and has only that stretch. The parts of a text are sorted intervals, and the join is a binary search in them. A scope never
leaves its document, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_table, text_of

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")  # a shorter match holds no longer one
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
BASE = KINDS[:3]

# Weak parts: an upper-case id, a 40-character key, and the address of a service.
IDENTIFIER = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,32}(?![A-Za-z0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ADDRESS = re.compile(r"\bhttps?://[A-Za-z0-9.-]+(?::[0-9]+)?")
HOST = re.compile(r"[a-z0-9.-]+")
SERVICE = re.compile(r"\.(?:amazonaws\.com|windows\.net|googleapis\.com)\b")

BLANK = re.compile(r"\n(?:[^\S\n]*\n)+")

Span = tuple[int, int]


def _endpoints(text: str) -> list[Span]:
    """Web addresses, and hosts of known services outside of them. Each part of the text is read once."""
    addresses = [m.span() for m in ADDRESS.finditer(text)] if "://" in text else []
    hosts = []
    if SERVICE.search(text):
        for host in HOST.finditer(text):
            ends = [m.end() for m in SERVICE.finditer(text, *host.span())]
            start = host.end() - len(host[0].lstrip(".-"))
            if ends and start < ends[-1]:
                hosts.append((start, ends[-1]))
    return sorted(addresses + [h for h, inside in zip(hosts, _near(hosts, addresses, -1)) if not inside])


def _near(spans: list[Span], parts: list[Span], scope: int) -> np.ndarray:
    """For each span, whether one of the parts lies within `scope` characters of it."""
    if not spans or not parts:
        return np.zeros(len(spans), bool)
    own, other = np.array(spans), np.array(sorted(parts))
    first = np.searchsorted(np.maximum.accumulate(other[:, 1]), own[:, 0] - scope)
    return first < np.searchsorted(other[:, 0], own[:, 1] + scope, "right")


def _scopes(text: str, spans: list[Span], least: int) -> list[Span]:
    """Each span widened by `least` characters, and to its block of lines if that has several."""
    gaps = [(0, 0), *(m.span() for m in BLANK.finditer(text)), (len(text), len(text))]
    blocks = [(a, b) for (_, a), (b, _) in zip(gaps, gaps[1:])]
    several = ["\n" in text[a:b].strip() for a, b in blocks]
    starts = [a for a, _ in blocks]
    scopes = []
    for start, end in spans:
        at = bisect_right(starts, start) - 1
        first, last = blocks[at] if several[at] else (start, end)
        scopes.append((min(start - least, first), max(end + least, last)))
    return scopes


def scan(text: str, scope: int = 300) -> list[tuple[str, int, int]]:
    """All reported (kind, start, end) spans of a text, by start and then kind.

    Parts are linked within a block of lines, and within `scope` characters in any case.
    """
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    if ":" in text or "=" in text:
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found["access"] = [m.span() for m in ACCESS.finditer(text)]
    found["hex"] = [m.span() for m in HEX.finditer(text)]

    strong = [s for kind in BASE for s in found[kind]]
    weak = {kind: [m.span() for m in pattern.finditer(text)] for kind, pattern in (("identifier", IDENTIFIER), ("secret", SECRET))}
    weak["endpoint"] = _endpoints(text)
    for kind, spans in weak.items():
        covered = _near(spans, strong, -1)
        weak[kind] = [s for s, c in zip(spans, covered) if not c]
    ids, keys = weak["identifier"] + found["access"], weak["secret"] + found["assign"] + found["hex"]
    for kind, needed in (("identifier", [keys]), ("secret", [ids]), ("endpoint", [ids, keys])):
        if weak[kind] and all(needed):
            scopes = _scopes(text, weak[kind], scope)
            complete = np.logical_and.reduce([_near(scopes, parts, 0) for parts in needed])
            found[kind] = [s for s, c in zip(weak[kind], complete) if c]
    spans = sorted((start, i, end) for i, kind in enumerate(KINDS) for start, end in found[kind])
    return [(KINDS[i], start, end) for start, i, end in spans]


def find_secrets(docs: DataFrame, scope: int = 300, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (`key`, spans), one for each row of `docs`.

    `spans` holds (kind, start, end) in code points, the end exclusive. Null texts count as
    empty and have no spans; repeated rows are scanned separately; other columns are ignored.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in scan(t.as_py(), scope)] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, pa.list_(item))], names=[key, "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text_of(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in the documents table: counts of the strong kinds, their digest, and all spans."""
    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = find_secrets(read_table(spark, source, "documents"))
    return found.select(
        "doc_id", *[F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in BASE],
        F.sha2(_listed(of_kind(*BASE)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
