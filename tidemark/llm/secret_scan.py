"""Secrets in texts, with credentials that are only recognisable by their parts."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds that count on their own, in the order in which spans of one start stand.
STRONG_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: 20 characters or more, with a digit and letters of both cases in them or close behind.
OPAQUE = re.compile(
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})"
    + "".join(rf"(?=[^\s]{{0,80}}[{kind}]|[A-Za-z0-9+/_-]*[{kind}])" for kind in ("0-9", "A-Z", "a-z"))
    + r"[A-Za-z0-9+/_-]++={0,2}(?![A-Za-z0-9+/_=-])"
)

#: Parts of a credential that are too common to report alone: kind -> role and pattern.
PARTS = {
    "user": ("identifier", re.compile(r"(?<![A-Za-z0-9])(?:user(?:name)?|login|client_?id|account)\x20*[:=]\x20*[^\s,;\"']{3,}", re.I | re.A)),
    "endpoint": ("endpoint", re.compile(r"(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>;]{3,}")),
    "opaque": ("secret", OPAQUE),
}
PART_HINTS = {"user": ("user", "login", "client", "account"), "endpoint": ("://",), "opaque": ()}
#: Roles of all kinds, and the roles that complete a credential together.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"} | {kind: role for kind, (role, _) in PARTS.items()}
PARTNERS = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}
#: Code points between two parts of one credential, at most.
SCOPE_CHARS = 300


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    kind: str

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def strong_spans(text: str) -> list[Span]:
    """Assignments, access identifiers and long hexadecimal strings, by start."""
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(spans)


def linked_parts(text: str, strong: list[Span]) -> list[Span]:
    """Weak parts that complete a credential within their scope.

    A part is reported if an identifier and a secret, or a secret and an
    endpoint, lie in the same paragraph and at most SCOPE_CHARS apart. Parts that
    overlap don't complete each other, and an opaque string inside an address is
    a piece of that address. Spans of one kind never overlap, so they are sorted
    by start and by end alike, and the nearest one on either side decides.
    """
    lowered = text.lower()
    kinds = {kind: [span for span in strong if span.kind == kind] for kind in STRONG_KINDS}
    for rank, (kind, (_, pattern)) in enumerate(PARTS.items(), start=len(STRONG_KINDS)):
        kinds[kind] = []
        if kind == "opaque" and not any(kinds.values()):
            continue
        if not PART_HINTS[kind] or any(hint in lowered for hint in PART_HINTS[kind]):
            found = (Span(m.start(), rank, m.end(), kind) for m in pattern.finditer(text))
            whole = [kinds[name] for name in (*STRONG_KINDS, *(["endpoint"] if kind == "opaque" else []))]
            kinds[kind] = [span for span in found if not any(_overlaps(spans, span) for spans in whole)]
    return sorted(
        span
        for kind, (role, _) in PARTS.items()
        for span in kinds[kind]
        if any(_near(text, kinds[other], span) for other, its_role in ROLES.items() if its_role in PARTNERS[role])
    )


def _overlaps(spans: list[Span], span: Span) -> bool:
    at = bisect_left(spans, span.end, key=attrgetter("start"))
    return at > 0 and spans[at - 1].end > span.start


def _near(text: str, others: list[Span], span: Span) -> bool:
    """Whether the closest of the others before or after a span is in its scope."""
    before = bisect_right(others, span.start, key=attrgetter("end"))
    after = bisect_left(others, span.end, key=attrgetter("start"))
    gaps = [(other.end, span.start) for other in others[max(0, before - 1) : before]]
    gaps += [(span.end, other.start) for other in others[after : after + 1]]
    return any(end - start <= SCOPE_CHARS and "\n\n" not in text[start:end] for start, end in gaps)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text; one row per input row.

    Returns doc_id and text_spans: kind, start and end in code points, by start.
    Each document is a scope of its own and is linked where it is read, without a shuffle. A null
    or empty text has no spans.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                strong = strong_spans(text)
                spans = sorted([*strong, *linked_parts(text, strong)])
                found.append([{"kind": s.kind, "start": s.start, "end": s.end} for s in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "text_spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, text_spans array<struct<kind: string, start: bigint, end: bigint>>")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the strong ones, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strong = F.filter("text_spans", lambda s: s["kind"].isin(*STRONG_KINDS))
    kinds = F.transform("text_spans", lambda s: s["kind"])
    others = {kind: F.array_remove(kinds, kind) for kind in STRONG_KINDS}
    counts = [(F.size("text_spans") - F.size(rest)).cast("long").alias(f"n_{kind}") for kind, rest in others.items()]
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("text_spans")).alias("spans"))
