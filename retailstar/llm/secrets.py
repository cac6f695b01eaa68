"""Secret scans: plain patterns, and weak candidates linked across parts.

A credential often comes in parts: an access identifier, its secret and the
endpoint it opens.  Identifiers and assigned values are telling alone.  Bare
random-looking values and host names are not: they are reported only when a
part that complements them stands in the same scope, the stretch of text
within ``REACH`` code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.text import documents

REACH = 300
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: a mixed-case value with digits, and what may be an endpoint.
VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                   r"[A-Za-z0-9+/_=-]{16,}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]+|(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?::\d{2,5})?(?![\d.])"
                      r"|(?<![\w.@-])(?:[a-z0-9-]{1,63}\.){2,8}[a-z]{2,12}:\d{2,5}(?!\d)", re.ASCII)
KINDS = ("assign", "access", "hex", "value", "endpoint")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Assigned values, access identifiers and long hexadecimal runs."""
    return ([(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
            + [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
            + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)])


def _near(spans: list[Span], others: list[Span], reach: int) -> list[Span]:
    """The spans that have one of ``others`` within ``reach``: an interval join.

    Both lists are sorted and free of overlaps, so the nearest partners of a
    span are the one that starts before it and the next.
    """
    starts = [o[0] for o in others]
    kept = []
    for span in spans:
        at = bisect_left(starts, span[0])
        if any(span[0] - b <= reach and a - span[1] <= reach for a, b, _ in others[max(0, at - 1):at + 1]):
            kept.append(span)
    return kept


def linked_spans(text: str, base: list[Span], reach: int = REACH) -> list[Span]:
    """Bare values near an access identifier, and endpoints near both an
    identifier and a secret.  Values that overlap a base span add nothing."""
    strong = sorted(base)
    identifiers = [s for s in strong if s[2] == "access"]
    if not identifiers:
        return []
    secrets = _merged([s for s in strong if s[2] != "access"])
    values = [(m.start(), m.end(), "value") for m in VALUE.finditer(text)]
    known = set(_near(values, _merged(strong), -1))
    values = [v for v in _near(values, identifiers, reach) if v not in known]
    endpoints = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    endpoints = _near(_near(endpoints, identifiers, reach), _merged(secrets + values), reach)
    return values + endpoints


def _merged(spans: list[Span]) -> list[Span]:
    out: list[Span] = []
    for span in sorted(spans):
        if out and span[0] < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span[1]), out[-1][2])
        else:
            out.append(span)
    return out


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, end
    exclusive) sorted by start, for every row; a NULL or empty text has none.
    """
    def scan(batches):
        for batch in batches:
            found = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                spans = sorted(base + linked_spans(text, base, reach), key=lambda s: (s[0], KINDS.index(s[2])))
                found.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans array<struct<kind string, start int, end int>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the plain kinds, a digest of their
    spans, and all spans as ``kind:start:end``."""
    found = find_secrets(documents(spark, root))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(joined(of(*KINDS[:3])), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
