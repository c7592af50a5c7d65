"""Marked passages of texts: how operators return them and how queries digest them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.texts import map_texts

SPAN = "struct<kind: string, start: int, end: int, bits: double>"
SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("bits", pa.float64())])
)

#: Kind, start and end (exclusive) in code points, and how many bits of guessing it takes, if rated.
Span = tuple[str, int, int, float | None]


def map_spans(
    docs: DataFrame, id_col: str, text_col: str, find: Callable[[str], Iterable[Span]],
    may_hold: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """(id, spans) of every row. ``may_hold`` marks the texts worth a closer look; it must never
    leave out a text with a span. Null texts have no spans."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part.column(1)
        look = may_hold(texts).to_pylist() if may_hold else [True] * len(texts)
        found = [
            [{"kind": k, "start": a, "end": b, "bits": x} for k, a, b, x in find(t.as_py() or "")] if near else []
            for t, near in zip(texts, look, strict=True)
        ]
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(found, SPANS)], names=["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, id_col, text_col, f"id {kind}, spans array<{SPAN}>", work).withColumnRenamed("id", id_col)


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column | str) -> Column:
    """The spans as text: kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
