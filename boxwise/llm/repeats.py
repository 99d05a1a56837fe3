"""Removal of byte spans from documents, shared by the operations that find repeated text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version() -> Column:
    """Tells texts apart that come under one doc_id: 32 bits of a hash."""
    return F.xxhash64("text").bitwiseAND(0xFFFFFFFF).alias("version")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and an array ``spans`` of all documents, null where a text has none.

    ``spans`` has ``doc_id``, ``version`` and the columns that become the array's.
    """
    fields = [c for c in spans.columns if c not in ("doc_id", "version")]
    grouped = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*fields)).alias("spans"))
    texts = docs.select("doc_id", "text", version()).join(grouped, ["doc_id", "version"], "left")
    return texts.select("doc_id", "text", "spans")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans").to_pylist(), strict=True):
            text, kept, at, removed, runs = text.as_py() or b"", [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or not runs:
                    runs += 1
                    kept.append(text[at:start])
                removed += max(0, end - max(at, start))
                at = max(at, end)
            rows.append((len(text), removed, runs, b"".join([*kept, text[at:]])))
        sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Every document with the bytes that remain without the given spans.

    ``spans`` has ``doc_id``, ``version``, ``start`` and ``end`` (bytes, end
    exclusive); they may overlap, and spans that touch count as one. Returns one
    row for each input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept`` (binary).
    """
    out = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return with_spans(docs, spans).mapInArrow(_cut, out)
