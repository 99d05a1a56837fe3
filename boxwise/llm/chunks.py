"""Repeated passages by content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is cut, so the
same passage is cut alike wherever it stands, also after insertions before it.
Chunks are compared by digest; all but the first of equal chunks are removed.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, documents, random_words
from boxwise.llm.repeats import version, without_spans

#: Bytes of a chunk: at least and at most (but for a text's end), and the bits that make a cut one in 32.
LEAST_BYTES, MOST_BYTES, CUT_BITS = 40, 1024, 5
GEAR = (random_words(5, 256) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the 32 bytes up to each byte: every step shifts it and adds the next byte's value."""
    hashes, reach = GEAR[data], 1
    while reach < 32:
        hashes[reach:] += hashes[:-reach] << np.uint32(reach)
        reach *= 2
    return hashes


def cut_points(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[int]]:
    """The borders of each text's chunks, from its start to its end, never inside a character."""
    inner = np.append(data[1:] & 0xC0 == 0x80, False)  # the next byte belongs to the same character
    cuts = (np.flatnonzero((gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) & ~inner) + 1).tolist()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        borders, at = [start], 0
        while end - borders[-1] >= 2 * LEAST_BYTES:
            at = bisect_left(cuts, borders[-1] + LEAST_BYTES, at)
            cut = min(cuts[at] if at < len(cuts) else end, borders[-1] + MOST_BYTES)
            while inner[cut - 1]:
                cut -= 1
            if cut > end - LEAST_BYTES:
                break
            borders.append(cut)
        yield [*borders, end]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in byte_blocks(batch.column("text")):
            text, rows, starts, ends, digests = data.tobytes(), [], [], [], []
            for row, borders in enumerate(cut_points(data, offsets)):
                if borders[-1] - borders[0] >= LEAST_BYTES:
                    rows += [row] * (len(borders) - 1)
                    starts += [x - borders[0] for x in borders[:-1]]
                    ends += [x - borders[0] for x in borders[1:]]
                    digests += [xxhash.xxh3_128_digest(text[a:b]) for a, b in zip(borders, borders[1:], strict=False)]
            own = batch.slice(first, end - first).select(["doc_id", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*own.columns, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "version", "start", "end", "digest"],
            )


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Chunks that stand earlier too (smaller doc_id, or earlier in the text): doc_id, version, start, end.

    Texts below 40 bytes have no chunks, and rows without doc_id take no part.
    Rows that repeat a doc_id and its text are one document. Groups of equal
    chunks are reduced to their first place before anything is joined.
    """
    texts = docs.where("doc_id is not null").select("doc_id", version(), "text")
    chunks = texts.mapInArrow(_chunks, "doc_id bigint, version bigint, start int, end int, digest binary")
    place = F.struct("doc_id", "version", "start")
    firsts = chunks.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    joined = chunks.join(firsts.select("digest", "first"), "digest")
    return joined.where(place != F.col("first")).select("doc_id", "version", "start", "end")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every document without its repeated chunks; see ``without_spans`` for the columns."""
    return without_spans(docs, repeated_chunks(docs).distinct())


def document_repeated_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what was removed as repeated, and the text that stays.
    Where a chunk ends inside a character, its stray bytes become U+FFFD.
    """
    return remove_repeated_chunks(documents(spark, folder)).withColumn("kept", F.decode("kept", "UTF-8"))
