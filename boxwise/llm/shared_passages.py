"""Removal of byte strings that stand earlier in the corpus, exact to the byte.

Comparing every window of 100 bytes with every other would move a row for each
byte. Instead each window is represented by its anchor: the place in it whose 32
bytes have the smallest hash. Equal windows have equal anchors at the same
distance, and neighbouring windows mostly share theirs, so a text has an anchor
for about 35 bytes. All windows of an anchor together are its neighbourhood.

1. Equal neighbourhoods are reduced to the first one; the others are repeats as
   a whole. This takes care of copies, however many there are.
2. Of what is left, only anchors with several different neighbourhoods can hold
   further repeats. Their bytes are brought together by anchor, and their windows
   are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.llm.blocks import BYTE_VALUES, byte_blocks, documents, mixed, stored
from boxwise.llm.repeats import version, with_spans, without_spans

#: Bytes of a repeated string, and of the anchor inside it.
WINDOW_BYTES, ANCHOR_BYTES = 100, 32
STEP = 0x5851F42D4C957F2D
#: A place in a text is one number: 32 bits that tell texts apart under one doc_id, then 31 bits of the byte.
PLACE_BITS = 31


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on; shorter by 31 than the data."""
    hashes, size, step = BYTE_VALUES[data], 1, STEP
    while size < ANCHOR_BYTES:
        hashes = hashes[:-size] * np.uint64(step) + hashes[size:]
        size, step = size * 2, step * step % (1 << 64)
    return mixed(hashes)


def neighbourhoods(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and end of the last window for every anchor of a text."""
    if len(text) < WINDOW_BYTES:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = anchor_hashes(text)
    # The upper bits decide, then the place, so that the leftmost of equal hashes wins.
    bits = np.uint64(int(len(text)).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    size, span = 1, WINDOW_BYTES - ANCHOR_BYTES + 1
    while size < span:
        shift = min(size, span - size)
        least = np.minimum(least[:-shift], least[shift:])
        size += shift
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    ends = np.append(starts[1:], len(places)) - 1 + WINDOW_BYTES
    return hashes[places[starts]], starts, ends


def _all_neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of anchor, digest, doc_id, place and size.

    A neighbourhood that has an equal one earlier in the same block is a repeat
    already. It gets a negative size and a number of its own as anchor, so that
    copies do not meet in one task.
    """
    for batch in batches:
        for start, end, data, offsets in byte_blocks(batch.column("text")):
            ids = batch.column("doc_id").slice(start, end - start).to_numpy()
            versions = batch.column("version").slice(start, end - start).to_numpy()
            found, text = [], data.tobytes()
            for doc_id, version_, first, last in zip(ids, versions, offsets[:-1], offsets[1:], strict=True):
                anchors, starts, ends = neighbourhoods(data[first:last])
                spans = zip((first + starts).tolist(), (first + ends).tolist(), strict=True)
                digests = np.fromiter((xxhash.xxh3_64_intdigest(text[a:b]) for a, b in spans), np.uint64, len(starts))
                found.append((anchors, digests, np.full(len(starts), doc_id), (version_ << PLACE_BITS) + starts, ends - starts))
            anchors, digests, owners, places, sizes = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.lexsort((places, owners, digests, anchors))
            equal = (anchors[order][1:] == anchors[order][:-1]) & (digests[order][1:] == digests[order][:-1])
            elsewhere = (owners[order][1:] != owners[order][:-1]) | (places[order][1:] != places[order][:-1])
            repeats = order[1:][equal & elsewhere]
            anchors[repeats] = mixed(digests[repeats] + owners[repeats].astype(np.uint64) + places[repeats].astype(np.uint64))
            sizes[repeats] *= -1
            columns = [anchors.view(np.int64), digests.view(np.int64), owners, places, sizes.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "digest", "doc_id", "place", "size"])


def _neighbourhood_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
            text, spans = (text.as_py() or "").encode(), spans.as_py() or []
            starts = [s["place"] & ((1 << PLACE_BITS) - 1) for s in spans]
            yield pa.RecordBatch.from_pydict(
                {
                    "anchor": pa.array([s["anchor"] for s in spans], pa.int64()),
                    "doc_id": pa.array([doc_id.as_py()] * len(spans), pa.int64()),
                    "place": pa.array([s["place"] for s in spans], pa.int64()),
                    "bytes": pa.array([text[a : a + s["size"]] for a, s in zip(starts, spans, strict=True)], pa.binary()),
                }
            )


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows seen before under the same anchor; rows come by anchor, then by place."""
    current, seen = None, set()
    for batch in batches:
        owners, places, sizes = [], [], []
        for anchor, doc_id, place, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if anchor != current:
                current, seen = anchor, set()
            windows = [xxhash.xxh3_128_digest(text[i : i + WINDOW_BYTES]) for i in range(len(text) - WINDOW_BYTES + 1)]
            known = [i for i, window in enumerate(windows) if window in seen]
            seen.update(windows)
            for i in known:
                if owners and places[-1] + sizes[-1] - WINDOW_BYTES + 1 == place + i and owners[-1] == doc_id:
                    sizes[-1] += 1
                else:
                    owners.append(doc_id)
                    places.append(place + i)
                    sizes.append(WINDOW_BYTES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners, pa.int64()), pa.array(places, pa.int64()), pa.array(sizes, pa.int32())],
            ["doc_id", "place", "size"],
        )


def remove_shared_passages(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a 100-byte string covers which also starts earlier.

    Earlier means in a document with a smaller doc_id or before it in the same
    one; strings may overlap and never reach over a text's end. All are judged on
    the texts as they come in. See ``without_spans`` for the columns. Rows
    without doc_id stay whole and are no reason to remove anything. Rows that
    repeat a doc_id with its text are one document; of different texts under
    one doc_id an arbitrary but fixed one counts as the earlier.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text", version())
    found = texts.mapInArrow(_all_neighbourhoods, "anchor bigint, digest bigint, doc_id bigint, place bigint, size int")
    own = Window.partitionBy("anchor")
    ordered = own.orderBy("digest", "doc_id", "place")
    before = lambda c: F.lag(c).over(ordered)
    same_place = (before("doc_id") == F.col("doc_id")) & (before("place") == F.col("place"))
    marked = found.repartition("anchor").select(
        "*",
        F.coalesce(before("digest") == F.col("digest"), F.lit(False)).alias("known"),
        F.coalesce(same_place, F.lit(False)).alias("same"),
        (F.min("digest").over(own) != F.max("digest").over(own)).alias("shared"),
    )
    marked = stored(marked.where("size < 0 or known or shared").drop("digest"), "neighbourhoods")
    repeats = marked.where("not same and (size < 0 or known)").select("doc_id", "place", F.abs("size").alias("size"))

    of_text = F.shiftright("place", PLACE_BITS).alias("version")
    open_ = marked.where("size > 0 and shared and not known").select("doc_id", of_text, "anchor", "place", "size")
    out = "anchor bigint, doc_id bigint, place bigint, bytes binary"
    contents = with_spans(docs, open_).mapInArrow(_neighbourhood_bytes, out)
    by_anchor = contents.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "place")
    repeats = repeats.union(by_anchor.mapInArrow(_repeated_windows, "doc_id bigint, place bigint, size int"))
    start = F.col("place").bitwiseAND((1 << PLACE_BITS) - 1)
    spans = repeats.select("doc_id", of_text, start.alias("start"), (start + F.col("size")).alias("end"))
    return without_spans(docs, spans)


def document_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what was removed as standing earlier, and a digest of the bytes that stay."""
    cut = remove_shared_passages(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
