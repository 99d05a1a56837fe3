"""Near-duplicate documents by MinHash, banding and connected components.

1. Every text becomes its set of word shingles; many universal hash minima of
   the set are cut into bands. Texts with equal sets are one node from here on.
2. Nodes that share a band are tied to the smallest node of that band, and the
   components of these ties are the candidate groups. Any two texts that are
   similar enough share a band (see ``BANDS``), so they are in one group.
3. Inside a group the minima pre-select and the full sets confirm links. The
   search walks from text to text and looks only at texts not yet reached, so
   it finds what is connected without listing all pairs. A large group is cut
   into blocks, and each pair of blocks is a task of its own.
4. The components of the confirmed links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, documents, mixed, random_words, range_hashes, stored
from boxwise.llm.components import connected_components

#: Two sets of similarity 0.8 share none of 36 bands of 5 minima with a chance of 6e-7.
BANDS, BAND_ROWS = 36, 5
#: Sets whose share of equal minima is this far (five deviations) under the threshold are not compared.
SIGNATURE_SLACK = 0.15
#: Shingles of the texts that one block of a group may hold; 8 bytes each.
BLOCK_SHINGLES = 2_000_000

MULTIPLIERS = random_words(1, BANDS * BAND_ROWS) | np.uint64(1)
OFFSETS = random_words(2, BANDS * BAND_ROWS)
PLACES = random_words(3, 64) | np.uint64(1)
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[32, *range(9, 14)]] = False


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of concatenated texts, and each text's first word (with the end as last entry)."""
    data = LOWERED[data]
    inside = np.concatenate([[False], IN_WORD[data], [False]])
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    return range_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of ``size`` words; fewer words are one shingle, no word none."""
    words, firsts = word_hashes(data, offsets)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        joined += words[k : k + len(joined)] * PLACES[k]
    joined = mixed(joined)
    for first, end in zip(firsts[:-1], firsts[1:], strict=True):
        if end - first >= size:
            yield np.unique(joined[first : end - size + 1])
        else:
            yield mixed((words[first:end] * PLACES[: end - first]).sum(keepdims=True) + np.uint64(end - first))[: end - first]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of hash minima (32 bits each) for each non-empty set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(MULTIPLIERS)), np.uint32)
    for k, (times, plus) in enumerate(zip(MULTIPLIERS, OFFSETS, strict=True)):
        out[:, k] = np.minimum.reduceat(values * times + plus, starts) >> np.uint64(32)
    return out


def _fingerprints(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column("text")):
                sets = list(shingle_sets(data, offsets, size))
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list = [None] * len(sets)
                if full:
                    rows = minima([sets[i] for i in full]).astype(np.uint64).reshape(len(full), BANDS, BAND_ROWS)
                    keys = mixed((rows * PLACES[:BAND_ROWS]).sum(2) + PLACES[:BANDS]).view(np.int64)
                    for i, key in zip(full, keys, strict=True):
                        bands[i] = key
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return of


def _packed_sets(size: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column("text")):
                rows = batch.slice(start, end - start)
                packed = pa.array([s.tobytes() for s in shingle_sets(data, offsets, size)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("part"), rows.column("parts"), packed],
                    ["node", "part", "parts", "shingles"],
                ).filter(pa.array([len(x) > 0 for x in packed.to_pylist()], pa.bool_()))

    return of


def _confirmed_links(percent: int):
    def of(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes, signatures = np.array([len(s) for s in sets]), minima(sets)
        starts = np.cumsum([0, *sizes[:-1]])
        values, ids = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(values), np.int32)
        left, links = np.arange(len(nodes)), []
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                x = reached.pop()
                near = (signatures[left] == signatures[x]).mean(1) >= percent / 100 - SIGNATURE_SLACK
                if not near.any():
                    continue
                own = ids[starts[x] : starts[x] + sizes[x]]
                marked[own] = 1
                common = np.add.reduceat(marked[ids], starts)[left]
                marked[own] = 0
                linked = near & (100 * common >= percent * (sizes[left] + sizes[x] - common))
                links += [(nodes[x], nodes[y]) for y in left[linked]]
                reached += left[linked].tolist()
                left = left[~linked]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return of


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every document whose shingle sets overlap by ``percent`` or more (Jaccard).

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept``
    (doc_id is the component_id). Words are split at ASCII white space and A-Z
    is lower-cased. A text without words, empty or null, has no shingles and is
    alone. Rows that repeat a doc_id are one document. A row without doc_id is
    kept and has no component. An empty table gives an empty result.
    """
    prints = stored(
        docs.select("doc_id", "text").mapInArrow(
            _fingerprints(shingle_words), "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
        ),
        "fingerprints",
    )
    linkable = prints.where("n_shingles > 0 and doc_id is not null")
    nodes = linkable.groupBy("digest").agg(F.min("doc_id").alias("node"))
    placed = linkable.join(nodes, "digest")
    copies, firsts = placed.where("doc_id <> node"), placed.where("doc_id = node")
    banded = firsts.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))
    groups = connected_components(ties)

    sized = firsts.select("node", "n_shingles").join(groups, "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = sized.select("node", "component").distinct().join(parts, "component")
    members = members.withColumnRenamed("component", "part")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(members, "node").select("node", "part", "parts", "text")
    sets = texts.mapInArrow(_packed_sets(shingle_words), "node bigint, part bigint, parts int, shingles binary")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    paired = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = paired.select(
        "node", "shingles", "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )
    links = blocks.groupBy("part", "low", "high").applyInArrow(_confirmed_links(percent), "a bigint, b bigint")
    same = copies.select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    found = connected_components(links.union(same)).withColumnRenamed("node", "doc_id")
    joined = prints.select("doc_id", "n_shingles").join(found, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table, on four-word shingles."""
    return near_duplicates(documents(spark, folder), shingle_words=4)
