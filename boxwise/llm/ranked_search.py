"""Ranked lexical search of many queries, with the terms dealt out to owners in a pipeline.

Documents are indexed in shards. Each owner holds the postings of its terms.
For a group of queries and a shard, a bundle with the scores so far travels from
owner to owner, and each adds what its terms contribute. Rare terms come first:
they score few documents, so that little travels. The last owner has the terms
that most documents hold, and picks the best documents of each query.

Scores are whole numbers, so they do not depend on the order of the additions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, documents, range_hashes, stored
from boxwise.llm.words import LETTERS_DIGITS, hash_filter, in_filter, lower_ascii, word_places

#: An owner has the terms that at most this share of the documents hold, and that no earlier owner has.
OWNERS = (0.002, 0.03, 1.0)
#: Documents in a shard and queries in a bundle, at most and about: their product bounds a task's table of scores.
SHARD_DOCUMENTS, BUNDLE_QUERIES = 4096, 256
SHARD_BYTES = 1 << 23

_TERMS = "term bigint, times int"
_INDEX = "shard bigint, term bigint, ids array<bigint>, places array<int>, times array<int>"
_BUNDLE = "bundle int, shard bigint, ids array<bigint>, sizes array<int>, queries array<bigint>, places array<int>, scores array<bigint>"
_BEST = "query bigint, doc_id bigint, score bigint"


def _term_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and times of every different term of a row, by term; and the number of terms in each row."""
    data = lower_ascii(data)
    starts, ends, rows = word_places(data, offsets, LETTERS_DIGITS)
    terms = range_hashes(data, starts, ends).astype(np.int64)
    order = np.lexsort((rows, terms))
    terms, owners = terms[order], rows[order]
    new = np.concatenate([[True], (terms[1:] != terms[:-1]) | (owners[1:] != owners[:-1])]) if len(terms) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(terms)))
    return owners[first], terms[first], times, np.bincount(rows, minlength=len(offsets) - 1)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in byte_blocks(batch.column(1)):
            rows, terms, times, _ = _term_counts(data, offsets)
            ids = batch.column(0)[start:end].take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([ids, pa.array(terms), pa.array(times.astype(np.int32))], ["query", "term", "times"])


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values, kind))


def _indexed(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each shard gives one row without a term, with its documents and their sizes, and one for each term that queries may have."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for begin in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(begin, SHARD_DOCUMENTS)
                for start, end, data, offsets in byte_blocks(part.column(1), SHARD_BYTES):
                    rows, terms, times, sizes = _term_counts(data, offsets)
                    asked = in_filter(shared.value, terms)
                    rows, terms, times = rows[asked], terms[asked], times[asked]
                    first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.zeros(0, np.int64)
                    held = np.diff(np.append(first, len(terms)))
                    n, lists = end - start, np.zeros(len(first) + 1, np.int64)
                    lists[0] = n
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(first) + 1, shard)),
                            pa.array([None, *terms[first].tolist()], pa.int64()),
                            _lists(part.column(0)[start:end].to_numpy(), lists, pa.int64()),
                            _lists(np.concatenate([np.arange(n), rows]), np.append(n, held), pa.int32()),
                            _lists(np.concatenate([sizes, times]), np.append(n, held), pa.int32()),
                        ],
                        ["shard", "term", "ids", "places", "times"],
                    )
                    shard += 1

    return index


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _owner(documents_with_terms: int, all_terms: int, best: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Adds the contributions of an owner's terms to a bundle. With ``best``, it returns so many documents for each query."""

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        ids, sizes = _flat(bundle["ids"]), _flat(bundle["sizes"]).astype(np.int64)
        before = _flat(bundle["queries"])
        queries = np.unique(np.concatenate([before, _flat(postings["queries"])]))
        scores = np.zeros((len(queries), len(ids)), np.int64)
        scores[np.searchsorted(queries, before), _flat(bundle["places"])] = _flat(bundle["scores"])
        scale = 75 + (25 * sizes * documents_with_terms) // max(all_terms, 1)
        for places, times, asking, repeats, weight in zip(*(postings[c] for c in ("places", "times", "queries", "repeats", "weight")), strict=True):
            places, times = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            worth = weight.as_py() * ((1_000_000_000 * times) // (1000 * times + 12 * scale[places]))
            rows = np.searchsorted(queries, asking.values.to_numpy())
            scores[rows[:, None], places] += repeats.values.to_numpy().astype(np.int64)[:, None] * worth
        if best is None:
            rows, places = np.nonzero(scores)
            lists = [queries[rows], places.astype(np.int32), scores[rows, places]]
            kinds = [pa.int64(), pa.int32(), pa.int64()]
            lists = [_lists(x, np.array([len(x)]), kind) for x, kind in zip(lists, kinds, strict=True)]
            kept = [bundle[c].combine_chunks() for c in ("bundle", "shard", "ids", "sizes")]
            return pa.Table.from_arrays([*kept, *lists], ["bundle", "shard", "ids", "sizes", "queries", "places", "scores"])
        found = []
        for query, row in zip(queries, scores, strict=True):
            near = np.flatnonzero(row >= max(1, np.partition(row, -best)[-best] if len(row) > best else 1))
            near = near[np.lexsort((ids[near], -row[near]))][:best]
            found.append((np.full(len(near), query), ids[near], row[near]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query", "doc_id", "score"])

    return add


def ranked_search(docs: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """The ``best`` documents of every query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are stretches of ASCII letters, digits and characters beyond ASCII;
    only A to Z are lower-cased. A term's weight grows with its rarity, and its
    contribution with its times in the document against the document's size.
    Equal scores are ordered by ``doc_id``; documents without a common term are
    not found.

    ``docs`` has an integer ``doc_id`` and ``text``, ``queries`` has
    ``item_id`` and ``text``; other columns are ignored. Null and empty texts
    have no terms. Rows without id are left out. Repeated rows of ``queries``
    count once, and different texts of one ``item_id`` are one query together.
    Each row of ``docs`` is a document, also where its id repeats.
    """
    spark = docs.sparkSession
    items = queries.where("item_id is not null").select("item_id", "text").distinct()
    kind = queries.schema["item_id"].dataType.simpleString()
    terms = items.mapInArrow(_query_terms, f"query {kind}, {_TERMS}").groupBy("query", "term").agg(F.sum("times").alias("repeats"))
    terms = stored(terms.select(F.xxhash64("query").alias("query"), F.col("query").alias("item_id"), "term", "repeats"), "query_terms")
    bundles = 1 + terms.select("query").distinct().count() // BUNDLE_QUERIES
    asked = terms.select("term", "query", "repeats", F.pmod("query", F.lit(bundles)).cast("int").alias("bundle"))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    known = spark.sparkContext.broadcast(hash_filter(terms.select("term")))
    index = stored(texts.mapInArrow(_indexed(known), _INDEX), "term_index")
    shards = index.where("term is null")
    totals = shards.select(F.explode("times").alias("n")).where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n, all_terms = totals["docs"], totals["terms"] or 0
    held = index.where("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((F.lit(2 * n + 2) / (2 * F.col("df") + 1)).cast("double"))).cast("bigint")
    askers = asked.groupBy("bundle", "term").agg(F.collect_list(F.struct("query", "repeats")).alias("by"))
    askers = askers.join(held, "term").select(
        "bundle", "term", "df", weight.alias("weight"), F.col("by.query").alias("queries"), F.col("by.repeats").alias("repeats")
    )
    askers = stored(askers, "term_owners")

    none = {"queries": "array<bigint>", "places": "array<int>", "scores": "array<bigint>"}
    every = F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))).alias("bundle")
    travelling = shards.select(every, "shard", "ids", F.col("times").alias("sizes"), *(F.array().cast(t).alias(c) for c, t in none.items()))
    least = 0
    for share in OWNERS:
        most, last = share * n, share == OWNERS[-1]
        owned = askers.where((F.col("df") > least) & (F.col("df") <= most))
        postings = index.select(F.col("shard").alias("part"), "term", "places", "times").join(owned, "term").drop("term", "df")
        pair = travelling.groupBy("bundle", "shard").cogroup(postings.groupBy("bundle", "part"))
        travelling = pair.applyInArrow(_owner(n, all_terms, best if last else None), _BEST if last else _BUNDLE)
        least = most
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    top = travelling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(terms.select("query", "item_id").distinct(), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that come nearest to each benchmark item."""
    return ranked_search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
