"""Toxicity of texts by two language models, one of toxic and one of ordinary text.

Both are interpolated Kneser-Ney models of words with three discounts. What the
discounts take from the words that a class has seen goes to all words by shared
counts: the number of labelled texts of either class that hold a word. So a rare
word is about as likely for both, and says little.

A long text may hold a single insult. The likelihoods are therefore compared
over the words that speak most for toxic text, and divided by their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, documents, range_hashes, stored
from boxwise.llm.words import LETTERS_DIGITS, hash_filter, in_filter, lower_ascii, word_places

#: Labels to learn from, at most about; of more, a share is taken by a hash of their ids.
LEARNED_LABELS = 4_000_000
#: Words of a text over which the likelihoods are compared.
COMPARED_WORDS = 2
#: Words that every task gets, those of the most texts; texts meet the others in a join.
SHARED_WORDS = 1_000_000
#: One in so many labelled texts is not counted, but tells how likely a text with some evidence is toxic.
HELD_BACK = 5
#: From this score on a text is called toxic.
LEAST_SCORE = 0.3
#: Evidence is compared in steps of this size when scores are fitted.
STEP = 0.05

BLOCK_BYTES = 1 << 22


def _text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word, in order of the rows."""
    data = lower_ascii(data)
    starts, ends, rows = word_places(data, offsets, LETTERS_DIGITS, ideographs=True)
    return range_hashes(data, starts, ends).astype(np.int64), rows


def _class_counts(labels: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each word: times in toxic and in ordinary labelled texts, and texts that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, marks = labels.value
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.minimum(np.searchsorted(ids, doc_ids), len(ids) - 1)
            use = np.flatnonzero(ids[at] == doc_ids)
            kept, toxic = batch.take(pa.array(use)), marks[at[use]]
            for start, end, data, offsets in byte_blocks(kept.column(1), BLOCK_BYTES):
                words, rows = _text_words(data, offsets)
                order = np.lexsort((rows, words))
                words, rows = words[order], rows[order]
                first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.zeros(0, np.int64)
                if not len(first):
                    continue
                other = np.concatenate([[True], (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])])
                in_toxic = np.add.reduceat(toxic[start:end][rows].astype(np.int64), first)
                texts, times = np.add.reduceat(other.astype(np.int64), first), np.diff(np.append(first, len(words)))
                columns = [pa.array(x) for x in (words[first], in_toxic, times - in_toxic, texts)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "toxic", "ordinary", "texts"])

    return count


def _discount(name: str) -> tuple[list[Column], Callable[[Column], Column]]:
    """Aggregates for the discounts of a count column, and the discount for a count, given them."""
    ones = [F.sum((F.col(name) == k).cast("double")).alias(f"{name}{k}") for k in (1, 2, 3, 4)]

    def of(n: Column) -> Column:
        seen = [F.greatest(F.col(f"{name}{k}"), F.lit(1.0)) for k in (1, 2, 3, 4)]
        share = seen[0] / (seen[0] + 2 * seen[1])
        cut = [F.least(F.greatest(k - (k + 1) * share * seen[k] / seen[k - 1], F.lit(0.1)), F.lit(float(k))) for k in (1, 2, 3)]
        return F.when(n == 0, 0.0).when(n == 1, cut[0]).when(n == 2, cut[1]).otherwise(cut[2])

    return ones, of


def word_evidence(counts: DataFrame) -> DataFrame:
    """How much more each word speaks for toxic text than an unseen word does: ``word``, ``texts`` and ``evidence``.

    ``counts`` has ``word``, ``toxic``, ``ordinary`` and ``texts``. The evidence
    is the logarithm of the two likelihoods' ratio. Words that speak for ordinary
    text are left out; they have none.
    """
    kinds = {name: _discount(name) for name in ("toxic", "ordinary")}
    sums = [F.sum(name).alias(f"all_{name}") for name in ("toxic", "ordinary", "texts")]
    totals = F.broadcast(counts.agg(F.count("*").alias("words"), *sums, *kinds["toxic"][0], *kinds["ordinary"][0]))  # one row
    cut = counts.crossJoin(totals).select("*", *(of(F.col(name)).alias(f"off_{name}") for name, (_, of) in kinds.items()))
    cut = stored(cut.select("word", "texts", "words", "toxic", "ordinary", "all_toxic", "all_ordinary", "all_texts", "off_toxic", "off_ordinary"), "word_discounts")
    rests = F.broadcast(cut.agg(*(F.sum(f"off_{name}").alias(f"rest_{name}") for name in kinds)))  # one row
    shared = (F.col("texts") + 0.5) / (F.col("all_texts") + 0.5 * F.col("words"))

    def likelihood(name: str) -> Column:
        return (F.col(name) - F.col(f"off_{name}") + F.col(f"rest_{name}") * shared) / F.col(f"all_{name}")

    unseen = F.log((F.col("rest_toxic") / F.col("all_toxic")) / (F.col("rest_ordinary") / F.col("all_ordinary")))
    evidence = F.log(likelihood("toxic") / likelihood("ordinary")) - unseen
    both = cut.where("all_toxic > 0 and all_ordinary > 0").crossJoin(rests)
    return both.select("word", "texts", evidence.alias("evidence")).where("evidence > 0")


def _most_telling(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The greatest values of each of ``n`` rows, COMPARED_WORDS of them, 0 where there are fewer."""
    order = np.lexsort((-values, rows))
    rows, values = rows[order], values[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    out = np.zeros((n, COMPARED_WORDS))
    top = place < COMPARED_WORDS
    out[rows[top], place[top]] = values[top]
    return out


def _text_evidence(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Of each text: the evidence of its most telling shared words, and its words that may be among the others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, evidence, others = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, end, data, offsets in byte_blocks(batch.column(2), BLOCK_BYTES):
                words, rows = _text_words(data, offsets)
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = known[at] == words
                top = _most_telling(rows[hit], evidence[at[hit]], end - start)
                rest = ~hit & in_filter(others, words)
                bounds = np.concatenate([[0], np.cumsum(np.bincount(rows[rest], minlength=end - start))]).astype(np.int32)
                columns = [
                    pa.array(np.arange(row, row + end - start)),
                    batch.column(0)[start:end],
                    batch.column(1)[start:end],
                    pa.ListArray.from_arrays(pa.array(np.arange(0, top.size + 1, COMPARED_WORDS, dtype=np.int32)), pa.array(top.ravel())),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(words[rest])),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_back", "top", "others"])
                row += end - start

    return find


def _fitted(evidence: np.ndarray, toxic: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through counted cases, by Newton's method; the slope is never negative."""
    x = np.stack([np.ones(len(evidence)), evidence], axis=1)
    weights = np.array([np.log((n[toxic == 1].sum() + 0.5) / (n[toxic == 0].sum() + 0.5)), 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        # A little pull to 0 keeps the slope finite where evidence parts the classes without a fault.
        slope = x.T @ (n * (toxic - p)) - 0.01 * weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        weights = weights + np.clip(step, -2, 2)
    return float(weights[0]), max(0.0, float(weights[1]))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every text, 0 to 1: ``doc_id``, ``evidence``, ``score`` and ``predicted``.

    ``docs`` has an integer ``doc_id`` and ``text``; ``labels`` has ``doc_id``
    and ``toxic``, 1 or 0, of the texts to learn from. Other columns are ignored.
    Words are lower-case in ASCII; characters of scripts without blanks are words.

    Each row of ``docs`` gives one row. Texts without words, null included, have
    no evidence. An id that has both labels is toxic; rows of ``labels`` with a
    null teach nothing. While either label is missing, no word is evidence, and
    without labels every score is 0.
    """
    spark = docs.sparkSession
    marks = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
    marks = stored(marks.agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "toxicity_labels")
    share = min(1.0, LEARNED_LABELS / max(1, marks.count()))
    marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    ids = marks.orderBy("doc_id").toPandas()  # at most about LEARNED_LABELS rows
    if not len(ids):
        return docs.select("doc_id", F.lit(0.0).alias("evidence"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    held_back = F.pmod(F.xxhash64("text"), F.lit(HELD_BACK)) == 0
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_back.alias("held_back"), "text")
    known = spark.sparkContext.broadcast((ids["doc_id"].to_numpy(np.int64), ids["toxic"].to_numpy(np.int64)))
    counts = texts.where("doc_id is not null and not held_back").select("doc_id", "text")
    counts = counts.mapInArrow(_class_counts(known), "word bigint, toxic bigint, ordinary bigint, texts bigint")
    counts = counts.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "texts")))
    words = stored(word_evidence(stored(counts, "class_counts")).withColumn("size", F.floor(F.log2("texts")).cast("int")), "word_evidence")

    # Sizes are powers of two, so there are few. Every task gets the words of the greatest ones that fit.
    least, room = 64, SHARED_WORDS
    for size, n in words.groupBy("size").count().orderBy(F.desc("size")).collect():
        if n > room:
            break
        least, room = size, room - n
    most = words.where(F.col("size") >= least).select("word", "evidence").orderBy("word").toPandas()
    others = words.where(F.col("size") < least).select("word", "evidence")
    most = (np.append(most["word"].to_numpy(np.int64), np.int64(2**63 - 1)), np.append(most["evidence"].to_numpy(float), 0.0))
    shared = spark.sparkContext.broadcast((*most, hash_filter(others.select("word"))))
    schema = "row bigint, doc_id bigint, held_back boolean, top array<double>, others array<bigint>"
    found = stored(texts.mapInArrow(_text_evidence(shared), schema), "text_evidence")

    more = found.select("row", F.explode("others").alias("word")).join(others, "word")
    order = Window.partitionBy("row").orderBy(F.desc("evidence"))
    more = more.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMPARED_WORDS)
    more = more.groupBy("row").agg(F.collect_list("evidence").alias("more"))
    every = F.reverse(F.array_sort(F.concat("top", F.coalesce("more", F.array().cast("array<double>")))))
    mean = F.aggregate(F.slice(every, 1, COMPARED_WORDS), F.lit(0.0), lambda a, b: a + b) / COMPARED_WORDS
    found = found.join(more, "row", "left").select("doc_id", "held_back", mean.alias("evidence"))

    cases = found.where("held_back").join(marks, "doc_id").groupBy(F.round(F.col("evidence") / STEP).alias("step"), "toxic").count()
    cases = cases.toPandas()  # a few hundred steps
    offset, slope = _fitted(cases["step"].to_numpy(float) * STEP, cases["toxic"].to_numpy(float), cases["count"].to_numpy(float))
    score = 1 / (1 + F.exp(-(F.lit(offset) + F.lit(slope) * F.col("evidence"))))
    scored = found.select("doc_id", "evidence", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of their id; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity(documents(spark, folder), labels).select("doc_id", held_out().alias("held_out"), "score", "predicted", "evidence")
