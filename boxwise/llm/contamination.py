"""Benchmark passages inside documents, found by spaced seeds.

A seed is the hash of a few words at fixed places of a short window; the words
between them may differ. Seeds that a document and a benchmark item share give
an alignment of the two, and the words of the item are compared along it at
once, while the document's words are at hand, so that no text is moved or read
again. An item is found although some of its words were exchanged. Where words
were inserted or left out, the alignment moves by a few words; such neighbours
are judged together. A long part of an item counts as well as the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.llm.blocks import documents, stored

#: Places of the compared words in a window. Together they meet nearly every item in which a fifth of the words differ.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 4, 5))
#: Items with fewer words are found by three words in a row, which are left wherever a fifth of the words differ.
LONG_ITEM, SHORT_MASK = 15, (0, 1, 2)
#: Items with fewer words are found as a whole only, and below the second number only where they are the whole text.
EXACT_ITEM, WHOLE_TEXT_ITEM = 6, 3
#: Seeds that are broadcast at a time, with the words of their items.
SEEDS_AT_ONCE = 1_000_000
#: Alignments at most this many words apart belong to one copy of an item.
NEAR_SHIFTS = 8
#: A part of an item with so many words is held by itself.
PART_WORDS = 30

# Thai to Lao, Burmese, Khmer, kana and Chinese characters stand without blanks: each counts as a word.
_ALONE = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
_WORD = rf"[\p{{L}}\p{{N}}&&[^{_ALONE}]]+|[{_ALONE}]"


def _words(text: str) -> Column:
    """Hashes of the lower-case words (letters and digits) of a text."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _patterns(sizes: list[int]) -> list[tuple[tuple[int, ...], int, int]]:
    """Masks with the least and greatest size of the items that they are for, given the sizes of all items below LONG_ITEM."""
    found = [(mask, LONG_ITEM, 1 << 30) for mask in MASKS]
    if max(sizes, default=0) >= EXACT_ITEM:
        found.append((SHORT_MASK, EXACT_ITEM, LONG_ITEM - 1))
    return found + [(tuple(range(n)), n, n) for n in sorted(sizes) if n < EXACT_ITEM]


def _seeds(words: str, patterns: list[tuple[tuple[int, ...], int, int]], of_items: bool) -> Column:
    """The seeds of all windows, one for each pattern in turn; null where a pattern doesn't apply."""

    def of(_: Column, at: Column) -> Column:
        seeds = []
        for k, (mask, low, high) in enumerate(patterns):
            size, fits = F.size(words), at + mask[-1] < F.size(words)
            if of_items:
                fits = fits & size.between(low, high)
            elif high < WHOLE_TEXT_ITEM:
                fits = fits & (size == high)
            seeds.append(F.when(fits, F.xxhash64(F.lit(k), *(F.get(words, at + i) for i in mask))))
        return F.array(*seeds)

    return F.flatten(F.transform(words, of))


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``similarity``.

    An item is held where at least ``percent`` of its words, or of the words in
    a part of ``PART_WORDS``, stand in the document at the same distances, but
    for a few words inserted or left out. ``similarity`` is the share of the
    whole item's words. Items of three to five words must stand there unchanged,
    and shorter ones must be the whole text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Case, punctuation and white space do not
    count. A document has one row for each item, with its best similarity. Rows
    without id, text or words match nothing. Repeated rows and ids count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", _words("text").alias("item_words")).where("size(item_words) > 0")
    items = items.distinct().withColumn("version", F.xxhash64("item_words")).withColumn("size", F.size("item_words"))
    items = stored(items, "benchmark_words")
    patterns = _patterns([r["size"] for r in items.where(F.col("size") < LONG_ITEM).select("size").distinct().collect()])
    seeds = items.select("item_id", "version", F.posexplode(_seeds("item_words", patterns, of_items=True)).alias("place", "seed"))
    item_at = F.floor(F.col("place") / len(patterns)).cast("int").alias("item_at")
    seeds = stored(seeds.where("seed is not null").select("seed", "item_id", "version", item_at), "benchmark_seeds")
    turns = 1 + seeds.count() // SEEDS_AT_ONCE

    # As rows of their own the words are made once; else Spark would put their making into every later use.
    texts = docs.where("doc_id is not null").select("doc_id", F.explode(F.array(_words("text"))).alias("words"))
    texts = texts.select("doc_id", "words", _seeds("words", patterns, of_items=False).alias("seeds"))
    windows = texts.select("doc_id", "words", F.posexplode("seeds").alias("place", "seed"))
    shift = F.floor(F.col("place") / len(patterns)).cast("int") - F.col("item_at")
    places = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda p: F.get("words", F.col("shift") + p) == F.get("item_words", p))
    aligned = None
    for turn in range(turns):
        own = F.pmod("version", F.lit(turns)) == turn
        found = windows.join(F.broadcast(seeds.where(own)), "seed").withColumn("shift", shift)
        found = found.join(F.broadcast(items.where(own)), ["item_id", "version"])
        found = found.select("doc_id", "item_id", "version", "size", "shift", places.alias("places"))
        aligned = found if aligned is None else aligned.union(found)
    aligned = stored(aligned.distinct(), "alignments")

    pair = Window.partitionBy("doc_id", "item_id", "version").orderBy("shift")
    apart = F.coalesce(F.col("shift") - F.lag("shift").over(pair) > NEAR_SHIFTS, F.lit(False)).cast("int")
    aligned = aligned.withColumn("apart", apart).withColumn("copy", F.sum("apart").over(pair))
    equal = aligned.groupBy("doc_id", "item_id", "version", "copy", "size")
    equal = equal.agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"))
    needed = max(1, -(-PART_WORDS * percent // 100))
    later = F.slice("places", needed, F.size("places"))
    part = F.exists(F.zip_with("places", later, lambda first, last: last - first < PART_WORDS), lambda close: close)
    enough = equal.where((F.size("places") * 100 >= F.col("size") * percent) | F.coalesce(part, F.lit(False)))
    return enough.groupBy("doc_id", "item_id").agg(F.max(F.size("places") / F.col("size")).alias("similarity"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: whether it holds benchmark items, which ones, and the best similarity."""
    docs = documents(spark, folder)
    found = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    held = found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("similarity").alias("similarity"))
    marked = docs.select("doc_id").join(held, "doc_id", "left")
    return marked.select("doc_id", F.col("item_ids").isNotNull().alias("contaminated"), "item_ids", "similarity")
