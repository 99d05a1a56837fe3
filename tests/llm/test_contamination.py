"""Short benchmark items and scripts without blanks; all texts are made up for the tests."""

from __future__ import annotations

import itertools

from boxwise.llm.contamination import contaminated


def _found(spark, texts, items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {(r.doc_id, r.item_id) for r in contaminated(docs, bench).collect()}


def test_short_items(spark):
    texts = ["Well, what is TWO plus two?", "what is one plus two", "yes", "Yes, I think so", None, ""]
    assert _found(spark, texts, ["what is two plus two", "Yes.", "", None]) == {(0, 0), (2, 1)}


def test_scripts_without_blanks(spark):
    texts = ["请问中国的首都是哪一座城市呢还有它的人口有多少", "中国的城市有多少人口"]
    assert _found(spark, texts, ["中国的首都是哪一座城市呢还有它的人口", "城市呢还"]) == {(0, 0), (0, 1)}


def test_every_allowed_exchange_in_an_item_of_ten_words(spark):
    item = [f"w{k}" for k in range(10)]
    pairs = list(itertools.combinations(range(10), 2))
    texts = [" ".join(["and", *("other" if k in pair else w for k, w in enumerate(item)), "so"]) for pair in pairs]
    three = " ".join("other" if k in (1, 4, 7) else w for k, w in enumerate(item))
    assert _found(spark, [*texts, three], [" ".join(item)]) == {(k, 0) for k in range(len(pairs))}
