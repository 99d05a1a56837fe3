"""Periodic runs, ranked search and toxicity against plain versions of their rules.

All texts are made up for the tests; insults are invented words.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter

from boxwise.llm.periodic_runs import periodic_runs, run_digests
from boxwise.llm.ranked_search import ranked_search
from boxwise.llm.toxicity import toxicity
from boxwise.llm.words import hash_filter, in_filter


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period) and end > at:
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _looped(rng):
    words = []
    for _ in range(rng.randint(1, 4)):
        words += rng.choices("abcdefgh", k=rng.randint(0, 12))
        period = rng.choices("ab", k=rng.choice([1, 2, 5])) if rng.random() < 0.5 else [f"w{rng.random()}" for _ in range(rng.choice([3, 31, 32, 33, 70, 150]))]
        words += (period * 7)[: rng.randint(len(period), 7 * len(period))]
    return rng.choice([" ", "\n", " \t"]).join(words)


def test_periodic_runs(spark):
    rng = random.Random(1)
    texts = [_looped(rng) for _ in range(300)] + [None, "", " \n", "a", "a a a a a", "a a a a a a", "é é " * 9, "x " * 40_000]
    found = {row.doc_id: row for row in periodic_runs(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in found[len(texts) - 1].runs] == [(0, 40_000, 1)]


def test_run_digests(spark):
    texts = ["a b a b a b a b c c c c c c c c", "one two"]
    rows = {r.doc_id: r for r in run_digests(periodic_runs(_docs(spark, texts))).collect()}
    lines, collapsed = b"0,8,2\n8,8,1\n", b"a b c"
    assert tuple(rows[0])[1:] == (2, 0, 8, 2, 4000, hashlib.sha256(lines).hexdigest(), hashlib.sha256(collapsed).hexdigest())
    assert tuple(rows[1])[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"one two").hexdigest())


def _terms(text):
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def _plain_search(docs, queries, best):
    counted = {i: Counter(_terms(text)) for i, text in docs}
    sizes = {i: sum(c.values()) for i, c in counted.items() if c}
    n, total = len(sizes), sum(sizes.values())
    df = Counter(term for c in counted.values() for term in c)
    out = []
    for item, text in queries:
        scores = Counter()
        for term in _terms(text):
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[term] + 1)))
            for i, size in sizes.items():
                if times := counted[i][term]:
                    scale = 75 + 25 * size * n // total
                    scores[i] += weight * (1_000_000_000 * times // (1000 * times + 12 * scale))
        top = sorted((-score, i) for i, score in scores.items() if score > 0)[:best]
        out += [(item, k + 1, i, -score) for k, (score, i) in enumerate(top)]
    return sorted(out)


def test_ranked_search(spark):
    rng = random.Random(2)
    words = ["the", "The", "of", "É", "é", "中文", "x1"] + [f"w{k}" for k in range(300)]
    weights = [40, 9, 30, 3, 3, 1, 5] + [60 / (k + 5) for k in range(300)]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, weights, k=rng.randint(0, 60))) for _ in range(700)]
    texts += [None, "", "...", "the " * 5000, texts[0], texts[0]]
    queries = [(k, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for k in range(40)] + [(90, "nowhere"), (91, None), (92, "the the of")]
    asked = spark.createDataFrame([*queries, queries[0], (None, "the")], "item_id bigint, text string")
    found = ranked_search(_docs(spark, texts), asked, best=7)
    assert sorted(map(tuple, found.collect())) == _plain_search(list(enumerate(texts)), queries, 7)


def test_toxicity_of_texts_without_label(spark):
    rng = random.Random(3)
    common, insults = [f"w{k}" for k in range(150)], ["grobnik", "Flunzer", "你坏"]
    rows = []
    for i in range(1200):
        text, toxic = rng.choices(common, k=rng.randint(5, 200)), int(rng.random() < 0.2)
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    scored = toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 800").select("doc_id", "toxic"))
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == 1200 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    right = [found[i].predicted == toxic for i, _, toxic in rows if i >= 800]
    assert sum(right) >= 0.97 * len(right)


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    n = odd_docs.count()
    queries = odd_docs.selectExpr("doc_id as item_id", "text", "lang as score")
    labels = odd_docs.selectExpr("doc_id", "node % 2 as toxic", "text")
    assert periodic_runs(odd_docs).count() == n and periodic_runs(no_docs).count() == 0
    assert {r.rank for r in ranked_search(odd_docs, queries, best=2).collect()} == {1, 2}
    assert ranked_search(no_docs, queries).count() == 0 and ranked_search(odd_docs, queries.where("false")).count() == 0
    assert toxicity(odd_docs, labels).count() == n and toxicity(no_docs, labels).count() == 0
    assert {r.score for r in toxicity(odd_docs, labels.where("false")).collect()} == {0.0}


def test_hash_filter_takes_little_memory_of_the_driver(spark):
    """Whatever the session says of Arrow, a row for each word of the filter must not become Python objects."""
    enabled = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        table = hash_filter(spark.range(300_000).selectExpr("xxhash64(id) AS hash"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", enabled)
    known = spark.range(1000).selectExpr("xxhash64(id) AS hash").toArrow()["hash"].to_numpy()
    assert in_filter(table, known).all()
    assert peak < 2 * table.nbytes
