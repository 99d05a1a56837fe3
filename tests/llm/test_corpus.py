"""Corpus operations against plain versions of their rules, on small tables that the tests build.

All texts, card numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from boxwise.llm import (
    chunks,
    contamination,
    languages,
    near_duplicates,
    neighbours,
    personal_data,
    pieces,
    shared_passages,
    token_counts,
)

VOWELS, SOUNDS = "aeiou", "bdfgklmnprstvz"


def _words(seed: int, n: int, sounds: str = SOUNDS) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(sounds) + rng.choice(VOWELS) for _ in range(rng.randint(1, 3))) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)


def test_pieces_equal_the_library(spark, model_file):
    from sentencepiece import SentencePieceProcessor

    rng = random.Random(1)
    parts = ["a", "t", "h", " ", "  ", "\n", "é", "中", "😀", "the", "ing", ".", "20", "ñ", "<s>", "²."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)]
    library = SentencePieceProcessor(model_file=model_file)
    for row in pieces.encode_documents(_docs(spark, texts), model_file).collect():
        assert row.piece_ids == library.encode(texts[row.doc_id]) and row.decoded == texts[row.doc_id]


def test_language_of_held_out_texts(spark):
    rows = [(i, " ".join(_words(i, 30, "bdfg" if i % 2 else "lmnr")), "xx" if i % 2 else "yy") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    identify = languages.language_of(languages.language_profiles(docs.where("doc_id < 40")))
    found = docs.where("doc_id >= 40").select("lang", identify("text").alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in found)


def test_personal_data_spans(spark):
    def plain(text):
        def luhn(match):
            digits = [int(c) for c in match if c.isdigit()][::-1]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0

        kinds = (
            ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
            ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
            ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
            ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(c.isdigit() for c in m) <= 15),
        )
        return [(k, m.start(), m.end()) for k, p, ok in kinds for m in re.finditer(p, text) if ok(m.group())]

    rng = random.Random(2)
    parts = ["1", "2", "4111111111111111", ".", " ", "-", "@", "a", "+", "(", ")", "é", "😀", "b.c", "25", "+1"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(800)] + ["1" * 4000, "a.b" * 3000 + "@c" + ".d" * 4000]
    base = {kind.name for kind in personal_data.BASE_KINDS}
    for row in personal_data.find_personal_data(_docs(spark, texts)).collect():
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in base] == plain(texts[row.doc_id])


def test_redaction_needs_check_or_context(spark):
    texts = ["GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32", "ssn 123-45-6789", "part 123-45-6789", "mail a@b.c, 😀"]
    got = {r.doc_id: r.text for r in personal_data.redact(_docs(spark, texts)).collect()}
    assert got == {0: "[IBAN] and GB83 WEST 1234 5698 7654 32", 1: "ssn [NATIONAL_ID]", 2: texts[2], 3: "mail [EMAIL], 😀"}


def test_redaction_whatever_stands_around(spark):
    # Account and identity numbers are made up for the test or stand in public examples.
    account, other = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    expected = {
        f"{account} BIC WESTGB22": "[IBAN] BIC WESTGB22",
        f"{account} The account": "[IBAN] The account",
        f"{other} 2024 {account} 7": "[IBAN] 2024 [IBAN] 7",
        "ssn " + ", ".join(["123-45-6789"] * 6): "ssn " + ", ".join(["[NATIONAL_ID]"] * 6),
        "123-45-6789 (SSN)": "[NATIONAL_ID] (SSN)",
        "ssn " + "x" * 40 + " 123-45-6789": "ssn " + "x" * 40 + " 123-45-6789",
    }
    got = {r.doc_id: r.text for r in personal_data.redact(_docs(spark, list(expected))).collect()}
    assert [got[i] for i in range(len(expected))] == list(expected.values())


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[700:760] = vectors[700]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found, hits = {}, 0
    for r in neighbours.nearest_neighbours(table, "vec_id % 20 = 0", 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    for query, ids in found.items():
        scores = (vectors * vectors[query]).sum(1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:10].tolist()) & set(ids))
    assert len(found) == 75 and all(len(ids) == 10 for ids in found.values()) and hits >= 0.9 * 750


def test_shared_passages_equal_a_plain_search(spark):
    rng = random.Random(4)
    parts = ["ab", "the", "é", "xyz " * 30, "q" * 150, " ".join(_words(1, 40)), " ".join(_words(2, 60))]
    texts = ["".join(rng.choices(parts + [str(rng.random()) for _ in range(3)], k=rng.randint(0, 25))) for _ in range(150)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(t.encode() for t in texts):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            window = text[at : at + 100]
            if window in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[doc_id] = (sum(gone), bytes(c for c, g in zip(text, gone, strict=True) if not g))
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in shared_passages.remove_shared_passages(_docs(spark, texts)).collect()}
    assert got == expected


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        words = _words(group, 80)
        for _ in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 5)):
                changed[rng.randrange(80)] = "new" + str(rng.random())
            texts.append(" ".join(changed))
    texts += ["", "one", "ONE", "two words"]
    sets = [set(zip(*(t.lower().split()[k:] for k in range(4)), strict=False)) or {tuple(t.lower().split())} - {()} for t in texts]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(_docs(spark, texts), 4).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in enumerate(sets)}


def _plain_perplexity(learned: list[str], text: str) -> tuple[float, float]:
    """Perplexity of a text by a plain interpolated Kneser-Ney model of its signs, and the sum of all chances after "ba"."""

    def tokens(t):
        return ["<", "<", *(s for w in t.split() for s in (" ", *w)), ">"]

    levels = {3: Counter(tuple(line[i : i + 3]) for line in map(tokens, learned) for i in range(len(line) - 2))}
    for size in (2, 1):
        levels[size] = Counter(run[1:] for run in levels[size + 1])

    def chance(run):
        if not run:
            return 1 / (len(levels[1]) + 1)
        level = levels[len(run)]
        seen = [max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4)]
        share = seen[0] / (seen[0] + 2 * seen[1])
        off = [0] + [min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]
        after = [n for other, n in level.items() if other[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        left = sum(off[min(n, 3)] for n in after) / sum(after)
        return (level[run] - off[min(level[run], 3)]) / sum(after) + left * chance(run[1:])

    line = tokens(text)
    total = sum(np.log(chance(tuple(line[i : i + 3]))) for i in range(len(line) - 2))
    every = sum(chance(("b", "a", s)) for (s,) in [*levels[1], ("unseen",)])
    return float(np.exp(-total / len("".join(text.split())))), every


def test_repeated_chunks_resist_insertions(spark):
    passage, own = " ".join(_words(1, 200)), [" ".join(_words(seed, 60)) for seed in (2, 3, 4)]
    texts = [f"{own[0]} {passage}", f"{own[1]} and more {passage}", own[2]]
    got = {r.doc_id: r for r in chunks.remove_repeated_chunks(_docs(spark, texts)).collect()}
    assert got[0].n_removed == got[2].n_removed == 0
    assert 0.8 * len(passage) <= got[1].n_removed <= len(passage) and own[1].encode() in bytes(got[1].kept)


def test_contamination_tolerates_exchanged_words(spark):
    items = spark.createDataFrame([(i, " ".join(_words(100 + i, 20))) for i in range(3)], "item_id bigint, text string")
    first = _words(100, 20)
    changed, broken = list(first), list(first)
    changed[4] = changed[9] = changed[15] = "other"
    broken[::2] = ["other"] * 10
    texts = ["Before: " + ", ".join(first).upper(), " ".join(["x"] * 50 + changed), " ".join(broken), " ".join(_words(7, 300))]
    got = {(r.doc_id, r.item_id, r.similarity) for r in contamination.contaminated(_docs(spark, texts), items).collect()}
    assert got == {(0, 0, 1.0), (1, 0, 0.85)}


def test_contamination_by_parts_and_shifted_words(spark):
    long, short = _words(200, 200), _words(201, 24)
    items = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id bigint, text string")
    texts = [long[:150], short[:12] + ["inserted"] + short[12:], short[:11] + short[12:], long[50:70], short[:12] + _words(7, 50) + short[12:]]
    got = {(r.doc_id, r.item_id) for r in contamination.contaminated(_docs(spark, map(" ".join, texts)), items).collect()}
    assert got == {(0, 0), (1, 1), (2, 1)}


def test_token_counts_come_from_the_cache(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache, tokenizer = tempfile.mkdtemp(prefix="counts-") + "/cache", Tokenizer.from_file(path)
    texts = ["", "A text.", "A text.", "<|endoftext|> é😀", None]
    for _ in range(2):
        rows = token_counts.count_tokens(_docs(spark, texts), path, cache).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == {
            i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)
        }
        assert token_counts.known_counts(spark, cache).count() == 3


def test_repeated_row_is_no_repeat_of_itself(spark):
    text = " ".join(_words(1, 100))
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id bigint, text string")
    for remove in (shared_passages.remove_shared_passages, chunks.remove_repeated_chunks):
        assert [r.n_removed for r in remove(docs).collect()] == [0, 0]


def test_stages_keep_columns_on_odd_rows(spark, odd_docs, no_docs):
    folder = tempfile.mkdtemp(prefix="benchmark-")
    spark.createDataFrame([(1, "x y"), (None, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == odd_docs.columns, name
            docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
