"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of -1 and 1. A run of three letters is
one vector: its letters' vectors, rotated by their place and multiplied. A text
is the sum of its runs' vectors, a language the sum over its training texts,
and a text has the language whose vector is nearest by cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import documents

DIMENSIONS = 1024
UNDETERMINED = "und"
BLOCK_CHARS = 1 << 18
COUNT_CELLS = 1 << 20


def _letter_vector(letter: str) -> np.ndarray:
    """The letter's random signs; the edge of a word is the letter ''."""
    return np.random.Generator(np.random.PCG64(ord(letter or "\0"))).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def _blocks(texts: pd.Series) -> Iterator[tuple[int, int]]:
    lengths, start = texts.str.len().fillna(0).cumsum().to_numpy(), 0
    while start < len(texts):
        done = lengths[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(lengths, done + BLOCK_CHARS, "right")))
        yield start, end
        start = end


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of the distinct three-letter runs, then text and run of every occurrence.

    Case does not count. All that is no letter is the edge of a word.
    """
    texts = [f" {t.lower()} " for t in texts]
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owners = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    used = np.flatnonzero(np.bincount(points))
    letters = ["", *(c for c in map(chr, used) if c.isalpha())]
    places = np.zeros(int(used.max()) + 1, np.int64)
    places[[ord(c) for c in letters[1:]]] = np.arange(1, len(letters))
    marks = places[points]
    keep = np.concatenate([[True], (marks[1:] > 0) | (marks[:-1] > 0)])
    marks, owners = marks[keep], owners[keep]
    middle = np.flatnonzero(marks[1:-1]) + 1
    codes = (marks[middle - 1] * len(letters) + marks[middle]) * len(letters) + marks[middle + 1]
    runs, which = np.unique(codes, return_inverse=True)
    own = np.stack([_letter_vector(c) for c in letters])
    first, second = np.roll(own, 2, axis=1), np.roll(own, 1, axis=1)
    pairs, last = np.divmod(runs, len(letters))
    vectors = first[pairs // len(letters)] * second[pairs % len(letters)] * own[last]
    return vectors.astype(np.float32), owners[middle], which


def _bundles(texts: list[str]) -> np.ndarray:
    """The vector of every text, scaled to length 1; zero without letters."""
    vectors, owners, which = letter_runs(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    step = max(1, COUNT_CELLS // max(1, len(vectors)))
    for start in range(0, len(texts), step):
        low, high = np.searchsorted(owners, [start, start + step])
        rows = min(step, len(texts) - start)
        cells = (owners[low:high] - start) * len(vectors) + which[low:high]
        counts = np.bincount(cells, minlength=rows * len(vectors)).reshape(rows, len(vectors))
        out[start : start + rows] = counts.astype(np.float32) @ vectors
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _language_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pa.default_memory_pool().release_unused()  # what earlier stages have left in this process
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for start, end in _blocks(batch["text"]):
            texts, langs = batch["text"].iloc[start:end], batch["lang"].iloc[start:end].to_numpy()
            vectors, owners, which = letter_runs(texts.fillna("").tolist())
            weights = 1 / np.maximum(np.bincount(owners, minlength=len(texts)), 1)
            for lang in set(langs):
                own = langs[owners] == lang
                counts = np.bincount(which[own], weights[owners[own]], minlength=len(vectors))
                sums[lang] = sums.get(lang, 0) + (counts.astype(np.float32) @ vectors).astype(float)
    for lang, vector in sums.items():
        yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A vector of length 1 for each value of ``lang``, learned from ``text``.

    Each text counts alike, whatever its length. Rows without lang or text
    teach nothing. The profiles have a fixed size for each language, so they
    are gathered on the driver.
    """
    usable = labelled.select("text", "lang").where("text is not null and lang is not null")
    sums = usable.mapInPandas(_language_sums, "lang string, place int, value double")
    rows = sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    wide = rows.pivot(index="lang", columns="place", values="value").sort_index()
    return {lang: v / n for lang, v in zip(wide.index, wide.to_numpy(), strict=True) if (n := np.linalg.norm(v))}


def language_of(profiles: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A column function: struct of ``lang`` and ``score`` (cosine, 0 to 1) for a text column.

    A text that is null or has no letter, or any text when there are no
    profiles, gives ``und`` and 0. Ties go to the first language by name.
    """
    names = np.array([*profiles, UNDETERMINED], object)
    matrix = np.stack([*profiles.values(), np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pa.default_memory_pool().release_unused()
        for batch in batches:
            found = []
            for start, end in _blocks(batch):
                vectors = _bundles(batch.iloc[start:end].fillna("").tolist())
                scores = vectors @ matrix.T
                scores[~vectors.any(1), :-1] = -1
                best = scores[:, :-1].argmax(1) if len(names) > 1 else np.zeros(len(scores), int)
                best = np.where(vectors.any(1), best, len(names) - 1)
                score = np.clip(scores[np.arange(len(scores)), best], 0, 1).astype(float)
                found.append(pd.DataFrame({"lang": names[best], "score": score}))
            yield pd.concat(found) if found else pd.DataFrame({"lang": [], "score": []})

    return identify


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of the documents, by a checksum of their id; null ids are not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = documents(spark, folder)
    identify = language_of(language_profiles(docs.where(~held_out())))
    found = docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
