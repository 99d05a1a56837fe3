"""Preparation of a text corpus for training, as a chain of stages over the documents table.

Every stage takes the documents that the one before it kept. All but the last
return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxwise.llm import contamination, languages, near_duplicates, personal_data, pieces
from boxwise.llm.blocks import documents, free_name, stored

#: A text nearer to no language than this is no text in any of them.
LEAST_LANGUAGE_SCORE = 0.05


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no language of the corpus."""
    identify, found = languages.language_of(languages.language_profiles(docs)), free_name(docs, "found")
    marked = docs.withColumn(found, identify("text"))
    known = (F.col(found)["lang"] != languages.UNDETERMINED) & (F.col(found)["score"] >= LEAST_LANGUAGE_SCORE)
    return marked.where(known).drop(found)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near-duplicates.

    Of rows that repeat both doc_id and text one stays. Rows without doc_id stay.
    """
    repeated = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    place = free_name(docs, "place")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("text")
    kept = docs.join(repeated, "doc_id", "left_anti").withColumn(place, F.row_number().over(same))
    return kept.where(F.col("doc_id").isNull() | (F.col(place) == 1)).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    held = contamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(held.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else redacted


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text, their number and the text decoded from them."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_documents),
    ("personal data", redact_personal_data),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder; what a stage kept is stored before the next one."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
