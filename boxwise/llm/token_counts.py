"""Token counts of documents, with a table of counts that are known already.

A count is stored under the digest of the text and the digest of the tokenizer
file, so a text is encoded once for each tokenizer version, however often it
occurs and however often the job runs.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import documents
from boxwise.session import output_path

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens bigint"
BATCH_CHARS = 1 << 20


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encoded(path: str):
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(path)
        for texts in batches:
            counts: list[int] = []
            groups = (texts.str.len().cumsum() // BATCH_CHARS).to_numpy()
            for _, group in texts.groupby(groups):
                counts += map(len, tokenizer.encode_batch_fast(group.tolist(), add_special_tokens=False))
            yield pd.Series(counts, dtype="int64")

    return F.pandas_udf(count, "bigint")


def known_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The stored counts; none while the folder does not exist yet."""
    try:
        return spark.read.schema(CACHE_SCHEMA).option("recursiveFileLookup", "true").parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Bytes and tokens of every text; texts not in the ``cache`` folder are encoded and added to it.

    Returns one row for each input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``, without special tokens around the text; the strings of
    special tokens inside a text count as the tokenizer takes them. A null
    text counts as empty. Every executor must have the tokenizer file. If two
    runs add the same text at once, its counts are equal and one is used.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digested = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_digest"))

    def known() -> DataFrame:
        rows = known_counts(spark, cache).where(F.col("tokenizer") == version)
        return rows.groupBy("text_digest").agg(F.min("n_tokens").alias("n_tokens"))

    misses = digested.join(known(), "text_digest", "left_anti").dropDuplicates(["text_digest"])
    new = misses.select("text_digest", F.lit(version).alias("tokenizer"), _encoded(tokenizer_file)("text").alias("n_tokens"))
    new.write.parquet(f"{cache}/{uuid.uuid4().hex}")  # runs at the same time don't share a folder
    sized = digested.select("doc_id", "text_digest", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sized.join(known(), "text_digest").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document by the byte-level vocabulary, and whether it is over 512.

    The counts stay beside the session's checkpoints, so the next run encodes new texts only.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, folder), tokenizer_file, output_path(spark, "token counts", "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
