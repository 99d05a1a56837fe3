"""Small tables for the corpus operations."""

from __future__ import annotations

import os

import pytest

ODD_TEXTS = [None, "", " ", "\n", "yes", "é", "😀" * 3, "word " * 400, "x" * 5000, "12 34", "The same text. " * 9, "The same text. " * 9]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and columns with names that the operations use too."""
    rows = [(i, t, "en", "a", 1, "b") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], (3, "another text under a used id", None, None, None, None), (None, "no id " * 30, "en", None, 0, "c")]
    schema = "doc_id bigint, text string, lang string, spans string, node int, found string"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
