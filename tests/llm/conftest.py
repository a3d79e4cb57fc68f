"""Fixtures of the text operator tests."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) rows, with columns whose names clash with inner ones."""

    def build(rows):
        from pyspark.sql import functions as F

        df = spark.createDataFrame([(i, t, None, "web", None) for i, t in rows], DOCS)
        return df.withColumns({"id": F.lit("x"), "spans": F.lit(1), "words": F.lit(None).cast("string"), "key": F.lit(0)})

    return build


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
