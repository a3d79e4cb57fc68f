"""Token counts of whole texts under a byte-level BPE vocabulary.

Most words of a text are single tokens.  The vocabulary strings that the merge
rules turn into exactly one token are found once, on the Spark driver; words
among them are counted by a look-up, and only the other words are merged.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracksmith.llm.tables import read_table
from tracksmith.session import ship_package

#: Distinct runs remembered by each Python worker before it starts afresh.
REMEMBERED_RUNS = 300_000
#: Longer runs hardly come again and are not remembered; writing without blanks has whole sentences as runs.
REMEMBERED_LENGTH = 64
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No word of the byte-level split goes on after blanks, so these runs can be counted apart.
_RUN = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that the merge rules encode alone as one token."""
    return [s for s in tokenizer.get_vocab(with_added_tokens=False) if len(tokenizer.model.tokenize(s)) == 1]


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, special strings included."""

    def __init__(self, definition: str, whole: list[str]):
        self._tokenizer = Tokenizer.from_str(definition)
        self._whole = dict.fromkeys(whole, 1)
        self._runs: dict[str, int] = {}
        special = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special))) if special else None

    def _merge(self, word: str) -> int:
        return self._whole.get(word) or len(self._tokenizer.model.tokenize(word))

    def _count_run(self, run: str) -> int:
        """Tokens of blanks and the letters after them; short runs seen before are looked up."""
        n = sum(self._merge(word) for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(run))
        if len(run) <= REMEMBERED_LENGTH:
            if len(self._runs) >= REMEMBERED_RUNS:
                self._runs.clear()
            self._runs[run] = n
        return n

    def count(self, text: str) -> int:
        total, parts = 0, [text]
        if self._special is not None:
            parts = self._special.split(text)
            total = len(parts) - 1
        known, count_run = self._runs.get, self._count_run
        for part in parts:
            total += sum(known(run) or count_run(run) for run in _RUN.findall(part))
        return total


def _check_definition(definition: str) -> None:
    d = json.loads(definition)
    plain = not any(t[k] for t in d["added_tokens"] for k in ("lstrip", "rstrip", "single_word", "normalized"))
    if d["model"].get("type", "BPE") not in ("BPE", 3) or d["normalizer"] or d["pre_tokenizer"]["type"] != "ByteLevel" or not plain:
        raise ValueError("a byte-level BPE vocabulary without normaliser is needed")


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    A null text counts as an empty one: no bytes and no tokens.  Ids are passed
    on as they are, null and repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f:
        definition = f.read()
    _check_definition(definition)
    shared = spark.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(id_column).alias("doc_id"),
                       F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
