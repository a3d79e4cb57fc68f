"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary runs once over the text.  At each
position its output links name every piece that ends there, and each of them is
tried as the last piece of the text so far.

- Unigram models keep the piece with the best total score (Viterbi).
- Models built from merges have one right segmentation, whose neighbouring
  pieces would also be the result for the two of them alone.  The last piece
  that fits its predecessor in this sense is kept, so one pass again suffices.

Pieces never go on after a blank, so words are encoded one by one, and a word
seen before is looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tracksmith.llm.tables import read_table
from tracksmith.session import ship_package

BLANK = "▁"
#: Words and pairs of pieces that each Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Characters of all remembered words, and of the longest one; writing without blanks has whole sentences as words.
REMEMBERED_CHARS = 5_000_000
REMEMBERED_LENGTH = 64
#: An unknown character costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class Remembered(dict):
    """Results of ``compute`` by key, computed once unless the key is long; starts afresh when full."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute
        self._chars = 0

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED or self._chars >= REMEMBERED_CHARS:
                self.clear()
                self._chars = 0
            self[key] = value
            self._chars += len(key)
        return value


class PieceCodec:
    """Encodes and decodes texts with the vocabulary of a serialised model."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        probe = " a  ﬁ½\n"
        if library.decode(library.encode(probe)) != probe:
            raise ValueError("models that change texts before encoding are not supported")
        self._bytes: list[int] = [0] * 256
        self._spelling: list[bytes] = []
        self._ids: dict[str, int] = {}
        self._scores: list[float] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            self._scores.append(library.get_score(i))
            if library.is_byte(i):
                value = int(piece[3:5], 16)
                self._bytes[value] = i
                self._spelling.append(bytes([value]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self._spelling.append(b"")
            else:
                self._spelling.append(piece.replace(BLANK, " ").encode())
                self._ids[piece] = i
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self._ids):
            raise ValueError("models with pieces across words are not supported")
        # Merge models number their pieces by rank, so their scores are whole numbers.
        self._merges = all(self._scores[i] == int(self._scores[i]) for i in self._ids.values())
        self._unknown = min(self._scores) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._words = Remembered(self._encode_word)
        self._pairs = Remembered(self._fits)

    def _merged(self, text: str) -> list[str]:
        """The text's characters after all merges, best rank first, leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self._ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self._scores[i] > best):
                    best, at = self._scores[i], k
            if best is None:
                return parts
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the two pieces' characters gives these two pieces again."""
        return self._merged("".join(pair)) == [p for p in pair if p]

    def _last_by_fit(self, word: str) -> list[str]:
        """The last piece of each beginning of the word, for merge models."""
        last, pairs = [""] * (len(word) + 1), self._pairs
        for end, piece in self._automaton.iter(word):
            if not last[end + 1]:
                start = end + 1 - len(piece)
                if pairs[last[start] or word[start - 1: start], piece]:
                    last[end + 1] = piece
        return last

    def _last_by_score(self, word: str) -> list[str]:
        """The last piece of each beginning of the word, for unigram models."""
        last, score, done = [""] * (len(word) + 1), [0.0] * (len(word) + 1), 0
        for end, piece in [*self._automaton.iter(word), (len(word), "")]:
            while done < end:
                # Beginnings whose last character has no piece go on from the one before.
                done += 1
                if not last[done]:
                    score[done] = score[done - 1] + self._unknown
            if piece:
                total = score[end + 1 - len(piece)] + self._scores[self._ids[piece]]
                if not last[end + 1] or total > score[end + 1]:
                    last[end + 1], score[end + 1] = piece, total
        return last

    def _segment(self, word: str) -> list[str]:
        last = self._last_by_fit(word) if self._merges else self._last_by_score(word)
        out, end = [], len(word)
        while end:
            out.append(last[end] or word[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def _encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self._segment(word):
            known = self._ids.get(piece)
            ids += [known] if known is not None else [self._bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
        return ids

    def encode(self, text: str) -> list[int]:
        """Piece ids of a text; characters without a piece are spelt in bytes."""
        words = _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []
        return list(chain.from_iterable(map(self._words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text that the ids spell."""
        return b"".join(map(self._spelling.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def worker_codec(model: bytes) -> PieceCodec:
    """The codec of a Python worker, which keeps its words from one task to the next."""
    return PieceCodec(model)


def _run(model, step):
    """Apply ``step(codec, value)`` to the second column of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(model.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                yield step(codec, whole.slice(start, 512))

    return run


def _encode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "pieces"])


def _decode_batch(codec: PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [codec.decode(ids or []) for ids in batch.column(1).to_pylist()]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def _both_batch(codec: PieceCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [t or "" for t in batch.column(1).to_pylist()]
    ids = [codec.encode(t) for t in texts]
    restored = [codec.decode(i) == t for i, t in zip(ids, texts)]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(restored)],
                                      names=["doc_id", "pieces", "restored"])


def _apply(df: DataFrame, value: str, model_file: str, step, result: str) -> DataFrame:
    spark = df.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    id_type = df.schema["doc_id"].dataType.simpleString()
    return df.select("doc_id", value).mapInArrow(_run(model, step), f"doc_id {id_type}, {result}")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, pieces) for every row of ``docs``.

    Null and empty texts have no pieces.  Ids are passed on as they are, null
    and repeated ones too; other columns are ignored.
    """
    return _apply(docs, "text", model_file, _encode_batch, "pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) for every row of (doc_id, pieces); null pieces give an empty text.

    The block character U+2581, which stands for blanks in pieces, comes back as a blank.
    """
    return _apply(encoded, "pieces", model_file, _decode_batch, "text string")


def encode_and_check(docs: DataFrame, model_file: str) -> DataFrame:
    """Like ``encode_pieces``, with ``n_pieces`` and whether decoding restores the text."""
    out = _apply(docs, "text", model_file, _both_batch, "pieces array<int>, restored boolean")
    return out.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "restored")


def default_model() -> str:
    """piece_bpe_32k.model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Pieces of every document, checked by decoding them."""
    return encode_and_check(read_table(spark, data_dir, "documents"), model_file or default_model())
