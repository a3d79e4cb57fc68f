"""Alignment of two tokenizers' tokens over the same text.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) encode the
same bytes.  Where tokens of both end at the same byte, a group ends, and the
tokens of one group are linked.  Most groups hold one token of each side.  The
alignment skips such stretches: at the current shift between the two token
indexes it compares ever longer slices of the two lists of ends, and only
where they differ it steps token by token to the next common end, which sets a
new shift.

Words are encoded once and remembered.  How many documents hold each linked
pair of tokens is counted through ``corpus_counts``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracksmith.llm import corpus_counts
from tracksmith.llm.quotient_filter import pack, permute, restore, unpack
from tracksmith.llm.tables import read_table, stored
from tracksmith.session import ship_package

#: Characters of the words that a Python worker remembers before it starts afresh.
REMEMBERED_CHARS = 3_000_000
#: Links after which a block is closed.
BLOCK_LINKS = 1_000_000
#: Characters of the texts encoded together.
CHUNK_CHARS = 500_000
PIECE_BLANK = "▁"
_BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(f"[{_BLANK}]")
#: Neither vocabulary has tokens that go on after a blank, carriage returns aside, so these runs can be encoded apart.
_RUN = re.compile(f"[{_BLANK}]*[^{_BLANK}]+(?:\r[{_BLANK}]*[^{_BLANK}]*)*|[{_BLANK}]+")
#: No piece holds a line feed, so one before a run keeps the library's own first blank apart from it.
_GUARD = "\n"


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves; the other bytes, in
    order, have the characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


class _Side:
    """One vocabulary: its tokens' bytes, and the tokens of all remembered runs, one run after the other."""

    def __init__(self, spelling: list[bytes]):
        self.spelling = spelling
        self.sizes = np.array([len(s) for s in spelling])
        self.forget()

    def forget(self) -> None:
        self._tokens, self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def spells(self, tokens: list[int], data: bytes) -> bool:
        return b"".join(map(self.spelling.__getitem__, tokens)) == data

    def remember(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        self._starts = np.concatenate((self._starts, len(self._tokens) + np.cumsum(lengths) - lengths))
        self._lengths = np.concatenate((self._lengths, lengths))
        self._tokens = np.concatenate((self._tokens, tokens.astype(np.int32)))

    def has_tokens(self, runs: np.ndarray) -> np.ndarray:
        return self._lengths[runs] > 0

    def of_runs(self, runs: np.ndarray, n_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens of the numbered runs, their number in each text), for texts of so many runs."""
        lengths = self._lengths[runs]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        ends = np.cumsum(n_runs)
        return self._tokens[_ranges(self._starts[runs], lengths)].astype(np.int64), sums[ends] - sums[ends - n_runs]


class TwoTokenizers:
    """Encodes texts with both vocabularies, a blank set before each text."""

    def __init__(self, definition: str, model: bytes):
        self._a = Tokenizer.from_str(definition)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        names = {i: t for t, i in self._a.get_vocab().items()}
        self.a = _Side([bytes(alphabet[c] for c in names[i]) if i in names and set(names[i]) <= alphabet.keys() else b""
                        for i in range(max(names) + 1)])
        spelling = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            if re.search(f"[^{_BLANK}{PIECE_BLANK}](?!\r)[{_BLANK}{PIECE_BLANK}]|{_GUARD}", piece):
                raise ValueError("pieces across words are not supported")
            spelling.append(bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace(PIECE_BLANK, " ").encode())
        self.b = _Side(spelling)
        self._guard = len(self._b.encode(_GUARD))
        self._known: dict[str, int] = {}
        self._chars = 0

    def _encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """(tokens, pieces) of runs of text; None where either does not spell them."""
        a, b = self._a.encode(text, add_special_tokens=False).ids, self._b.encode(_GUARD + text)[self._guard:]
        data = text.encode("utf-8", "surrogatepass")
        return (a, b) if self.a.spells(a, data) and self.b.spells(b, data) else None

    def _learn(self, runs: list[str]) -> None:
        """Number new runs and remember their tokens.

        Runs that begin with a blank and end without one are encoded as one
        text, whose tokens end where its runs do.
        """
        joined = [r for r in runs if not _BLANKS.match(r[-1])]
        together = self._encode("".join(joined)) if joined else None
        if together:
            ends = np.cumsum([len(r.encode("utf-8", "surrogatepass")) for r in joined])
            for side, tokens in zip((self.a, self.b), together):
                tokens = np.array(tokens, dtype=np.int64)
                last = np.searchsorted(np.cumsum(side.sizes[tokens]), ends) + 1
                side.remember(tokens, np.diff(last, prepend=0))
            self._known.update(zip(joined, range(len(self._known), len(self._known) + len(joined))))
        for run in [r for r in runs if r not in self._known]:
            found = self._encode(run)
            self._known[run] = len(self._known)
            for side, tokens in zip((self.a, self.b), found or ([], [])):
                side.remember(np.array(tokens, dtype=np.int64), np.array([len(tokens)]))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For A and for B, (tokens of all texts, number in each text); none for texts that the two do not spell alike."""
        if self._chars > REMEMBERED_CHARS:
            self._known, self._chars = {}, 0
            self.a.forget()
            self.b.forget()
        runs = [_RUN.findall(" " + t) if t else [] for t in texts]
        new = [r for r in set(chain.from_iterable(runs)) if r not in self._known]
        self._learn(new)
        self._chars += sum(map(len, new))
        n_runs = np.fromiter(map(len, runs), np.int64, len(runs))
        places = np.fromiter(map(self._known.__getitem__, chain.from_iterable(runs)), np.int64, int(n_runs.sum()))
        unlike = ~(self.a.has_tokens(places))
        if unlike.any():
            text = np.repeat(np.arange(len(runs)), n_runs)
            dropped = np.isin(text, text[unlike])
            places, n_runs = places[~dropped], np.bincount(text[~dropped], minlength=len(runs))
        return [side.of_runs(places, n_runs) for side in (self.a, self.b)]


def uneven_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """(first, after last) tokens of A and of B for every group that does not hold one token of each.

    Both lists of ends are ascending and close with the same end.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    bytes_a, bytes_b = ends_a.astype("<i4").tobytes(), ends_b.astype("<i4").tobytes()
    i, j, n, out = 0, 0, 4 * len(a), []
    while i < n:
        step = 4
        while bytes_a[i: i + step] == bytes_b[j: j + step] and i < n:
            i, j, step = i + step, j + step, 2 * step
        if i >= n:
            break
        while step > 4:
            step //= 2
            if bytes_a[i: i + step] == bytes_b[j: j + step]:
                i, j = i + step, j + step
        first_a, first_b = i // 4, j // 4
        k, m = first_a, first_b
        end_a, end_b = a[k], b[m]
        while end_a != end_b:
            if end_a < end_b:
                k += 1
                end_a = a[k]
            else:
                m += 1
                end_b = b[m]
        out += (first_a, k + 1, first_b, m + 1)
        i, j = 4 * k + 4, 4 * m + 4
    return np.array(out, dtype=np.int64).reshape(-1, 4)


def _group_numbers(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of each of ``n`` tokens, given the uneven groups' ranges of them."""
    opens = np.ones(n, dtype=np.int64)
    opens[_ranges(starts + 1, ends - starts - 1)] = 0
    return np.cumsum(opens) - 1


class Alignment:
    """Groups and links of the tokens of several texts, held one after the other."""

    def __init__(self, texts: list[str | None], both: TwoTokenizers):
        (self.a, n_a), (self.b, n_b) = both.encode([t or "" for t in texts])
        self.sizes = np.stack((n_a, n_b), axis=1)
        uneven = uneven_groups(np.cumsum(both.a.sizes[self.a]), np.cumsum(both.b.sizes[self.b]))
        self.group_a = _group_numbers(len(self.a), uneven[:, 0], uneven[:, 1])
        self.group_b = _group_numbers(len(self.b), uneven[:, 2], uneven[:, 3])
        self.in_a, self.in_b = np.bincount(self.group_a), np.bincount(self.group_b)
        self.first_a, self.first_b = np.cumsum(self.in_a) - self.in_a, np.cumsum(self.in_b) - self.in_b

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value of each token of A over every text."""
        sums = np.concatenate(([0], np.cumsum(values)))
        ends = np.cumsum(self.sizes[:, 0])
        return sums[ends] - sums[ends - self.sizes[:, 0]]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of A and B of every link, text by text."""
        partners = self.in_b[self.group_a]
        return np.repeat(self.a, partners), self.b[_ranges(self.first_b[self.group_a], partners)]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""
        # Each token's number and the sign after it fill a field of zero bytes, which are taken out at the end.
        width = len(str(max(self.a.max(initial=0), self.b.max(initial=0)))) + 1
        fields = np.zeros(len(self.a) + len(self.b), dtype=f"S{width}")
        for tokens, groups, within, places, last in (
                (self.a, self.group_a, self.in_a, np.arange(len(self.a)) + self.first_b[self.group_a], "|"),
                (self.b, self.group_b, self.in_b, np.arange(len(self.b)) + (self.first_a + self.in_a)[self.group_b], ";")):
            known, numbers = np.unique(tokens, return_inverse=True)
            spelt = np.array([f"{t}{sign}" for t in known for sign in (",", last)], dtype=f"S{width}")
            closes = np.diff(groups, append=len(within)) > 0
            fields[places] = spelt[2 * numbers + closes]
        data, ends = fields.tobytes(), width * np.cumsum(self.sizes.sum(axis=1))
        return [sha256(data[a:b].replace(b"\0", b"")[:-1]).hexdigest() if b > a else "" for a, b in zip([0, *ends.tolist()], ends.tolist())]


@lru_cache(maxsize=1)
def _worker_tokenizers(definition: str, model: bytes) -> TwoTokenizers:
    """The tokenizers of a Python worker, which keep their words from one task to the next."""
    return TwoTokenizers(definition, model)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i + 1 == len(texts):
            yield start, i + 1
            start, size = i + 1, 0


class _Block:
    """Texts of one block, until it is closed."""

    def __init__(self):
        self.rows: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.n_links = 0

    def add(self, ids: list, aligned: Alignment, n_pieces: int) -> None:
        a, b = aligned.links()
        n_links = aligned.per_text(aligned.in_b[aligned.group_a])
        n_groups = aligned.per_text(np.diff(aligned.group_a, prepend=-1))
        self.rows += zip(ids, *aligned.sizes.T.tolist(), n_groups.tolist(), n_links.tolist(), aligned.digests())
        self.links.append(a * n_pieces + b)
        self.n_links += len(a)

    def close(self, block: int) -> dict:
        """The stored form: links name the block's distinct pairs, the most frequent ones first."""
        links, sizes = np.concatenate(self.links), np.array([r[4] for r in self.rows])
        coded = pa.array(links).dictionary_encode()
        pairs, places = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        uses = np.bincount(places, minlength=len(pairs))
        by_use = np.argsort(-uses, kind="stable")
        rank = np.empty(len(pairs), dtype=np.int64)
        rank[by_use] = np.arange(len(pairs))
        places = rank[places]
        once = np.unique(places * len(sizes) + np.repeat(np.arange(len(sizes)), sizes)) // max(len(sizes), 1)
        columns = zip(*self.rows)
        return {"block": block, **dict(zip(("doc_ids", "n_a", "n_b", "n_groups", "n_links", "digests"), map(list, columns))),
                "pairs": pack(pairs[by_use]), "documents": pack(np.bincount(once, minlength=len(pairs))), "n_pairs": len(pairs),
                "links": pack(places)}


def align_tokens(docs: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row of ``docs``.

    The count of a pair of tokens is the number of rows whose text links them;
    ``count_sum`` adds it up over the links, and ``n_best`` counts the links
    whose pair has the highest count of all pairs with the same token of A.
    Null and empty texts, and texts that the vocabularies do not spell alike,
    have no tokens: all numbers are 0 and the digest is empty.  Ids are passed
    on as they are, null and repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(vocabulary_file, encoding="utf-8") as f, open(model_file, "rb") as g:
        definition, model = f.read(), g.read()
    shared = spark.sparkContext.broadcast((definition, model))
    n_tokens = Tokenizer.from_str(definition).get_vocab_size()
    n_pieces = SentencePieceProcessor(model_proto=model).get_piece_size()
    ids = docs.select("doc_id")
    id_type, id_arrow = ids.schema["doc_id"].dataType.simpleString(), ids.limit(0).toArrow().schema.field(0).type
    lists = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "digests": pa.string()}
    layout = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(id_arrow)), *((k, pa.list_(t)) for k, t in lists.items()),
                        ("pairs", pa.binary()), ("documents", pa.binary()), ("n_pairs", pa.int64()), ("links", pa.binary())])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, numbers, block = _worker_tokenizers(*shared.value), corpus_counts.block_numbers(), _Block()
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for start, end in _chunks(texts):
                block.add(doc_ids[start:end], Alignment(texts[start:end], both), n_pieces)
                if block.n_links >= BLOCK_LINKS:
                    yield pa.RecordBatch.from_pylist([block.close(next(numbers))], schema=layout)
                    block = _Block()
        if block.rows:
            yield pa.RecordBatch.from_pylist([block.close(next(numbers))], schema=layout)

    blocks = stored(docs.select("doc_id", "text").mapInArrow(
        align, f"block long, doc_ids array<{id_type}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
               "digests array<string>, pairs binary, documents binary, n_pairs long, links binary"), "linked_tokens")
    bits = corpus_counts.shard_bits(blocks.agg(F.coalesce(F.sum("n_pairs"), F.lit(0))).first()[0])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = permute(unpack(row["pairs"], row["n_pairs"]))
                order = np.argsort(keys)
                yield corpus_counts.filter_rows(row["block"], 0, keys[order], unpack(row["documents"], row["n_pairs"])[order], bits)

    def highest(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest count of a pair of each token of A."""
        best = np.zeros(n_tokens, dtype=np.int64)
        np.maximum.at(best, (restore(keys) // np.uint64(n_pieces)).astype(np.int64), totals[0])
        return np.flatnonzero(best), best[best > 0]

    sent = blocks.select("block", "pairs", "documents", "n_pairs").mapInArrow(send, corpus_counts.FILTER_SCHEMA)
    answers = stored(corpus_counts.corpus_totals(sent, bits, 1, highest), "pair_totals")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(unpack(row[c], row["n"]).astype(np.int64)) for c in ("keys", "totals")],
                                                 names=["token", "count"])

    summary = answers.where(F.col("role") == corpus_counts.SUMMARY).select("n", "keys", "totals").mapInArrow(each, "token long, count long")
    # One number per token of the vocabulary, whatever the size of the corpus.
    top = summary.groupBy("token").agg(F.max("count").alias("count")).toArrow()
    best = np.zeros(n_tokens, dtype=np.int64)
    best[top["token"].to_numpy()] = top["count"].to_numpy()
    best_counts = spark.sparkContext.broadcast(best)

    def finish(block: dict, given: pa.Table) -> pa.Table:
        pairs = unpack(block["pairs"], block["n_pairs"])
        counts = np.empty(len(pairs), dtype=np.int64)
        counts[np.argsort(permute(pairs))] = corpus_counts.block_totals(given)[0]
        top = counts == best_counts.value[(pairs // np.uint64(n_pieces)).astype(np.int64)]
        ends = np.cumsum([0, *block["n_links"]])
        links = unpack(block["links"], int(ends[-1])).astype(np.int64)
        sums = [np.concatenate(([0], np.cumsum(values[links]))) for values in (top, counts)]
        n_best, count_sum = (s[ends[1:]] - s[ends[:-1]] for s in sums)
        return pa.table({"doc_id": pa.array(block["doc_ids"], id_arrow), **{k: pa.array(block[k], pa.int64()) for k in list(lists)[:4]},
                         "n_best": n_best, "count_sum": count_sum, "groups_sha256": pa.array(block["digests"], pa.string())})

    seen = answers.where(F.col("role") != corpus_counts.SUMMARY)
    return corpus_counts.with_answers(blocks, seen, finish, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                                            "n_best long, count_sum long, groups_sha256 string")


def document_alignments(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Alignment of every document; the files default to byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR."""
    a = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, data_dir, "documents"), a, b)
