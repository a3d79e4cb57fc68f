"""Log probabilities of whole texts under an n-gram model by deleted interpolation.

The model mixes the relative frequencies of a token after its last two, its
last one and no predecessors with an even share for every known token and one
unknown one.  The mixture depends on how often the longest known context
occurs, in powers of two.  Its weights are learned by expectation-maximisation
on texts whose own counts are left out (the deleted part); the final
frequencies then count all training texts.

Texts are dealt into blocks of token numbers, which are written once.  The
corpus-wide counts of a block's n-grams are brought back to it through
``corpus_counts``, so no text and no table of n-grams passes through one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm import corpus_counts
from tracksmith.llm.quotient_filter import pack, unpack
from tracksmith.llm.shingles import mix, text_words
from tracksmith.llm.tables import read_table, stored
from tracksmith.session import ship_package

#: Longest n-gram of the model.
ORDER = 3
#: Tokens after which a block is closed.
BLOCK_TOKENS = 1_000_000
#: One training text in so many is left out of the counts to learn the weights.
DELETED_PART = 20
#: Two n-grams of several words share a key by chance once in 2 to the power of this number.
CHANCE_BITS = 20
#: Learning stops once the mean log10 probability of a deleted token gains less.
MIN_GAIN = 1e-5
MAX_ROUNDS = 60

UNSEEN, COUNTED, DELETED = -1, 0, 1
_END, _BEFORE = np.uint64(1), np.uint64(2)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Context classes per context length: one for each power of two.
_CLASSES = 64


def key_mask(n_keys: int) -> np.uint64:
    """The bits of an n-gram's hash that are kept where there are ``n_keys`` n-grams."""
    return np.uint64((1 << 64) - (1 << max(3, 64 - CHANCE_BITS - n_keys.bit_length())))


def ngram_keys(tokens: np.ndarray, first: np.ndarray, order: int, mask: np.uint64) -> np.ndarray:
    """Keys of the n-grams that end at each token, one row per length from 1 to ``order``.

    ``first`` marks the tokens that begin a text.  The lowest three bits of a
    key hold its length.  Single tokens keep all other bits of their hash,
    longer n-grams those of ``mask``.
    """
    out = np.empty((order, len(tokens)), dtype=np.uint64)
    state, before = mix(tokens), tokens
    out[0] = state & ~np.uint64(7)
    for n in range(1, order):
        before = np.concatenate(([_BEFORE], before[:-1]))
        before[first] = _BEFORE
        state = mix(state * _STEP + before)
        out[n] = (state & mask) | np.uint64(n)
    return out


def estimates(counts: np.ndarray, first: np.ndarray, n_texts: int, n_tokens: int, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """(context class, estimates) of every token.

    ``counts`` has one row per n-gram length.  Row 0 of the estimates is the
    even share, row k the frequency after k - 1 predecessors: 0 where these
    were never seen.
    """
    order, size = counts.shape
    out = np.zeros((order + 1, size))
    out[0] = 1 / (n_words + 1)
    out[1] = counts[0] / max(n_tokens, 1)
    kind = np.zeros(size, dtype=np.int64)
    for k in range(1, order):
        context = np.concatenate(([n_texts], counts[k - 1, :-1]))
        context[first] = n_texts
        seen = context > 0
        out[k + 1, seen] = counts[k, seen] / context[seen]
        kind[seen] = k * _CLASSES + np.log2(context[seen]).astype(np.int64)
    return kind, out


def even_weights(order: int) -> np.ndarray:
    """Starting weights, one row per context class: the same for every estimate that the class has."""
    length = np.arange(order * _CLASSES) // _CLASSES
    return np.where(np.arange(order + 1) <= length[:, None] + 1, 1 / (length[:, None] + 2), 0.0)


def _block_table(docs: DataFrame, id_type: str) -> DataFrame:
    """Blocks of token numbers from (doc_id, role, text)."""

    def emit(block: int, role: int, ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
        names, places, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        by_use = np.argsort(-counts, kind="stable")
        rank = np.empty(len(by_use), dtype=np.int64)
        rank[by_use] = np.arange(len(by_use))
        row = {"block": block, "role": role, "doc_ids": ids, "sizes": [len(w) for w in words], "words": names[by_use].tobytes(),
               "tokens": pack(rank[places]), "n_texts": len(ids), "n_tokens": len(places)}
        return pa.RecordBatch.from_pylist([row], schema=layout)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = corpus_counts.block_numbers()
        open_blocks: dict[int, tuple[list, list, int]] = {}
        for batch in batches:
            texts = text_words(batch.column(2).to_pylist())
            for doc_id, role, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                ids, held, size = open_blocks.get(role, ([], [], 0))
                ids.append(doc_id)
                held.append(np.append(words, _END))
                size += len(held[-1])
                open_blocks[role] = (ids, held, size)
                if size >= BLOCK_TOKENS:
                    yield emit(next(numbers), role, ids, held)
                    del open_blocks[role]
        for role, (ids, held, _) in open_blocks.items():
            yield emit(next(numbers), role, ids, held)

    id_arrow = docs.limit(0).select("doc_id").toArrow().schema.field(0).type
    layout = pa.schema([("block", pa.int64()), ("role", pa.int32()), ("doc_ids", pa.list_(id_arrow)), ("sizes", pa.list_(pa.int64())),
                        ("words", pa.binary()), ("tokens", pa.binary()), ("n_texts", pa.int64()), ("n_tokens", pa.int64())])
    return docs.mapInArrow(run, f"block long, role int, doc_ids array<{id_type}>, sizes array<long>, words binary, tokens binary, "
                                "n_texts long, n_tokens long")


def _block_tokens(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """(token hashes, first token of each text) of a stored block."""
    words = np.frombuffer(block["words"], dtype=np.uint64)
    tokens = words[unpack(block["tokens"], block["n_tokens"]).astype(np.int64)]
    return tokens, np.cumsum([0, *block["sizes"][:-1]])


def _block_counts(block: dict, answers: pa.Table, order: int, mask: np.uint64, row: int) -> tuple[np.ndarray, np.ndarray]:
    """(count of the n-gram of each length that ends at each token, first tokens), from one row of the answers."""
    tokens, first = _block_tokens(block)
    _, places = np.unique(ngram_keys(tokens, first, order, mask), return_inverse=True)
    return corpus_counts.block_totals(answers)[row][places.reshape(order, -1)], first


def learn_weights(deleted: DataFrame, order: int, unseen: float) -> np.ndarray:
    """Mixture weights per context class from the stored estimates of deleted tokens.

    ``unseen`` is the even share, the same for all tokens.

    Every round adds up, per class, the share that each estimate has in the
    probability of its tokens.  One token is added to each share, so that no
    weight becomes zero.
    """
    weights, before = even_weights(order), -np.inf
    possible = weights > 0
    for _ in range(MAX_ROUNDS):
        now = weights

        def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, log_sum, n = np.zeros((order * _CLASSES, order + 1)), 0.0, 0
            for batch in batches:
                for row in batch.to_pylist():
                    kind = unpack(row["kinds"], row["n"]).astype(np.int64)
                    known = np.frombuffer(row["estimates"], dtype=np.float32).reshape(order, -1)
                    parts = [share * now[kind, k] for k, share in enumerate([unseen, *known])]
                    sums = sum(parts)
                    for k in range(order + 1):
                        total[:, k] += np.bincount(kind, parts[k] / sums, minlength=len(total))
                    log_sum, n = log_sum + float(np.log10(sums).sum()), n + row["n"]
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([log_sum]), pa.array([n], pa.int64())],
                                             names=["shares", "log_sum", "n"])

        found = deleted.mapInArrow(shares, "shares binary, log_sum double, n long").where("n > 0").collect()
        if not found:
            break
        total = sum(np.frombuffer(r["shares"]).reshape(weights.shape) for r in found) + possible
        weights = total / total.sum(axis=1, keepdims=True)
        gain = sum(r["log_sum"] for r in found) / sum(r["n"] for r in found)
        if gain - before < MIN_GAIN:
            break
        before = gain
    return weights


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model learns from the rows where ``training`` is true.  Scores are log10
    probabilities; ``base_score`` is that of single tokens with half a count
    added to each.  A null text counts as an empty one, which has one token, its
    end.  Ids are passed on as they are, null and repeated ones too, and other
    columns are ignored.  Without training texts every token is unknown.
    """
    if not 1 <= order <= 8:
        raise ValueError("the order must be from 1 to 8")
    spark = docs.sparkSession
    ship_package(spark)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    deleted = F.pmod(F.xxhash64("text"), F.lit(DELETED_PART)) == 0
    role = F.when(~F.coalesce(training, F.lit(False)), UNSEEN).when(deleted, DELETED).otherwise(COUNTED)
    blocks = stored(_block_table(docs.select("doc_id", role.alias("role"), "text"), id_type), "token_blocks")

    sizes = {r["role"]: r for r in blocks.groupBy("role").agg(F.sum("n_texts").alias("texts"), F.sum("n_tokens").alias("tokens")).collect()}
    texts = {r: sizes[r]["texts"] if r in sizes else 0 for r in (COUNTED, DELETED)}
    tokens = {r: sizes[r]["tokens"] if r in sizes else 0 for r in (COUNTED, DELETED)}
    n_keys = order * sum(r["tokens"] for r in sizes.values())
    bits, mask = corpus_counts.shard_bits(n_keys), key_mask(n_keys)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                keys, counts = np.unique(ngram_keys(*_block_tokens(block), order, mask), return_counts=True)
                yield corpus_counts.filter_rows(block["block"], block["role"], keys, counts, bits)

    def known_words(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        single = keys & np.uint64(7) == 0
        return np.zeros(1, np.uint64), np.array([np.count_nonzero(totals[:, single].any(axis=0))])

    def totals_for(role: int, totals: np.ndarray) -> np.ndarray:
        """The counts in all training texts; deleted texts also get those without any of them."""
        every = totals.sum(axis=0, keepdims=True)
        return np.concatenate([every, totals[:1]]) if role == DELETED else every

    sent = blocks.mapInArrow(send, corpus_counts.FILTER_SCHEMA)
    answers = stored(corpus_counts.corpus_totals(sent, bits, 2, known_words, totals_for), "ngram_totals")
    n_words = sum(int(unpack(r["totals"], 1)[0]) for r in answers.where(F.col("role") == corpus_counts.SUMMARY).select("totals").collect())

    def deleted_estimates(block: dict, given: pa.Table) -> pa.Table:
        counts, first = _block_counts(block, given, order, mask, row=1)
        kind, parts = estimates(counts, first, texts[COUNTED], tokens[COUNTED], n_words)
        return pa.table({"n": pa.array([len(kind)], pa.int64()), "kinds": [pack(kind)], "estimates": [parts[1:].astype(np.float32).tobytes()]})

    chosen = F.col("role") == DELETED
    held = stored(corpus_counts.with_answers(blocks.where(chosen), answers.where(chosen), deleted_estimates,
                                             "n long, kinds binary, estimates binary"), "deleted_estimates")
    weights = learn_weights(held, order, 1 / (n_words + 1))
    n_texts, n_tokens = sum(texts.values()), sum(tokens.values())
    id_arrow = docs.limit(0).select("doc_id").toArrow().schema.field(0).type

    def score(block: dict, given: pa.Table) -> pa.Table:
        counts, first = _block_counts(block, given, order, mask, row=0)
        kind, parts = estimates(counts, first, n_texts, n_tokens, n_words)
        mixed = np.log10(sum(share * weights[kind, k] for k, share in enumerate(parts)))
        base = np.log10((counts[0] + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
        return pa.table({"doc_id": pa.array(block["doc_ids"], id_arrow), "n_tokens": pa.array(block["sizes"], pa.int64()),
                         "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), first),
                         "train_tokens": np.full(len(first), n_tokens, np.int64),
                         "base_score": np.add.reduceat(base, first), "score": np.add.reduceat(mixed, first)})

    seen = answers.where(F.col("role") != corpus_counts.SUMMARY)
    return corpus_counts.with_answers(blocks, seen, score, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, "
                                                           "base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; those whose id's crc32 leaves 1 when divided by 5 are held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
