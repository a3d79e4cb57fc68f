"""Phrases of two to four words that occur together far more often than their parts.

Everything is counted per language, within pieces of text between punctuation
marks and line ends.  A phrase can only be frequent when its parts are, so each
step counts combinations of what the one before it found frequent: words, then
pairs of words, then phrases of three and four words as pairs of pairs.
Numbered words and pairs are packed into 64-bit keys and counted without loss
in counting quotient filters, which ``corpus_counts`` merges across all blocks
of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm import corpus_counts
from tracksmith.llm.quotient_filter import pack, permute, restore, unpack
from tracksmith.llm.shingles import blocks, hash_words, word_places
from tracksmith.llm.tables import read_table, stored
from tracksmith.session import ship_package

#: Words of all open blocks of a task after which the largest one is closed.
OPEN_WORDS = 2_500_000
MIN_COUNT = 30
TOP = 2000
#: A phrase is dropped when a longer one accounts for this share of it, in per cent.
COVERED_PERCENT = 80
#: Parts of each language's phrases that are ranked apart before the whole.
RANKED_PARTS = 64
SCORE_UNIT = 2_000_000
NO_LANGUAGE = "und"
#: Numbers of words and pairs take at most so many bits of a packed key.
NUMBER_BITS = 31

_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[[*b".,;:!?", 10, 11, 12, 13]] = True
_SEPARATES = _ENDS_PIECE.copy()
_SEPARATES[[9, 32]] = True
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class _Block:
    """Words of one language, until they are stored."""

    def __init__(self):
        self.words: list[np.ndarray] = []
        self.opens: list[np.ndarray] = []
        self.spelling: dict[int, str] = {}
        self.n = 0

    def add(self, texts: list[str | None]) -> None:
        for a, b in blocks(texts):
            data, starts, ends, _ = word_places(texts[a:b], _SEPARATES)
            marks = np.cumsum(_ENDS_PIECE[data])[starts]
            hashes = hash_words(data, starts, ends)
            self.words.append(hashes)
            self.opens.append(np.diff(marks, prepend=-1) > 0)
            self.n += len(hashes)
            text = data.tobytes().translate(_LOWER)
            for h, i in zip(*(x.tolist() for x in np.unique(hashes, return_index=True))):
                if h not in self.spelling:
                    self.spelling[h] = text[starts[i]: ends[i]].decode("utf-8", "replace")

    def close(self, block: int, lang: str) -> dict:
        names, places, counts = np.unique(np.concatenate(self.words), return_inverse=True, return_counts=True)
        return {"block": block, "lang": lang, "words": [self.spelling[h] for h in names.tolist()], "counts": counts.tolist(),
                "tokens": pack(2 * places + np.concatenate(self.opens)), "n": len(places)}


_BLOCKS = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())),
                     ("tokens", pa.binary()), ("n", pa.int64())])


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of words from (lang, text)."""
    numbers, held = corpus_counts.block_numbers(), {}
    for batch in batches:
        texts: dict[str, list] = {}
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            held.setdefault(lang, _Block()).add(found)
        while sum(b.n for b in held.values()) >= OPEN_WORDS:
            lang = max(held, key=lambda name: held[name].n)
            yield pa.RecordBatch.from_pylist([held.pop(lang).close(next(numbers), lang)], schema=_BLOCKS)
    for lang, block in held.items():
        if block.n:
            yield pa.RecordBatch.from_pylist([block.close(next(numbers), lang)], schema=_BLOCKS)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with a dense ``id`` from 1 on; only one count per partition reaches the driver."""
    rows = stored(df.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    sizes = {r["part"]: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
    starts, total = [], 0
    for p in sorted(sizes):
        starts.append((p, total - (p << 33) + 1))
        total += sizes[p]
    _check_numbers(total)
    shifts = df.sparkSession.createDataFrame(starts, "_part long, _shift long")
    return rows.join(F.broadcast(shifts), part == F.col("_part")).withColumn("id", F.col("_place") + F.col("_shift")).drop("_place", "_part", "_shift")


def _check_numbers(n: int) -> None:
    if n >= 1 << NUMBER_BITS:
        raise ValueError("too many frequent words or pairs for one run: raise the minimum count")


def _frequent_runs(block: pa.Table, given: pa.Table) -> pa.Table:
    """The block's words as numbers; 0 stands between pieces and for rare words."""
    if not block.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "ids": pa.array([], pa.binary()), "n": pa.array([], pa.int64())})
    row = block.to_pylist()[0]
    tokens = unpack(row["tokens"], row["n"]).astype(np.int64)
    ids = np.zeros(int(tokens.max(initial=0)) // 2 + 1, dtype=np.int64)
    ids[given["place"].to_numpy()] = given["id"].to_numpy()
    words = ids[tokens // 2]
    # A zero before every piece; zeros in a row say no more than one.
    out = np.zeros(len(words) + int((tokens & 1).sum()), dtype=np.int64)
    out[np.arange(len(words)) + np.cumsum(tokens & 1)] = words
    out = out[(out > 0) | (np.concatenate(([1], out[:-1])) > 0)]
    return pa.table({"block": pa.array([row["block"]], pa.int64()), "ids": [pack(out)], "n": pa.array([len(out)], pa.int64())})


def _pairs(ids: np.ndarray) -> np.ndarray:
    """Permuted keys of all pairs of neighbouring numbers; 0 where either is 0."""
    left, right = ids[:-1].astype(np.uint64), ids[1:].astype(np.uint64)
    return np.where((left > 0) & (right > 0), permute(left << np.uint64(32) | right), np.uint64(0))


def _longer(pairs: np.ndarray) -> np.ndarray:
    """Permuted keys of phrases of three and four words, from the numbers of the pairs at each word (0: rare)."""
    p = pairs.astype(np.uint64)
    three = (p[:-1] > 0) & (p[1:] > 0)
    four = three[:-1] & (p[2:] > 0)
    keys = [(p[:-1] << np.uint64(32) | p[1:] << np.uint64(1))[three], (p[:-2] << np.uint64(32) | p[2:] << np.uint64(1) | np.uint64(1))[four]]
    return permute(np.concatenate(keys))


def _filters(keys: np.ndarray, block: int, bits: int) -> pa.RecordBatch:
    return corpus_counts.filter_rows(block, 0, *np.unique(keys, return_counts=True), bits)


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """((lang, words, f) of all phrases of one to four words found at least ``min_count`` times, (lang, n) with all words)."""
    spark = docs.sparkSession
    ship_package(spark)
    schema = "block long, lang string, words array<string>, counts array<long>, tokens binary, n long"
    found = stored(docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").mapInArrow(_word_blocks, schema), "word_blocks")
    each = found.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    counts = each.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).where(F.col("f") >= min_count)
    words = numbered(counts, "frequent_words")
    places = each.select("block", "place", "lang", F.col("w.words").alias("word")).join(words.select("lang", "word", "id"), ["lang", "word"])
    runs = stored(found.select("block", "tokens", "n").groupBy("block").cogroup(places.select(F.col("block").alias("within"), "place", "id").groupBy("within"))
                  .applyInArrow(_frequent_runs, "block long, ids binary, n long"), "word_runs")
    bits = corpus_counts.shard_bits(runs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    def send_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _pairs(unpack(row["ids"], row["n"]))
                yield _filters(keys[keys > 0], row["block"], bits)

    def frequent(keys: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kept = totals[0] >= min_count
        return restore(keys[kept]), totals[0][kept]

    def places_of_frequent(_: int, totals: np.ndarray) -> np.ndarray:
        """Numbers from 1 on for the shard's frequent keys, 0 for all others."""
        kept = totals >= min_count
        return np.cumsum(kept, axis=1) * kept

    answers = stored(corpus_counts.corpus_totals(runs.mapInArrow(send_pairs, corpus_counts.FILTER_SCHEMA), bits, 1, frequent,
                                                 places_of_frequent), "pair_totals")
    summary = answers.where(F.col("role") == corpus_counts.SUMMARY)
    sizes = {r["shard"]: r["n"] for r in summary.select("shard", "n").collect()}
    starts, total = {}, 0
    for shard in sorted(sizes):
        starts[shard] = total
        total += sizes[shard]
    _check_numbers(total)

    def send_longer(block: dict, given: pa.Table) -> pa.Table:
        keys = _pairs(unpack(block["ids"], block["n"]))
        rows = sorted(given.to_pylist(), key=lambda r: r["shard"])
        numbers = [np.zeros(0, np.int64)]
        for r in rows:
            place = unpack(r["totals"], r["n"]).astype(np.int64)
            numbers.append(np.where(place > 0, place + starts[r["shard"]], 0))
        known, at = np.unique(keys[keys > 0], return_inverse=True)
        pairs = np.zeros(len(keys), dtype=np.int64)
        pairs[keys > 0] = np.concatenate(numbers)[at]
        return pa.Table.from_batches([_filters(_longer(pairs), block["block"], bits)])

    longer = corpus_counts.with_answers(runs, answers.where(F.col("role") != corpus_counts.SUMMARY), send_longer, corpus_counts.FILTER_SCHEMA)
    long_totals = stored(corpus_counts.corpus_totals(longer, bits, 1, frequent).where(F.col("role") == corpus_counts.SUMMARY), "phrase_totals")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                keys, f = unpack(r["keys"], r["n"]), unpack(r["totals"], r["n"])
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (
                    starts.get(r["shard"], 0) + np.arange(1, r["n"] + 1), keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF), f)],
                    names=["id", "left", "right", "f"])

    table = "id long, left long, right long, f long"
    first, second = (words.select(F.col("id").alias(side), "lang", F.col("word").alias(f"{side}_word")) for side in ("left", "right"))
    pairs = stored(summary.select("shard", "n", "keys", "totals").mapInArrow(rows, table).join(first, "left").join(second.drop("lang"), "right")
                   .select("id", "lang", F.array("left_word", "right_word").alias("words"), "f"), "frequent_pairs")
    begin = pairs.select(F.col("id").alias("left"), "lang", F.col("words").alias("begin"))
    end = pairs.select(F.col("id").alias("end_id"), F.col("words").alias("end"))
    joined = (long_totals.select("shard", "n", "keys", "totals").mapInArrow(rows, table).drop("id").join(begin, "left")
              .join(end, F.shiftright("right", 1) == F.col("end_id")))
    four = F.col("right") % 2 == 1
    phrases = joined.select("lang", F.when(four, F.concat("begin", "end")).otherwise(F.concat("begin", F.slice("end", 2, 1))).alias("words"), "f")
    every = words.select("lang", F.array("word").alias("words"), "f").unionByName(pairs.drop("id")).unionByName(phrases)
    return stored(every, "frequent_phrases"), found.groupBy("lang").agg(F.sum("n").alias("n"))


def _exact(column: str) -> Column:
    """The whole number as a decimal, whose products cannot overflow."""
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    A phrase found ``a`` times is cut into two parts, found ``l`` and ``r``
    times; its score is the share of a in the parts' mean count, in millionths,
    at the worst cut.  Phrases that mostly occur within one longer phrase are
    dropped.  Rows without a language form the language ``und``; null and empty
    texts have no words, repeated rows count each time, and other columns are
    ignored.
    """
    phrases, sizes = frequent_phrases(docs, min_count)
    size, text = F.size("words"), F.array_join("words", " ")
    counts = phrases.select("lang", text.alias("part"), F.col("f").alias("part_f"))
    candidates = phrases.where(size > 1)
    cuts = candidates.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for name, part in (("l", F.slice("words", F.lit(1), F.col("k"))), ("r", F.slice("words", F.col("k") + 1, size - F.col("k")))):
        cuts = cuts.withColumn("part", F.array_join(part, " ")).join(counts, ["lang", "part"]).withColumnRenamed("part_f", name).drop("part")
    cuts = cuts.withColumn("score", F.expr(f"(cast(a as decimal(19,0)) * {SCORE_UNIT}) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))"))
    scored = cuts.groupBy("lang", text.alias("phrase"), "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    within = candidates.where(size > 2).select("lang", "words", "f", F.explode(F.sequence(F.lit(2), size - 1)).alias("k"))
    within = within.select("lang", "words", "f", "k", F.explode(F.sequence(F.lit(1), size - F.col("k") + 1)).alias("start"))
    covers = within.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("k")), " ").alias("phrase")).agg(F.max("f").alias("longer"))
    kept = scored.join(covers, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * COVERED_PERCENT))
    # The best of each of many parts first, so that no task sorts all phrases of a language.
    kept = kept.withColumn("deal", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "deal").orderBy(*order))).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
