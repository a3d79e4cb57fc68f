"""Benchmark passages in documents, found through templates.

Numbers, names and units are replaced by typed slots, so a question asked with
other figures keeps its template.  Windows of template words are hash-joined
between benchmark items and documents.  Words that the texts often write with a
capital within sentences are names wherever and however they are written.
Windows of the plain words are joined too, so copies are found whatever their
slots.  For every place where an item seems to
stand, the slots are checked: one value of the item must always stand for one
value in the document.  A change of figures passes this check, while texts that
merely share phrases do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.llm.key_filter import key_bits, may_contain
from tracksmith.llm.shingles import blocks, hash_words, window_hashes, word_places
from tracksmith.llm.tables import read_table, stored
from tracksmith.session import ship_package

WINDOW = 8
#: Share of an item's windows that must be found, and of its slot values that must be consistent.
MIN_COVERAGE = 0.5
MIN_CONSISTENCY = 0.8
#: Words that are units after a number.
UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "lb", "lbs", "oz", "ft", "in", "inch", "inches", "feet", "yard", "yards", "mile", "miles",
         "metre", "metres", "meter", "meters", "litre", "litres", "liter", "liters", "ml", "l", "s", "sec", "seconds", "min", "minutes",
         "h", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "percent", "dollars", "euros",
         "pounds", "usd", "eur", "gbp", "kmh", "mph", "kw", "kwh", "c", "f")
#: A capital within a sentence outweighs this many small first letters, as careless texts write names small.
CAPITAL_WEIGHT = 4
LITERAL, NUMBER, NAME, UNIT = range(4)

_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_SEPARATOR = ~(_DIGIT | _UPPER | _LOWER | (_BYTES >= 128))
_SENTENCE_END = np.isin(_BYTES, list(b".!?:;\n"))
_SLOT_HASHES = np.array([0, 11, 22, 33], dtype=np.uint64)


def _unit_hashes() -> np.ndarray:
    data, starts, ends, _ = word_places(list(UNITS), _SEPARATOR)
    return np.sort(hash_words(data, starts, ends))


_UNIT_HASHES = _unit_hashes()


def _lowered(text: str | None) -> str:
    """Lower case, leaving out letters whose lower case has another length in UTF-8."""
    text = text or ""
    lower, size = text.lower(), lambda t: len(t.encode("utf-8", "surrogatepass"))
    if size(lower) == size(text) and len(lower) == len(text):
        return lower
    return "".join(c.lower() if size(c.lower()) == size(c) else c for c in text)


def _read_words(texts: list[str | None]) -> tuple[np.ndarray, ...]:
    """(offsets, hashes, number, follows, capital, small) of the texts' words.

    ``follows`` tells that a word continues a sentence, ``capital`` that it
    does so with a capital first letter only.
    """
    data, starts, ends, offsets = word_places(texts, _SEPARATOR)
    # Same places as in ``data``, which keeps the case that tells names.
    lower = "\n".join(map(_lowered, texts)) + "\n"
    hashes = hash_words(np.frombuffer(lower.encode("utf-8", "surrogatepass"), dtype=np.uint8), starts, ends)
    digits = np.concatenate(([0], np.cumsum(_DIGIT[data])))
    stops = np.concatenate(([0], np.cumsum(_SENTENCE_END[data])))
    number = digits[ends] - digits[starts] == ends - starts
    follows = np.zeros(len(starts), dtype=bool)
    follows[1:] = stops[starts[1:]] == stops[ends[:-1]]
    follows[offsets[:-1][offsets[:-1] < len(starts)]] = False
    capital = follows & _UPPER[data[starts]] & _LOWER[data[np.minimum(starts + 1, len(data) - 1)]]
    return offsets, hashes, number, follows, capital, _LOWER[data[starts]]


def _name_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, votes): above 0 in all for words that often have a capital within sentences, and seldom a small letter."""
    for batch in batches:
        texts = batch.column(0).to_pylist()
        for a, b in blocks(texts):
            _, hashes, _, _, capital, small = _read_words(texts[a:b])
            words, place = np.unique(hashes, return_inverse=True)
            votes = np.bincount(place, CAPITAL_WEIGHT * capital.astype(np.int64) - small, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(votes)], names=["word", "votes"])


def name_bits(texts: DataFrame) -> np.ndarray:
    """Bit table of the words that are names, learnt from the only column of ``texts``."""
    votes = texts.mapInArrow(_name_votes, "word long, votes long").groupBy("word").agg(F.sum("votes").alias("votes"))
    return key_bits(stored(votes.where("votes > 0").select("word"), "name_words"), "word")


def templates(texts: list[str | None], names: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word hashes, template word hashes, slot values) of each text; the value of a literal word is 0.

    Neighbouring numbers (as in 1,500.25) and neighbouring names of a sentence form one slot.
    """
    for a, b in blocks(texts):
        offsets, hashes, number, follows, capital, _ = _read_words(texts[a:b])
        name = capital | may_contain(names, hashes)
        unit = np.zeros(len(hashes), dtype=bool)
        unit[1:] = number[:-1] & follows[1:] & np.isin(hashes[1:], _UNIT_HASHES)
        kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], LITERAL)
        alone = (kind == LITERAL) | (kind == NAME) & ~follows
        for i in range(b - a):
            k, h, single = (x[offsets[i]: offsets[i + 1]] for x in (kind, hashes, alone))
            if not len(k):
                yield h, h, h
                continue
            first = np.flatnonzero(np.concatenate(([True], (k[1:] != k[:-1]) | single[1:])))
            place = np.arange(len(h), dtype=np.uint64) - np.repeat(first, np.diff(np.append(first, len(h)))).astype(np.uint64)
            value = np.add.reduceat(h * (place * np.uint64(2) + np.uint64(1)), first) | np.uint64(1)
            k, start = k[first], h[first]
            yield h, np.where(k == LITERAL, start, _SLOT_HASHES[k]), np.where(k == LITERAL, np.uint64(0), value)


_WINDOW_SCHEMA = "id long, window long, plain boolean, place int, of int, slots array<long>"
#: Keeps windows of plain words apart from those of templates.
_PLAIN = np.uint64(0x5851F42D4C957F2D)


def _windows(names, widths: list[int] | None = None, bits=None):
    """Windows of each text's template and of its plain words.

    Without ``widths`` each text gives its own windows, shorter texts one over
    the whole text; template windows without any literal word say nothing and
    are left out.  With them, windows of all these widths are taken, and only
    those that may be among the keys in ``bits`` are kept.
    """
    columns = ["id", "window", "plain", "place", "of", "slots"]
    types = (pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                out: list[tuple] = []
                for key, (plain, words, values) in zip(batch.column(0).to_pylist(), templates(batch.column(1).to_pylist(), names.value)):
                    if key is None or not len(words):
                        continue
                    for is_plain, hashes, slots in ((False, words, values), (True, plain, np.zeros(len(plain), np.uint64))):
                        for width in widths or [min(WINDOW, len(hashes))]:
                            if width > len(hashes):
                                continue
                            found = (window_hashes(hashes, width) ^ (_PLAIN if is_plain else np.uint64(0))).view(np.int64)
                            if bits:
                                at = np.flatnonzero(may_contain(bits.value, found))
                            else:
                                literal = np.concatenate(([0], np.cumsum(slots == 0)))
                                at = np.flatnonzero(literal[width:] > literal[:-width])
                            out += [(key, found[i], is_plain, i, len(at), slots[i: i + width].view(np.int64)) for i in at]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=columns)

    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``coverage`` is the share of the item's template windows found in the
    document, or of its windows of plain words if that is more, ``consistency`` the share of its slot values that always stand
    for the same value there, and ``verbatim`` tells that no value was changed.
    Documents without a match have no row.  Null texts, and rows with a null
    id, match nothing; repeated rows count once; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = lambda df, key: df.select(F.col(key).cast("long").alias("id"), "text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    names = broadcast(name_bits(docs.select("text").unionByName(benchmark.select("text"))))
    items = stored(text(benchmark, "item_id").distinct().mapInArrow(_windows(names), _WINDOW_SCHEMA), "benchmark_windows")
    widths = sorted(r[0] for r in items.select(F.size("slots")).distinct().collect())
    bits = broadcast(key_bits(items, "window"))
    found = text(docs, "doc_id").mapInArrow(_windows(names, widths or [WINDOW], bits), _WINDOW_SCHEMA)
    both = stored(
        found.select(F.col("id").alias("doc_id"), "window", F.col("place").alias("doc_place"), F.col("slots").alias("doc_slots"))
        .join(items.withColumnRenamed("id", "item_id"), "window")
        .where("size(slots) = size(doc_slots)")
        .selectExpr("doc_id", "item_id", "plain", "doc_place - place as shift", "place", "of", "slots", "doc_slots").distinct(), "window_matches")
    place = ["doc_id", "item_id", "plain", "shift"]
    values = (both.select(*place, F.explode(F.arrays_zip("slots", "doc_slots")).alias("x")).where("x.slots != 0")
              .groupBy(*place, F.col("x.slots").alias("value"))
              .agg((F.min("x.doc_slots") == F.max("x.doc_slots")).cast("int").alias("same"),
                   F.min((F.col("x.doc_slots") == F.col("x.slots")).cast("int")).alias("unchanged"))
              .groupBy(*place).agg(F.avg("same").alias("consistency"), (F.min("unchanged") == 1).alias("verbatim")))
    places = (both.groupBy(*place).agg(F.collect_set("place").alias("found"), F.first("of").alias("of")).join(values, place, "left")
              .fillna({"consistency": 1.0, "verbatim": True}).where(F.col("consistency") >= MIN_CONSISTENCY))
    # Plain words tell nothing about changed values, so the template's answer goes first.
    # A window counts once, wherever and however often the document repeats it.
    return (places.withColumn("found", F.explode("found")).groupBy("doc_id", "item_id", "plain")
            .agg((F.count_distinct("found") / F.first("of")).alias("coverage"), F.min("consistency").alias("consistency"),
                 F.min("verbatim").alias("verbatim"))
            .where(F.col("coverage") >= MIN_COVERAGE)
            .groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"), F.min_by("consistency", "plain").alias("consistency"),
                 F.min_by("verbatim", "plain").alias("verbatim")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
