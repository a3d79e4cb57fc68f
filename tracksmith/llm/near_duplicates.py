"""Near-duplicate documents by an LSH forest of MinHash signatures.

Texts are compared as sets of word shingles; two texts are linked when their
sets' Jaccard similarity reaches a threshold.  The work runs in steps:

1. Each text becomes a MinHash signature.  Texts with equal sets form one
   class, so groups of exact copies cost one entry each from here on.
2. The signature is read in many rotated column orders, the trees of the
   forest.  All entries are sorted by range over the cluster, order by order.
   Classes that agree on an order's first ``DEPTH`` columns form a region, and
   within it each class is compared with its neighbour in the sort, the class
   with which it shares the longest prefix.  Crowded regions are thus compared
   as deep as their signatures go, at one comparison per class.
3. Candidates are confirmed on their full shingle sets.
4. Regions whose members still fall into several components are settled
   exactly: every member outside the region's largest component is compared
   with the members of other components.  Nothing is capped.

A pair at similarity 0.8 agrees on at least one region of the forest with
probability 1 - (1 - 0.8 ** 5) ** 36, about 1 - 6e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracksmith.llm.key_filter import key_bits, may_contain
from tracksmith.llm.shingles import mix, shingle_set, text_words
from tracksmith.llm.tables import read_table, stored
from tracksmith.operators.components import component_roots
from tracksmith.session import ship_package

TREES = 36
DEPTH = 5
COLUMNS = TREES * DEPTH
DEEPER = 8
PARITY_WORDS = 16
SHINGLES_AT_ONCE = 1 << 16

_MASKS = mix(np.arange(1000, 1000 + COLUMNS, dtype=np.uint64))
_FACTORS = mix(np.arange(5000, 5000 + COLUMNS, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signature of every non-empty set: one row of COLUMNS 32-bit values each."""
    out = np.empty((len(sets), COLUMNS), dtype=np.uint64)
    i = 0
    while i < len(sets):
        j, size = i, 0
        while j < len(sets) and (j == i or size + len(sets[j]) <= SHINGLES_AT_ONCE):
            size += len(sets[j])
            j += 1
        flat = np.concatenate(sets[i:j])
        starts = np.concatenate(([0], np.cumsum([len(s) for s in sets[i: j - 1]], dtype=np.int64))).astype(np.int64)
        for c in range(COLUMNS):
            out[i:j, c] = np.minimum.reduceat(((flat ^ _MASKS[c]) * _FACTORS[c]) >> np.uint64(32), starts)
        i = j
    return out


def forest_entries(signature: np.ndarray) -> np.ndarray:
    """(texts, trees, 2): the region of each text in each order, and its deeper columns packed for sorting."""
    n = len(signature)
    out = np.empty((n, TREES, 2), dtype=np.uint64)
    for t in range(TREES):
        region = np.full(n, t + 1, dtype=np.uint64)
        for c in range(DEPTH):
            region = mix(region ^ signature[:, t * DEPTH + c])
        deeper = np.zeros(n, dtype=np.uint64)
        for c in range(DEEPER):
            deeper = (deeper << np.uint64(8)) | (signature[:, (t * DEPTH + DEPTH + c) % COLUMNS] & np.uint64(255))
        out[:, t, 0], out[:, t, 1] = region, deeper
    return out


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bit k tells whether an odd number of shingles hash to k; packed in PARITY_WORDS longs.

    Shingles that two sets share cancel out, so two sets have at least as many
    different shingles as they have different bits.
    """
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (64 * PARITY_WORDS - 1), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _describe(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("forest", pa.binary()), ("parity", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                sets = [shingle_set(w, width) for w in text_words(batch.column(1).to_pylist())]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                full = np.flatnonzero(sizes)
                n = len(sets)
                a, b = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                forest: list[bytes | None] = [None] * n
                parity: list[np.ndarray | None] = [None] * n
                if len(full):
                    some = [sets[i] for i in full]
                    for i, s in zip(full, some):
                        parity[i] = parities(s)
                        a[i], b[i] = np.sum(mix(s), dtype=np.uint64), np.sum(mix(s ^ _MASKS[0]), dtype=np.uint64)
                    for i, entry in zip(full, forest_entries(signatures(some))):
                        forest[i] = entry.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).cast(pa.int64()), pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.array(forest, pa.binary()), pa.array(parity, pa.list_(pa.int64()))], schema=schema)

    return run


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and tree: its region and deeper columns."""
    for whole in batches:
        for start in range(0, whole.num_rows, 2048):
            batch = whole.slice(start, 2048)
            entries = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.int64).reshape(-1, 2)
            ids = np.repeat(batch.column(0).to_numpy(), TREES)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(entries[:, 0]), pa.array(entries[:, 1])],
                                             names=["id", "region", "deeper"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of regions with company, each with the class sorted before it.

    The first and last entries of a partition are always kept, marked with
    their place, because their region may go on in the next partition.
    """
    part = TaskContext.get().partitionId()
    names = ["region", "id", "previous", "place"]
    last: tuple[int, int] | None = None
    last_sent = True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(0).to_numpy()
        region = batch.column(1).to_numpy()
        if last is not None:
            ids, region = np.concatenate(([last[1]], ids)), np.concatenate(([last[0]], region))
        joined = np.concatenate(([False], region[1:] == region[:-1]))
        followed = np.concatenate((joined[1:], [False]))
        keep = joined | followed
        place = np.full(len(ids), -1, dtype=np.int64)
        if last is None:
            keep[0], place[0] = True, 2 * part
        else:
            keep[0] = keep[0] and not last_sent
        before = np.where(joined, np.concatenate(([0], ids[:-1])), 0)
        # The block's last entry is sent with the next block unless it is known to have company already.
        at = np.flatnonzero(keep)
        yield pa.RecordBatch.from_arrays(
            [pa.array(region[at]), pa.array(ids[at]), pa.array(before[at], mask=~joined[at]), pa.array(place[at])], names=names)
        last_sent = bool(keep[-1])
        last = (int(region[-1]), int(ids[-1]))
    if last is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([last[0]]), pa.array([last[1]]), pa.array([None], pa.int64()), pa.array([2 * part + 1])], names=names)


def _region_members(classes: DataFrame) -> DataFrame:
    """(region, id, previous): entries that share a region, linked along the sorted order."""
    entries = classes.select("id", "forest").mapInArrow(_entries, "id long, region long, deeper long")
    ordered = entries.repartitionByRange("region", "deeper", "id").sortWithinPartitions("region", "deeper", "id")
    found = stored(ordered.select("id", "region").mapInArrow(_neighbours, "region long, id long, previous long, place long"),
                   "forest_regions")
    # Two rows per partition at most: links across the borders of the sorted partitions.
    border = found.where("place >= 0").withColumn("before", F.lag("id").over(Window.partitionBy("region").orderBy("place")))
    border = border.where(F.col("before").isNotNull() & (F.col("before") != F.col("id")))
    return found.where("place < 0 or previous is null").select("region", "id", "previous").unionByName(
        border.select("region", "id", F.col("before").alias("previous")))


def _matching(width: int, percent: int):
    """Keep the pairs whose full shingle sets overlap by ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                pairs = zip(text_words(batch.column(2).to_pylist()), text_words(batch.column(3).to_pylist()))
                keep = np.zeros(batch.num_rows, dtype=bool)
                for i, (x, y) in enumerate(pairs):
                    x, y = shingle_set(x, width), shingle_set(y, width)
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    keep[i] = shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(keep))

    return run


def _only(bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            known = may_contain(bits.value, keys.fill_null(0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(known & keys.is_valid().to_numpy(zero_copy_only=False)))

    return run


def confirmed_links(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (src, dst) whose texts are similar enough, stored."""
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    bits = pairs.sparkSession.sparkContext.broadcast(key_bits(ids, "id"))
    some = stored(texts.mapInArrow(_only(bits), "id long, text string"), "candidate_texts")
    both = (pairs.join(some.select(F.col("id").alias("src"), F.col("text").alias("left_text")), "src")
            .join(some.select(F.col("id").alias("dst"), F.col("text").alias("right_text")), "dst"))
    return stored(both.select("src", "dst", "left_text", "right_text").mapInArrow(_matching(width, percent), "src long, dst long"),
                  "confirmed_links")


def _pairs(a: str, b: str) -> list:
    return [F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")]


def _unsettled_pairs(members: DataFrame, roots: DataFrame, classes: DataFrame, tested: DataFrame,
                     percent: int) -> DataFrame:
    """Untested pairs of different components within a region.

    Each pair has a member outside the region's largest component, so regions
    that are one component, however large, cost nothing.
    """
    placed = (members.select("region", "id").distinct().join(roots, "id", "left")
              .withColumn("root", F.coalesce("root", "id")))
    sizes = placed.groupBy("region", "root").agg(F.count(F.lit(1)).alias("n"))
    split = (sizes.groupBy("region").agg(F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("top"), F.count(F.lit(1)).alias("parts"))
             .where("parts > 1 and n > 2").select("region", F.col("top.root").alias("top")))
    inside = stored(placed.join(split, "region").join(classes.select("id", "n_shingles", *(F.col("parity")[k].alias(f"p{k}") for k in range(PARITY_WORDS))), "id"), "split_regions")
    x, y = inside.where("root != top").alias("x"), inside.alias("y")
    different = sum((F.bit_count(F.col(f"x.p{k}").bitwiseXOR(F.col(f"y.p{k}"))) for k in range(PARITY_WORDS)), F.lit(0))
    # With a share of at least s of the union in common, at most (1 - s) / (1 + s) of both sizes together differ.
    possible = (100 + percent) * different <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))
    near = (x.join(y, (F.col("x.region") == F.col("y.region")) & (F.col("x.root") != F.col("y.root"))
                   & ((F.col("y.root") == F.col("y.top")) | (F.col("x.id") < F.col("y.id")))
                   & possible)
            .select(*_pairs("x.id", "y.id")).distinct())
    return near.join(tested, ["src", "dst"], "left_anti")


def _roots(links: DataFrame) -> DataFrame:
    found = component_roots(links.select(F.lit(0).cast("long").alias("event_id"), "src", "dst"))
    return found.select(F.col("hit_id").alias("id"), "root")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when ``percent`` of the union of their distinct
    ``words``-word shingles is shared; a text with fewer words is one shingle.
    ``component_id`` is the smallest id reachable over links, the document
    itself included, and ``kept`` marks that document.  Texts without words
    (null ones too) have no shingles and are linked with nothing.  Rows that
    share an id count as one document.  A row without an id takes its
    component from the texts equal to its own, and is never kept itself when
    such a text has an id; without one its ``component_id`` is null and it is
    kept.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(texts.mapInArrow(
        _describe(words), "doc_id long, n_shingles long, set_a long, set_b long, forest binary, parity array<long>"),
        "text_signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(described.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                     .agg(F.min("doc_id").alias("id"), F.first("forest").alias("forest"), F.first("parity").alias("parity")),
                     "text_classes")
    members = _region_members(classes)
    pairs = stored(members.where("previous is not null and previous != id").select(*_pairs("id", "previous")).distinct(), "candidate_pairs")
    links = confirmed_links(pairs, texts, words, percent)
    # One id may stand for several texts; they belong together.
    shared_ids = (described.where("n_shingles > 0").join(classes.select(*same_set, "id"), same_set)
                  .where("doc_id != id").groupBy("doc_id").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                  .where("low != high").select(F.col("low").alias("src"), F.col("high").alias("dst")))
    links = links.unionByName(shared_ids)
    roots = _roots(links)
    rest = stored(_unsettled_pairs(members, roots, classes, pairs, percent), "unsettled_pairs")
    if not rest.isEmpty():
        more = confirmed_links(rest, texts, words, percent)
        roots = _roots(more.unionByName(roots.where("id != root").select(F.col("id").alias("src"), F.col("root").alias("dst"))))
    settled = classes.select(*same_set, "id").join(roots, "id", "left").select(*same_set, F.coalesce("root", "id").alias("root"))
    out = described.select("doc_id", *same_set).join(settled, same_set, "left")
    component = F.coalesce("root", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=2)
