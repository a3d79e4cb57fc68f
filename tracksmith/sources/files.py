"""Event file listings: pairing each event's hit file with its particle file, and finding outdated graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# File names of raw event inputs: "event", nine digits, then the kind.
EVENT_FILE_PATTERN = r"^event([0-9]{9})-(truth|particles)\.csv$"
# File names of stored event graphs.
GRAPH_FILE_PATTERN = r"^event([0-9]{9})-(graph)\.pyg$"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, size_bytes, modified_at) of every file under ``root``, without reading contents."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
          .select("path", "length", "modificationTime"))
    return df.select(F.regexp_replace("path", "^file:", "").alias("path"),
                     F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def named_files(listing: DataFrame, pattern: str) -> DataFrame:
    """The non-empty files of a listing whose name matches exactly, with their event_id and kind."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return listing.where((F.col("size_bytes") > 0) & name.rlike(pattern)).select(
        "*", F.regexp_extract(name, pattern, 1).cast("long").alias("event_id"), F.regexp_extract(name, pattern, 2).alias("_kind"))


def pair_event_files(listing: DataFrame) -> DataFrame:
    """(event_id, split, truth_path, particles_path, paired) from a file listing.

    A file counts when it is non-empty and its name matches exactly; the
    directory just above it is the split.  The smallest path wins when one
    kind has several.  A single aggregation per event does the pairing.
    """
    f = named_files(listing, EVENT_FILE_PATTERN)
    g = f.groupBy("event_id").agg(
        F.min(F.when(F.col("_kind") == "truth", F.col("path"))).alias("truth_path"),
        F.min(F.when(F.col("_kind") == "particles", F.col("path"))).alias("particles_path"),
    )
    def split_of(c: str):
        return F.regexp_extract(F.col(c), r"([^/]+)/[^/]*$", 1)

    return g.select(
        "event_id",
        F.when(F.col("truth_path").isNotNull(), split_of("truth_path")).otherwise(split_of("particles_path")).alias("split"),
        "truth_path", "particles_path",
        (F.col("truth_path").isNotNull() & F.col("particles_path").isNotNull()).alias("paired"),
    )


def outdated_graphs(listing: DataFrame) -> DataFrame:
    """(event_id, split, reason) of paired events without a graph file (missing), or with raw files newer than it (stale)."""
    def newest(pattern: str, name: str) -> DataFrame:
        return named_files(listing, pattern).groupBy("event_id").agg(F.max("modified_at").alias(name))

    reason = F.when(F.col("_graph").isNull(), "missing").when(F.col("_graph") < F.col("_raw"), "stale")
    return (pair_event_files(listing).where("paired").join(newest(EVENT_FILE_PATTERN, "_raw"), "event_id")
            .join(newest(GRAPH_FILE_PATTERN, "_graph"), "event_id", "left")
            .select("event_id", "split", reason.alias("reason")).where(F.col("reason").isNotNull()))


def top_n_per_group(df: DataFrame, group: list[str], order: list[str], n: int | dict,
                    rank_col: str = "rank", default_n: int = 1, salt_buckets: int = 64) -> DataFrame:
    """The ``n`` first rows of each group by ``order``, with their 1-based rank.

    ``n`` may be a dict from the (single) group value to its own limit.  The
    ranking runs in two steps: first inside salted sub-groups, keeping at most
    ``n`` rows of each, then over the survivors; a group holding most of the
    rows is thus ranked by many tasks and only the candidates meet in one.
    """
    if isinstance(n, dict):
        limit = F.lit(default_n)
        for k, v in n.items():
            limit = F.when(F.col(group[0]) == F.lit(k), F.lit(v)).otherwise(limit)
    else:
        limit = F.lit(n)
    salted = df.withColumn("_limit", limit).withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= F.col("_limit"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    top = cand.withColumn(rank_col, F.row_number().over(w2).cast("int")).where(F.col(rank_col) <= F.col("_limit"))
    return top.drop("_limit", "_salt", "_r")


def select_split(pairs: DataFrame, n: int | dict = 1) -> DataFrame:
    """(split, event_id, rank): the ``n`` smallest paired event ids of each split."""
    paired = pairs.where("paired").select("split", "event_id")
    return top_n_per_group(paired, ["split"], ["event_id"], n).select("split", "event_id", "rank")
