"""Track files: parsing earlier runs' text output and writing tracks as text, CSV or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksmith.operators.tracks import tracks_csv_rows, tracks_text_lines

RUN_KEYS = ["run", "event_id"]
BLANKS = r"[ \t]+"
TOKEN = r"^[+-]?[0-9]+$"


def parse_track_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (tracks, quarantine) from track-file lines (run, event_id, line_no, line).

    Lines are trimmed and split on runs of blanks; empty lines are dropped and
    lines with a token that is not a decimal integer are quarantined.  A line
    repeating an earlier line's id list in the same (run, event_id) is dropped;
    the rest are numbered track_id 0, 1, ... in line order.  The numbering
    window holds one row per track.
    """
    rows = lines.dropDuplicates(["run", "event_id", "line_no"])
    stripped = F.regexp_replace(F.col("line"), r"^[ \t]+|[ \t]+$", "")
    rows = rows.withColumn("_s", stripped).where(F.length("_s") > 0)
    rows = rows.withColumn("_tok", F.split("_s", BLANKS))
    ids = F.transform("_tok", lambda t: F.when(t.rlike(TOKEN), t.try_cast("long")))
    rows = rows.withColumn("_ids", ids).withColumn(
        "_bad", F.exists("_ids", lambda v: v.isNull()))
    quarantine = rows.where("_bad").select(
        "run", "event_id", "line_no", "line", F.lit("not_an_integer").alias("reason"))
    good = rows.where(~F.col("_bad")).select(*RUN_KEYS, "line_no", F.col("_ids").alias("hit_ids"))
    first = good.groupBy(*RUN_KEYS, "hit_ids").agg(F.min("line_no").alias("line_no"))
    w = Window.partitionBy(*RUN_KEYS).orderBy("line_no")
    tracks = first.select(*RUN_KEYS, (F.row_number().over(w) - 1).cast("long").alias("track_id"), "hit_ids")
    return tracks, quarantine


def read_track_text(spark: SparkSession, path: str, run: str) -> DataFrame:
    """Read per-event track text files written by :func:`write_tracks_text` as track lines."""
    df = spark.read.text(path).withColumn("_file", F.col("_metadata.file_path"))
    event = F.regexp_extract("_file", r"event_id=(-?\d+)", 1).cast("long")
    w = Window.partitionBy("_file").orderBy(F.monotonically_increasing_id())
    return df.select(F.lit(run).alias("run"), event.alias("event_id"),
                     F.row_number().over(w).cast("long").alias("line_no"), F.col("value").alias("line"))


def write_tracks_text(tracks: DataFrame, path: str) -> None:
    """One text file per event, one line of blank-separated hit ids per track, in track order."""
    lines = tracks_text_lines(tracks)
    (lines.repartition("event_id").sortWithinPartitions("event_id", "line_no")
     .select("event_id", "line").write.mode("overwrite").partitionBy("event_id").text(path))


def write_tracks_csv(tracks: DataFrame, path: str) -> None:
    """One CSV with header per event: track_id and the bracketed hit list."""
    rows = tracks_csv_rows(tracks)
    (rows.repartition("event_id").sortWithinPartitions("event_id", "track_id")
     .write.mode("overwrite").option("header", True).partitionBy("event_id").csv(path))


TRACK_TABLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("track_id", T.LongType()),
    T.StructField("hit_ids", T.ArrayType(T.LongType())), T.StructField("source", T.StringType()),
])


def upsert_event_tracks(tracks: DataFrame, path: str, source: str) -> None:
    """Replace, whole, every event of ``tracks`` in the table at ``path``; keep other events.

    The table is partitioned by event_id and written with dynamic partition
    overwrite, so only the partitions of the incoming events are replaced and
    re-running the same upsert leaves the table unchanged.
    """
    rows = tracks.select("event_id", "track_id", "hit_ids", F.lit(source).alias("source"))
    (rows.repartitionByRange("event_id", "track_id").sortWithinPartitions("event_id", "track_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_id").parquet(path))


def read_track_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TRACK_TABLE_SCHEMA).parquet(path).select(*TRACK_TABLE_SCHEMA.fieldNames())
