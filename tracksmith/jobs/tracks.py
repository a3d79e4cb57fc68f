"""Jobs over the track files of earlier reconstruction runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksmith.jobs import common
from tracksmith.operators import tracks as track_ops
from tracksmith.session import cut_lineage, new_output_dir
from tracksmith.sources import tables
from tracksmith.sources import tracks as track_files


def parsed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return track_files.parse_track_lines(tables.read_table(spark, data_dir, "track_lines"))[0]


def run_tracks(spark: SparkSession, data_dir: str, run: str = "candidate") -> DataFrame:
    return parsed_tracks(spark, data_dir).where(F.col("run") == run).drop("run")


def parse_track_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per track of every run; malformed lines are written to a quarantine table."""
    out = new_output_dir(spark, "parse_track_lines")
    tracks, quarantine = track_files.parse_track_lines(tables.read_table(spark, data_dir, "track_lines"))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return tracks


def track_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of hits of every parsed track."""
    return track_ops.track_lengths(parsed_tracks(spark, data_dir))


def count_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks per (run, event), 0 for events of the hit table a run has no tracks for."""
    lines = tables.read_table(spark, data_dir, "track_lines")
    tracks = track_files.parse_track_lines(lines)[0]
    events = common.hit_events(spark, data_dir).unionByName(lines.select("event_id")).distinct()
    # The distinct run names (a handful) come to the driver and fan out as a literal array.
    runs = lines.select(F.collect_set("run")).scalar()
    grid = events.withColumn("run", F.explode(runs))
    n = tracks.groupBy("run", "event_id").agg(F.count(F.lit(1)).alias("n_tracks"))
    return grid.join(n, ["run", "event_id"], "left").select(
        "run", "event_id", F.coalesce("n_tracks", F.lit(0).cast("long")).alias("n_tracks"))


def flatten_tracks(spark: SparkSession, data_dir: str, run: str = "candidate") -> DataFrame:
    """The run's tracks as the service's parallel 32-bit hit and track id vectors."""
    return track_ops.flatten_tracks(run_tracks(spark, data_dir, run))


def nest_response(spark: SparkSession, data_dir: str, run: str = "candidate") -> DataFrame:
    """A flat service response regrouped into one ordered hit list per track."""
    return track_ops.nest_response(flatten_tracks(spark, data_dir, run))


def write_tracks_csv(spark: SparkSession, data_dir: str, run: str = "candidate") -> DataFrame:
    """One CSV per event with each track's id and bracketed hit list; returns the rows written."""
    path = new_output_dir(spark, "write_tracks_csv")
    tracks = run_tracks(spark, data_dir, run)
    track_files.write_tracks_csv(tracks, path)
    schema = track_ops.tracks_csv_rows(tracks).schema
    in_files = T.StructType([f for f in schema if f.name != "event_id"] + [schema["event_id"]])
    return spark.read.schema(in_files).option("header", True).csv(path).select(*schema.fieldNames())


def write_tracks_text(spark: SparkSession, data_dir: str, run: str = "candidate") -> DataFrame:
    """One text file per event, one line per track; returns the lines written."""
    # Text files do not hold line numbers, so the tracks are stored before they are written.
    tracks = cut_lineage(run_tracks(spark, data_dir, run))
    track_files.write_tracks_text(tracks, new_output_dir(spark, "write_tracks_text"))
    return track_ops.tracks_text_lines(tracks)


def diff_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks found by only one of the baseline and candidate runs."""
    return track_ops.diff_tracks(parsed_tracks(spark, data_dir))


def merge_event_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline tracks table with the candidate run upserted event by event."""
    path = new_output_dir(spark, "merge_event_tracks") + "/tracks"
    tracks = parsed_tracks(spark, data_dir)
    track_files.upsert_event_tracks(tracks.where(F.col("run") == "baseline"), path, "baseline")
    track_files.upsert_event_tracks(tracks.where(F.col("run") == "candidate"), path, "candidate")
    return track_files.read_track_table(spark, path)
