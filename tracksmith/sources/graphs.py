"""A store of event graphs that is refreshed event by event.

Each refresh adds a new version of the events it rebuilt and touches nothing
else; readers take every event's newest version.  A refresh that fails half-way
thus leaves all graphs as they were, and none is ever half replaced.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.sources import storage


def add_version(events: DataFrame, nodes: DataFrame, edges: DataFrame, graph_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store new graphs of ``events`` and return the stored nodes and edges.

    An event without nodes or edges gets one row of nulls there, which marks
    that its older graph no longer holds.  Edges are written last and
    complete the version.
    """
    version = f"{graph_dir}/version={time.time_ns()}"
    ids = events.select("event_id")
    stored_nodes = storage.write_and_reload(ids.join(nodes, "event_id", "left"), f"{version}/table=nodes", "hit_id")
    stored_edges = storage.write_and_reload(ids.join(edges, "event_id", "left"), f"{version}/table=edges", "src")
    return stored_nodes.where("hit_id is not null"), stored_edges.where("src is not null")


def read_newest(spark: SparkSession, graph_dir: str) -> tuple[DataFrame, DataFrame]:
    """The newest nodes and edges of every event in the store."""
    def table(name: str) -> DataFrame:
        return spark.read.option("basePath", graph_dir).parquet(f"{graph_dir}/version=*/table={name}").drop("table")

    edges = table("edges")
    newest = edges.groupBy("event_id").agg(F.max("version").alias("version"))
    key = ["event_id", "version"]
    return (table("nodes").join(newest, key, "left_semi").where("hit_id is not null").drop("version"),
            edges.join(newest, key, "left_semi").where("src is not null").drop("version"))
