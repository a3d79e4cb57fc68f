"""Reconstruction as separately stored stages.

Graph construction, edge classification and track building each read the
previous stage's stored tables, so a stage can be re-run, inspected or
resumed on its own; tables hold all events.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracksmith import schemas
from tracksmith.operators.module_map import module_map_triplets
from tracksmith.operators.networks import interaction_gnn_scores
from tracksmith.plans.reconstruct import tracks_from_scores
from tracksmith.sources import storage
from tracksmith.sources.tracks import write_tracks_text

L, D = T.LongType(), T.DoubleType()
NODE_SCHEMA = T.StructType([
    T.StructField(c, {"hardware": T.StringType(), "primary": T.BooleanType()}.get(
        c, L if c in ("event_id", "hit_id", "particle_id", "module_id", "region", "pdgId", "nhits") else D))
    for c in schemas.NODE_COLUMNS])
EDGE_SCHEMA = T.StructType([T.StructField("event_id", L), T.StructField("src", L), T.StructField("dst", L)])
SCORED_SCHEMA = T.StructType(EDGE_SCHEMA.fields + [T.StructField("score", D)])


def construct_graphs(nodes: DataFrame, module_map: DataFrame, stage_dir: str) -> None:
    """Stage 1: store the node table and the module-map candidate edges of every event."""
    storage.write_by_event(nodes.select(*schemas.NODE_COLUMNS), f"{stage_dir}/nodes")
    storage.write_by_event(module_map_triplets(nodes, module_map), f"{stage_dir}/edges")


def read_graphs(spark: SparkSession, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    return (storage.read_by_event(spark, f"{stage_dir}/nodes", NODE_SCHEMA),
            storage.read_by_event(spark, f"{stage_dir}/edges", EDGE_SCHEMA))


def classify_edges(spark: SparkSession, graph_dir: str, weights: dict[str, np.ndarray], stage_dir: str) -> None:
    """Stage 2: score the stored candidate edges with the interaction network and store the scores."""
    nodes, edges = read_graphs(spark, graph_dir)
    storage.write_by_event(interaction_gnn_scores(nodes, edges, weights), f"{stage_dir}/edges")


def build_tracks(spark: SparkSession, graph_dir: str, scored_dir: str, cut: float, stage_dir: str) -> DataFrame:
    """Stage 3: components of the stored scored edges; stores tracks and per-event text files."""
    nodes, _ = read_graphs(spark, graph_dir)
    scored = storage.read_by_event(spark, f"{scored_dir}/edges", SCORED_SCHEMA)
    tracks = storage.write_and_reload(tracks_from_scores(nodes, scored, cut, first=0), f"{stage_dir}/tracks", "track_id")
    write_tracks_text(tracks, f"{stage_dir}/text")
    return tracks
