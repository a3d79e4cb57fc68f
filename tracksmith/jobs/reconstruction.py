"""Whole-reconstruction jobs with the trained networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.jobs import common
from tracksmith.jobs.networks import weights
from tracksmith.jobs.service import pair_event_files
from tracksmith.operators.module_map import module_map_triplets
from tracksmith.operators.networks import interaction_gnn_scores
from tracksmith.operators.nodes import enrich_hits
from tracksmith.operators.walkthrough import walkthrough_tracks as walk
from tracksmith.plans import staged
from tracksmith.plans.reconstruct import tracks_from_scores
from tracksmith.session import new_output_dir
from tracksmith.sources import storage, tables
from tracksmith.sources.hits import merge_particle_copies, split_valid_hits

# Edge score cut for the shipped interaction-network weights: their true
# edges score around a median of 0.36, false ones lower.
NETWORK_CUT = 0.3


def reconstruct_tracks(spark: SparkSession, data_dir: str, cut: float = NETWORK_CUT) -> DataFrame:
    """Raw hits and particles to ordered tracks: nodes, module-map triplet graph,
    interaction-network scores, components above ``cut``; tracks numbered from 1."""
    out = new_output_dir(spark, "reconstruct_tracks")
    nodes = storage.write_and_reload(common.nodes(spark, data_dir), f"{out}/nodes")
    cand = module_map_triplets(nodes, common.module_map(spark, data_dir))
    scored = interaction_gnn_scores(nodes, cand, weights(spark, data_dir, "interaction_gnn"))
    scored = storage.write_and_reload(scored, f"{out}/edges")
    return tracks_from_scores(nodes, scored, cut, first=1)


def reconstruct_from_graph(spark: SparkSession, data_dir: str, cut: float = NETWORK_CUT) -> DataFrame:
    """Score stored event graphs with the network and build tracks, without rebuilding the graphs.

    The graphs are stored first (as graph construction does), then read back.
    """
    out = new_output_dir(spark, "reconstruct_from_graph")
    staged.construct_graphs(common.nodes(spark, data_dir), common.module_map(spark, data_dir), f"{out}/graphs")
    nodes, edges = staged.read_graphs(spark, f"{out}/graphs")
    scored = interaction_gnn_scores(nodes, edges, weights(spark, data_dir, "interaction_gnn"))
    return tracks_from_scores(nodes, scored, cut, first=1)


def staged_reconstruction(spark: SparkSession, data_dir: str, split: str = "testset",
                          cut: float = NETWORK_CUT) -> DataFrame:
    """Graph construction, edge classification and track building as three stored stages for one split."""
    out = new_output_dir(spark, "staged_reconstruction")
    events = pair_event_files(spark, data_dir).where(F.col("paired") & (F.col("split") == split)).select("event_id")
    hits = split_valid_hits(tables.read_hits(spark, data_dir).join(events, "event_id", "left_semi"))[0]
    parts = merge_particle_copies(tables.read_particles(spark, data_dir).join(events, "event_id", "left_semi"))[0]
    graph_dir, scored_dir, track_dir = (f"{out}/{s}/{split}" for s in ("graph_construction", "edge_classifier",
                                                                       "track_building"))
    staged.construct_graphs(enrich_hits(hits, parts), common.module_map(spark, data_dir), graph_dir)
    staged.classify_edges(spark, graph_dir, weights(spark, data_dir, "interaction_gnn"), scored_dir)
    return staged.build_tracks(spark, graph_dir, scored_dir, cut, track_dir)


def walkthrough_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks from walking interaction-network scores outward through branching components."""
    out = new_output_dir(spark, "walkthrough_tracks")
    nodes = storage.write_and_reload(common.nodes(spark, data_dir), f"{out}/nodes")
    cand = module_map_triplets(nodes, common.module_map(spark, data_dir))
    scored = storage.write_and_reload(
        interaction_gnn_scores(nodes, cand, weights(spark, data_dir, "interaction_gnn")), f"{out}/edges")
    return walk(scored, nodes)
