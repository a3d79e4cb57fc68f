"""Jobs that measure graph construction, edge classification and tracking quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksmith.jobs import common
from tracksmith.jobs.graph import module_map_doublets, stand_in_edge_scores, target_particles, true_edges
from tracksmith.jobs.tracks import parsed_tracks
from tracksmith.operators import metrics
from tracksmith.operators.module_map import NODE_GEOMETRY
from tracksmith.operators.nodes import particle_hit_counts
from tracksmith.session import cut_lineage


def construction_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of target true edges found by the module-map graph, per particle pt bin and in total."""
    return metrics.construction_efficiency(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                           module_map_doublets(spark, data_dir))


def construction_efficiency_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of target true edges found by the module-map graph, per particle eta bin."""
    return metrics.construction_efficiency_eta(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                               module_map_doublets(spark, data_dir))


def efficiency_rz(spark: SparkSession, data_dir: str, cut: float = 0.01) -> DataFrame:
    """Edge efficiency after the score cut on the r-z grid of the source hit."""
    # The edge search reads the nodes several times, and the grid once more.
    nodes = cut_lineage(common.nodes(spark, data_dir).select("event_id", *NODE_GEOMETRY))
    return metrics.efficiency_rz(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                 stand_in_edge_scores(spark, data_dir, nodes), nodes, cut)


def purity_rz(spark: SparkSession, data_dir: str, cut: float = 0.01) -> DataFrame:
    """Purity of the kept edges on the r-z grid of the source hit."""
    return metrics.purity_rz(true_edges(spark, data_dir), stand_in_edge_scores(spark, data_dir),
                             common.nodes(spark, data_dir), cut)


def edge_purity_by_region(spark: SparkSession, data_dir: str, cut: float = 0.01) -> DataFrame:
    """Purity and efficiency of the kept edges per pair of detector regions."""
    # The edge search reads the nodes several times, and each end of an edge needs its region.
    nodes = cut_lineage(common.nodes(spark, data_dir).select("event_id", *NODE_GEOMETRY, "region"))
    return metrics.edge_purity_by_region(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                         stand_in_edge_scores(spark, data_dir, nodes), nodes, cut)


def multi_cut_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge efficiency per pt bin at the cuts 0.01 to 0.04 in one pass."""
    return metrics.multi_cut_efficiency(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                        stand_in_edge_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve and area of the candidate edge scores."""
    return metrics.roc_curve(true_edges(spark, data_dir), stand_in_edge_scores(spark, data_dir))


def _matching_inputs(spark: SparkSession, data_dir: str):
    att = common.attributions(spark, data_dir)
    return parsed_tracks(spark, data_dir), att, particle_hit_counts(att), target_particles(spark, data_dir)


def match_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking efficiency, fake rate and duplicate rate of each stored run."""
    return metrics.match_tracks(*_matching_inputs(spark, data_dir))


def track_building_cut_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency and fake rate of the tracks built at several edge score cuts, to choose the cut."""
    att = common.attributions(spark, data_dir)
    return metrics.track_building_cut_scan(stand_in_edge_scores(spark, data_dir), att, particle_hit_counts(att),
                                           target_particles(spark, data_dir))


def track_efficiency_by_pt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracking efficiency of each stored run per target pt bin."""
    return metrics.track_efficiency_by_pt(*_matching_inputs(spark, data_dir))


def track_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored track: its best-matching particle, purity and whether the two match."""
    tracks, att, nhits, _ = _matching_inputs(spark, data_dir)
    return metrics.track_purity(tracks, att, nhits)


def track_purity_by_eta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean purity and match rate of every stored run's tracks, per eta bin of their best particle."""
    return metrics.track_purity_by_eta(track_purity(spark, data_dir), common.particles(spark, data_dir))


def track_quality_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fake rate and mean purity of every stored run's tracks per track length."""
    return metrics.track_quality_by_length(track_purity(spark, data_dir))
