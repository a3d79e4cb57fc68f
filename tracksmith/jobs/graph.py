"""Jobs that ingest events and build their node, truth and candidate graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith import schemas
from tracksmith.jobs import common
from tracksmith.operators import edges as edge_ops
from tracksmith.operators import module_map as mm
from tracksmith.operators import nodes as node_ops
from tracksmith.operators import truth
from tracksmith.operators import components
from tracksmith.operators.tracks import count_tracks_per_event
from tracksmith.plans.reconstruct import stand_in_scored_graph, tracks_from_scores
from tracksmith.session import new_output_dir
from tracksmith.sources import files, graphs, storage, tables
from tracksmith.sources.hits import merge_particle_copies, split_valid_hits
from tracksmith.sources.tracks import write_tracks_text


def load_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, validated hit table written partitioned by event; invalid rows go to a quarantine table."""
    out = new_output_dir(spark, "load_hits")
    valid, quarantine = split_valid_hits(tables.read_hits(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return storage.write_and_reload(valid, f"{out}/hits", "hit_id")


def load_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per particle, copies merged; keys with conflicting copies go to a quarantine table."""
    out = new_output_dir(spark, "load_particles")
    merged, quarantine = merge_particle_copies(tables.read_particles(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return storage.write_and_reload(merged, f"{out}/particles", "particle_id")


def clean_noise_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particle attributions of every hit, noise copies of signal hits removed."""
    return common.attributions(spark, data_dir)


def hit_geometry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cylindrical coordinates, pseudorapidity and r2 of every hit."""
    return common.geometry(spark, data_dir)


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of every event, written partitioned by event_id."""
    out = new_output_dir(spark, "enrich_hits")
    return storage.write_and_reload(common.nodes(spark, data_dir), f"{out}/nodes", "hit_id")


def event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-event counts of raw rows, invalid rows, hits, noise, shared hits and unknown particles."""
    return node_ops.event_inventory(tables.read_hits(spark, data_dir), tables.read_particles(spark, data_dir))


def noisy_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupancy and noise share of every sensor module, flagging noisy ones to mask."""
    return node_ops.module_occupancy(common.nodes(spark, data_dir))


def true_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth graph of every particle, module group by module group."""
    return truth.true_edges(common.valid_hits(spark, data_dir), common.particles(spark, data_dir))


def undirected_true_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The truth graph with every edge's reverse added."""
    return truth.undirected_edges(true_edges(spark, data_dir))


def target_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Particles the efficiencies are measured on."""
    return truth.target_particles(common.particles(spark, data_dir), common.attributions(spark, data_dir))


def truth_track_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each particle's hits innermost first: the ideal reconstruction."""
    return truth.truth_track_lists(common.attributions(spark, data_dir), common.geometry(spark, data_dir))


def hard_cut_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth graph of target particles only."""
    return truth.hard_cut_graph(true_edges(spark, data_dir), target_particles(spark, data_dir),
                                common.attributions(spark, data_dir))


def learn_module_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A module triplet map with windows learned from the events' truth."""
    return mm.learn_module_map(common.valid_hits(spark, data_dir), common.particles(spark, data_dir),
                               common.attributions(spark, data_dir))


def load_module_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated module map, written as a shared table; bad triplets go to a quarantine table."""
    out = new_output_dir(spark, "load_module_map")
    good, quarantine = mm.validate_module_map(tables.read_module_map(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    good.write.mode("overwrite").parquet(f"{out}/module_map")
    return spark.read.schema(schemas.MODULE_MAP_SCHEMA).parquet(f"{out}/module_map")


def merge_module_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The given module map extended by one learned from the events, written sorted by its modules."""
    out = new_output_dir(spark, "merge_module_maps")
    good, quarantine = mm.validate_module_map(tables.read_module_map(spark, data_dir))
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    key = ["module1", "module2", "module3"]
    merged = mm.merge_module_maps(good, learn_module_map(spark, data_dir))
    merged.repartitionByRange(*key).sortWithinPartitions(*key).write.mode("overwrite").parquet(f"{out}/module_map")
    return spark.read.schema(schemas.MODULE_MAP_SCHEMA).parquet(f"{out}/module_map")


#: What an event graph can tell about the particle of each true edge.
TRACK_FEATURES = ["pt", "radius", "primary", "nhits", "pdgId", "eta_particle", "redundant_split_edges"]


def chosen(features: list[str] | None, known: list[str], kind: str) -> list[str]:
    """``features``, or all ``known`` ones for None; raises ValueError for others."""
    features = list(known if features is None else features)
    unknown = sorted(set(features) - set(known))
    if unknown:
        raise ValueError(f"unknown {kind} features: {', '.join(unknown)}")
    return features


def build_event_graphs(spark: SparkSession, data_dir: str, hit_features: list[str] | None = None,
                       particle_cut: dict | None = None, track_features: list[str] | None = None) -> DataFrame:
    """Stored event graphs with the chosen hit and track features; returns the stored nodes.

    True edges are stored beside the nodes with the track features of their
    particle.  Unknown features are refused before anything is written.
    ``particle_cut`` is a selection of particles; other particles' hits are
    then dropped before edges are built.
    """
    features = chosen(hit_features, node_ops.GRAPH_FEATURES, "hit")
    about_tracks = chosen(track_features, TRACK_FEATURES, "track")
    hits, particles = common.valid_hits(spark, data_dir), common.particles(spark, data_dir)
    key = ["event_id", "particle_id"]
    if particle_cut is not None:
        hits = hits.join(truth.target_particles(particles, node_ops.clean_noise_duplicates(hits), particle_cut).select(*key), key, "left_semi")
    nodes = node_ops.enrich_hits(hits, particles).join(node_ops.cluster_features(hits), ["event_id", "hit_id"], "left").select("event_id", "hit_id", *features)
    counts = node_ops.particle_hit_counts(node_ops.clean_noise_duplicates(hits))
    about = particles.select(*key, "pt", "radius", (F.col("barcode") < 200000).alias("primary"), "pdgId", "eta_particle")
    edges = truth.true_edges(hits, particles).join(about, key, "left").join(counts, key, "left").select(
        "event_id", "src", "dst", "particle_id", *about_tracks)
    out = new_output_dir(spark, "build_event_graphs")
    storage.write_by_event(edges, f"{out}/edges", "src")
    return storage.write_and_reload(nodes, f"{out}/nodes", "hit_id")


def refresh_event_graphs(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Rebuild the graphs that are missing or older than their raw files, in the store at ``graph_dir``.

    Returns one row per rebuilt event: why it was due, and its numbers of nodes
    and true edges.  All other events keep their stored graphs.
    """
    out = new_output_dir(spark, "refresh_event_graphs")
    files.outdated_graphs(tables.read_table(spark, data_dir, "event_files")).write.parquet(f"{out}/due")
    due = spark.read.parquet(f"{out}/due")
    hits, particles = (df.join(due, "event_id", "left_semi") for df in (common.valid_hits(spark, data_dir), common.particles(spark, data_dir)))
    nodes, edges = graphs.add_version(due, node_ops.enrich_hits(hits, particles), truth.true_edges(hits, particles),
                                      graph_dir or f"{out}/graphs")
    n_nodes = nodes.groupBy("event_id").agg(F.count("*").alias("n_nodes"))
    n_edges = edges.groupBy("event_id").agg(F.count("*").alias("n_true_edges"))
    return due.join(n_nodes, "event_id", "left").join(n_edges, "event_id", "left").fillna(0, ["n_nodes", "n_true_edges"])


def module_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event, the share of target-particle module triplets present in the map."""
    return mm.module_map_coverage(common.valid_hits(spark, data_dir), common.particles(spark, data_dir),
                                  common.attributions(spark, data_dir), common.module_map(spark, data_dir),
                                  common.hit_events(spark, data_dir))


def module_map_doublets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate edges from the module map's widest pair windows."""
    return mm.module_map_doublets(common.nodes(spark, data_dir), common.module_map(spark, data_dir))


def module_map_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate edges belonging to a hit triplet accepted by an exact map row."""
    return mm.module_map_triplets(common.nodes(spark, data_dir), common.module_map(spark, data_dir))


def candidate_edge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric difference features of every candidate edge."""
    nodes = common.nodes(spark, data_dir)
    d = mm.candidate_doublets(nodes, common.module_map(spark, data_dir))
    return d.select("event_id", "src", "dst", "dr", "dz", "deta", "dphi", "phi_slope", "z0")


def label_candidate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate and truth graphs intersected on unordered hit pairs."""
    return edge_ops.label_candidate_edges(module_map_doublets(spark, data_dir), true_edges(spark, data_dir),
                                          target_particles(spark, data_dir))


def edge_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse incoming adjacency of every node of the candidate graph."""
    return edge_ops.edge_adjacency(module_map_doublets(spark, data_dir))


def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-edge weights from ordered rules over truth and target flags of the labelled graph."""
    return edge_ops.weight_edges(label_candidate_edges(spark, data_dir))


def stand_in_edge_scores(spark: SparkSession, data_dir: str, nodes: DataFrame | None = None) -> DataFrame:
    """Candidate edges scored by the fixed geometric logit.

    A caller that has stored the ``nodes`` passes them, so they are not built again.
    """
    if nodes is None:
        return stand_in_scored_graph(common.nodes(spark, data_dir), common.module_map(spark, data_dir), 0.5)
    return stand_in_scored_graph(nodes, common.module_map(spark, data_dir), 0.5, narrow=True)


def connected_component_labels(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """Component label of every hit in the graph of edges scored above ``cut``."""
    nodes = common.nodes(spark, data_dir)
    scored = stand_in_scored_graph(nodes, common.module_map(spark, data_dir), cut)
    kept = scored.where(edge_ops.kept("score", cut)).select("event_id", "src", "dst")
    return components.connected_component_labels(nodes, kept)


def reconstruct_tracks_stand_in(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """Whole reconstruction with the stand-in scorer.

    Writes the node table, the scored edge table, one text file of tracks per
    event and the track count per event (0 included), and returns the tracks
    numbered from 1 per event in order of their smallest hit id.
    """
    out = new_output_dir(spark, "reconstruct_tracks_stand_in")
    nodes = storage.write_and_reload(common.nodes(spark, data_dir), f"{out}/nodes")
    scored = stand_in_scored_graph(nodes, common.module_map(spark, data_dir), cut)
    scored = storage.write_and_reload(scored, f"{out}/edges")
    tracks = storage.write_and_reload(tracks_from_scores(nodes, scored, cut, first=1), f"{out}/tracks")
    write_tracks_text(tracks.withColumn("track_id", F.col("track_id") - 1), f"{out}/track_text")
    count_tracks_per_event(tracks, nodes).write.mode("overwrite").parquet(f"{out}/track_counts")
    return tracks
