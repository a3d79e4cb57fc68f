"""Per-hit operators: attributions, geometry and the node table of each event.

A raw hit may appear several times: once per particle that crossed it (a
shared hit), once more as a noise copy, or as a plain repeat.  These operators
reduce those rows to attributions and to one node per (event_id, hit_id) with
aggregations that combine map-side, so a hit with many copies costs one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith import schemas
from tracksmith.functions import geometry as geo
from tracksmith.sources.hits import hit_rejection_reason

NODE_KEYS = ["event_id", "hit_id"]


def clean_noise_duplicates(hits: DataFrame) -> DataFrame:
    """Particle attributions of every hit: (event_id, hit_id, particle_id).

    A hit with any non-zero particle keeps one row per distinct such particle;
    a hit seen only as noise keeps a single row with particle 0.  The distinct
    particle ids of a hit are gathered as a set with partial aggregation, so
    the state per hit is bounded by the particles that share it.
    """
    per_hit = hits.groupBy(*NODE_KEYS).agg(F.collect_set("particle_id").alias("_pids"))
    signal = F.filter("_pids", lambda p: p != 0)
    chosen = F.when(F.size(signal) > 0, signal).otherwise(F.array(F.lit(0).cast("long")))
    return per_hit.select(*NODE_KEYS, F.explode(chosen).alias("particle_id"))


def hit_positions(hits: DataFrame) -> DataFrame:
    """One position per hit: the row with the lowest particle_id, ties by lowest (x, y, z)."""
    best = hits.groupBy(*NODE_KEYS).agg(F.min(F.struct("particle_id", "x", "y", "z")).alias("_b"))
    return best.select(*NODE_KEYS, "_b.x", "_b.y", "_b.z")


def hit_geometry_features(hits: DataFrame) -> DataFrame:
    """(event_id, hit_id, x, y, z, r, phi, eta, r2) for every hit."""
    return hit_positions(hits).withColumns(geo.hit_geometry())


def particle_hit_counts(attributions: DataFrame) -> DataFrame:
    """nhits: the number of distinct hits attributed to each non-zero particle of an event."""
    return (attributions.where(F.col("particle_id") != 0)
            .groupBy("event_id", "particle_id")
            .agg(F.count(F.lit(1)).alias("nhits")))


def region_label(hardware: str = "hardware", barrel_endcap: str = "barrel_endcap"):
    """Region 1..6 from hardware and barrel_endcap; NULL for any other combination."""
    expr = None
    for hw, be, label in schemas.REGION_LABELS:
        cond = (F.col(hardware) == hw) & (F.col(barrel_endcap) == be)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.cast("long")


def choose_node_rows(hits: DataFrame) -> DataFrame:
    """One row per hit: the lowest non-zero particle row, else the noise row, ties by (x, y, z)."""
    key = F.struct(
        (F.col("particle_id") == 0).alias("_noise"), "particle_id", "x", "y", "z",
        "module_id", "hardware", "barrel_endcap",
    )
    best = hits.groupBy(*NODE_KEYS).agg(F.min(key).alias("_b"))
    return best.select(
        *NODE_KEYS, "_b.particle_id", "_b.module_id", "_b.hardware", "_b.barrel_endcap",
        "_b.x", "_b.y", "_b.z",
    )


def enrich_hits(hits: DataFrame, particles: DataFrame, primary_barcode_limit: int = 200000) -> DataFrame:
    """Node table: one row per (event_id, hit_id) with geometry, region and particle truth.

    ``hits`` are valid hit rows and ``particles`` the merged particle table.
    Particle columns are NULL for noise and for particles missing from the
    particle table; ``primary`` means a barcode below ``primary_barcode_limit``.
    """
    nodes = choose_node_rows(hits)
    nhits = particle_hit_counts(clean_noise_duplicates(hits))
    truth = (particles.select("event_id", "particle_id", "pt", "eta_particle", "pdgId", "barcode")
             .join(nhits, ["event_id", "particle_id"], "left")
             .withColumn("primary", F.col("barcode") < primary_barcode_limit)
             .withColumn("nhits", F.coalesce("nhits", F.lit(0).cast("long")))
             .drop("barcode"))
    out = nodes.withColumn("region", region_label()).withColumns(geo.hit_geometry())
    # Noise hits share particle 0, a key far heavier than any particle's: they
    # skip the truth join (their particle columns are NULL) instead of
    # meeting in one task.
    signal = (out.where(F.col("particle_id") != 0)
              .join(truth, ["event_id", "particle_id"], "left"))
    noise = out.where(F.col("particle_id") == 0).withColumns(
        {c: F.lit(None).cast(t) for c, t in truth.dtypes if c not in ("event_id", "particle_id")})
    return signal.select(*schemas.NODE_COLUMNS).unionByName(noise.select(*schemas.NODE_COLUMNS))


def event_inventory(raw_hits: DataFrame, raw_particles: DataFrame) -> DataFrame:
    """Per-event validation counts over all raw hit rows, valid or not."""
    rows = raw_hits.select(
        *NODE_KEYS, "particle_id", hit_rejection_reason().isNotNull().alias("_invalid"),
    )
    per_hit = rows.groupBy(*NODE_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("_invalid").alias("n_invalid"),
        F.count_distinct(F.when(F.col("particle_id") != 0, F.col("particle_id"))).alias("_n_pid"),
    )
    per_event = per_hit.groupBy("event_id").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_invalid").alias("n_invalid"),
        F.count(F.col("hit_id")).alias("n_hits"),
        F.count_if(F.col("_n_pid") == 0).alias("n_noise_hits"),
        F.count_if(F.col("_n_pid") >= 2).alias("n_shared_hits"),
    )
    known = raw_particles.select("event_id", "particle_id").distinct().withColumn("_known", F.lit(True))
    pids = (rows.where(F.col("particle_id") != 0).select("event_id", "particle_id").distinct()
            .join(known, ["event_id", "particle_id"], "left"))
    per_event_p = pids.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_particles"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_particles"),
    )
    zero = F.lit(0).cast("long")
    return (per_event.join(per_event_p, "event_id", "left")
            .select("event_id", "n_rows", "n_invalid", "n_hits", "n_noise_hits", "n_shared_hits",
                    F.coalesce("n_particles", zero).alias("n_particles"),
                    F.coalesce("n_unknown_particles", zero).alias("n_unknown_particles")))


def module_occupancy(nodes: DataFrame, min_noise_fraction: float = 0.5, min_occupancy_ratio: float = 10.0) -> DataFrame:
    """Per sensor module: events, hits, noise hits and how crowded it is against the average module.

    ``nodes`` is the node table (one row per hit, particle 0 for noise).
    ``occupancy_ratio`` compares the module's hits per event with the hits per
    (module, event) over all modules; a module is ``noisy`` when at least
    ``min_noise_fraction`` of its hits are noise and it is at least
    ``min_occupancy_ratio`` times as crowded as the average.  Such modules
    (a hot pixel sensor, say) are candidates for masking before graph
    construction, where they dominate the pair count.
    """
    per_event = nodes.groupBy("module_id", "event_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("particle_id") == 0).alias("_noise"))
    per = per_event.groupBy("module_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("_n").alias("n_hits"), F.sum("_noise").alias("n_noise_hits"))
    mean = per.agg((F.sum("n_hits") / F.sum("n_events")).alias("m")).first()["m"]
    out = per.select(
        "module_id", "n_events", "n_hits", "n_noise_hits",
        (F.col("n_noise_hits") / F.col("n_hits")).alias("noise_fraction"),
        (F.col("n_hits") / F.col("n_events")).alias("hits_per_event"))
    out = out.withColumn("occupancy_ratio", F.col("hits_per_event") / F.lit(float(mean or 1.0)))
    return out.withColumn("noisy", (F.col("noise_fraction") >= min_noise_fraction)
                          & (F.col("occupancy_ratio") >= min_occupancy_ratio))


CLUSTERS = (1, 2)
CLUSTER_POSITIONS = [f"cluster_{c}_{i}" for i in CLUSTERS for c in ("x", "y", "z")]
GRAPH_FEATURES = (["x", "y", "z", "r", "phi", "eta", "region", "module_id"] + CLUSTER_POSITIONS
                  + [f"cluster_{c}_{i}" for i in CLUSTERS for c in ("r", "phi", "eta")])


def cluster_features(hits: DataFrame) -> DataFrame:
    """(event_id, hit_id) with position, r, phi and eta of both readout clusters of every hit.

    They come from the row that gives the hit its position; among rows that
    tie there, from the one lowest in the cluster columns, NaN and then null
    last.  A feature is null when a coordinate it needs is null or NaN.
    """
    columns = [f"cluster_{c}_{i}" for i in CLUSTERS for c in ("index", "x", "y", "z")]
    order = [F.struct(F.col(c).isNull(), F.col(c).alias("value")).alias(c) for c in columns]
    best = hits.groupBy(*NODE_KEYS).agg(F.min(F.struct((F.col("particle_id") == 0).alias("noise"), "particle_id", "x", "y", "z", *order)).alias("_b"))
    out = best.select(*NODE_KEYS, *(F.col(f"_b.{c}.value").alias(c) for c in CLUSTER_POSITIONS))
    for i in CLUSTERS:
        x, y, z = (F.when(~F.isnan(f"cluster_{c}_{i}"), F.col(f"cluster_{c}_{i}")) for c in ("x", "y", "z"))
        r = geo.radius(x, y)
        out = out.withColumns({f"cluster_r_{i}": r, f"cluster_phi_{i}": geo.azimuth(x, y), f"cluster_eta_{i}": geo.pseudorapidity(r, z)})
    return out
