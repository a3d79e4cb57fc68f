"""Simulation-truth operators: the truth graph and the particles it is measured on.

The truth graph links the hits of each particle module by module: a
particle's hits are grouped by sensor module, the groups are ordered by their
distance from the particle's production vertex, and every hit of one group is
linked to every hit of the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.functions.selection import MAP_LEARNING_SELECTION, TARGET_SELECTION, selection_mask
from tracksmith.operators.nodes import clean_noise_duplicates, hit_positions, particle_hit_counts

PK = ["event_id", "particle_id"]


def particle_module_groups(hits: DataFrame, particles: DataFrame) -> DataFrame:
    """Members of each particle's module groups, with the group's order index.

    Returns (event_id, particle_id, module_id, group_idx, hit_id, x, y, z).  A
    hit's module is taken from its row for that particle (the lowest if
    several).  Groups are ordered by the smallest squared distance of a member
    from the particle's vertex (the origin for unknown particles), then by
    module_id; the window runs over one particle's groups only.
    """
    members = (hits.where(F.col("particle_id") != 0)
               .groupBy("event_id", "hit_id", "particle_id")
               .agg(F.min("module_id").alias("module_id"))
               .join(hit_positions(hits), ["event_id", "hit_id"]))
    vertex = particles.select(*PK, "vx", "vy", "vz")
    d2 = sum((F.col(c) - F.coalesce(F.col(f"v{c}"), F.lit(0.0))) ** 2 for c in ("x", "y", "z"))
    members = members.join(vertex, PK, "left").withColumn("_d2", d2).drop("vx", "vy", "vz")
    groups = members.groupBy(*PK, "module_id").agg(F.min("_d2").alias("_gd"))
    order = Window.partitionBy(*PK).orderBy("_gd", "module_id")
    groups = groups.withColumn("group_idx", F.row_number().over(order)).drop("_gd")
    return members.drop("_d2").join(groups, PK + ["module_id"])


def true_edges(hits: DataFrame, particles: DataFrame) -> DataFrame:
    """Truth graph: (event_id, particle_id, src, dst, redundant_split_edges).

    Between two consecutive groups only the lowest (src, dst) is not redundant.
    """
    g = particle_module_groups(hits, particles).select(*PK, "group_idx", "hit_id")
    src = g.withColumnRenamed("hit_id", "src")
    dst = g.select(*PK, (F.col("group_idx") - 1).alias("group_idx"), F.col("hit_id").alias("dst"))
    edges = src.join(dst, PK + ["group_idx"])
    first = Window.partitionBy(*PK, "group_idx").orderBy("src", "dst")
    return edges.select(
        *PK, "src", "dst", (F.row_number().over(first) > 1).alias("redundant_split_edges"),
    )


def target_particles(particles: DataFrame, attributions: DataFrame,
                     spec: dict | None = None) -> DataFrame:
    """Particles every efficiency is measured on: (event_id, particle_id, pt, eta_particle, nhits)."""
    counts = particle_hit_counts(attributions)
    p = (particles.join(counts, PK, "left")
         .withColumn("nhits", F.coalesce("nhits", F.lit(0).cast("long")))
         .withColumn("primary", F.col("barcode") < 200000))
    return (p.where(selection_mask(spec or TARGET_SELECTION))
            .select(*PK, "pt", "eta_particle", "nhits"))


def map_learning_particles(particles: DataFrame, attributions: DataFrame) -> DataFrame:
    return target_particles(particles, attributions, MAP_LEARNING_SELECTION)


def truth_track_lists(attributions: DataFrame, geometry: DataFrame) -> DataFrame:
    """Each particle's hits, innermost first: (event_id, particle_id, hit_ids) by (r2, hit_id)."""
    a = attributions.where(F.col("particle_id") != 0).join(
        geometry.select("event_id", "hit_id", "r2"), ["event_id", "hit_id"])
    ordered = F.sort_array(F.collect_list(F.struct("r2", "hit_id")))
    return a.groupBy(*PK).agg(F.transform(ordered, lambda s: s["hit_id"]).alias("hit_ids"))


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Distinct (event_id, src, dst) closed under swapping the two ends."""
    e = edges.select("event_id", "src", "dst")
    rev = e.select("event_id", F.col("dst").alias("src"), F.col("src").alias("dst"))
    return e.unionByName(rev).distinct()


def hard_cut_graph(edges: DataFrame, targets: DataFrame, attributions: DataFrame) -> DataFrame:
    """Truth graph restricted to target particles whose both ends are target hits.

    ``redundant`` is true only when every edge row of the pair is redundant.
    """
    t = targets.select(*PK)
    target_hits = attributions.join(t, PK, "left_semi").select("event_id", "hit_id").distinct()
    e = edges.join(t, PK, "left_semi")
    e = (e.join(target_hits.withColumnRenamed("hit_id", "src"), ["event_id", "src"], "left_semi")
          .join(target_hits.withColumnRenamed("hit_id", "dst"), ["event_id", "dst"], "left_semi"))
    return e.groupBy("event_id", "src", "dst").agg(F.bool_and("redundant_split_edges").alias("redundant"))
