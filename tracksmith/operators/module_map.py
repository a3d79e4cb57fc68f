"""Module-map graph construction.

A module map lists the sensor-module triplets a particle can cross, with
windows on the geometry of each hit pair.  Candidate edges are found with
equi-joins on (event_id, module_id) — hits on a module meet only the hits on
the modules the map links to it — followed by the window predicates, so the
search never pairs all hits of an event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith import schemas
from tracksmith.functions import geometry as geo
from tracksmith.operators.broadcast import broadcast_if, broadcast_if_bounded, fits_broadcast
from tracksmith.operators.skew import DEFAULT_HOT_ROWS, crowded_keys, hot_keys, salt_side
from tracksmith.operators.truth import map_learning_particles, particle_module_groups, target_particles
from tracksmith.session import cut_lineage

WINDOW_PAIRS = (
    [f"{f}_{d}" for d in schemas.DOUBLETS for f in schemas.DOUBLET_FEATURES]
    + schemas.TRIPLET_FEATURES
)
NODE_GEOMETRY = ["hit_id", "module_id", "x", "y", "z", "r", "phi", "eta"]


def validate_module_map(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (map, quarantine) for a raw module map.

    A row is invalid when a window minimum exceeds its maximum or a window
    value is NaN.  Identical rows count once; a triplet is quarantined when
    any of its rows is invalid or when it has two different rows.
    """
    bad = F.lit(False)
    for w in WINDOW_PAIRS:
        lo, hi = F.col(f"{w}_min"), F.col(f"{w}_max")
        bad = bad | F.coalesce((lo > hi) | F.isnan(lo) | F.isnan(hi), F.lit(False))
    keys = ["module1", "module2", "module3"]
    rows = raw.select(*schemas.MODULE_MAP_COLUMNS).distinct().withColumn("_bad", bad)
    per = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.bool_or("_bad").alias("_bad"),
        F.any_value(F.struct(*schemas.MODULE_MAP_COLUMNS)).alias("_row"),
    )
    good = per.where((F.col("_n") == 1) & ~F.col("_bad")).select("_row.*")
    quarantine = per.where((F.col("_n") > 1) | F.col("_bad")).select(
        *keys, F.when(F.col("_bad"), F.lit("invalid_window")).otherwise(F.lit("conflicting_rows")).alias("reason"),
    )
    return good, quarantine


def pair_windows(module_map: DataFrame) -> DataFrame:
    """Widest window of every linked module pair (p, q) over its doublet-12 and -23 uses."""
    parts = []
    for d, (a, b) in (("12", ("module1", "module2")), ("23", ("module2", "module3"))):
        parts.append(module_map.select(
            F.col(a).alias("p"), F.col(b).alias("q"),
            *[F.col(f"{f}_{d}_{m}").alias(f"{f}_{m}") for f in schemas.DOUBLET_FEATURES for m in ("min", "max")],
        ))
    pairs = parts[0].unionByName(parts[1])
    return pairs.groupBy("p", "q").agg(
        *[F.min(f"{f}_min").alias(f"{f}_min") for f in schemas.DOUBLET_FEATURES],
        *[F.max(f"{f}_max").alias(f"{f}_max") for f in schemas.DOUBLET_FEATURES],
    )


def _prefixed(nodes: DataFrame, prefix: str) -> DataFrame:
    return nodes.select("event_id", *[F.col(c).alias(prefix + c) for c in NODE_GEOMETRY])


def _within(value: Column, lo: Column, hi: Column) -> Column:
    """Inclusive window test; an undefined (NULL) value fails."""
    return F.coalesce((value >= lo) & (value <= hi), F.lit(False))


def candidate_doublets(nodes: DataFrame, module_map: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                       small_map: bool | None = None, narrow: bool = False) -> DataFrame:
    """All directed hit pairs on map-linked modules that pass the widest windows.

    Returns (event_id, src, dst), both ends' module, r, z and phi (prefixed
    ``s_`` and ``d_``) and the doublet features (dr, dz, deta, dphi,
    phi_slope, z0, dydx, dzdr); columns a caller does not use are pruned by
    the optimizer.  The pair windows are a dimension table whose size is
    checked before broadcasting.  Hits on modules no pair leads to are dropped
    before the shuffle.  Where a noisy module gives one side of the join more than
    ``hot_rows`` rows for a key, those rows are spread over several tasks.

    With ``narrow``, much less is shuffled: small windows meet the hit pairs after
    the hits are joined instead of travelling with the hits, and hits per module
    are counted only in events large enough for a crowded key.  The edges are the
    same, in another order.
    """
    if small_map is None:
        small_map = fits_broadcast(module_map, growth=2)
    # Pair windows have at most two rows per map row and no wider rows, so
    # the map's size bounds theirs and that of the linked modules.
    windows = broadcast_if(pair_windows(module_map), small_map)
    targets = broadcast_if(windows.select(F.col("q").alias("d_module_id")).distinct(), small_map)
    windows_last = narrow and small_map
    linked = windows.select("p", "q") if windows_last else windows
    src = _prefixed(nodes, "s_").join(linked, F.col("s_module_id") == F.col("p"))
    dst = (_prefixed(nodes, "d_").join(targets, "d_module_id", "left_semi")
           .withColumnRenamed("event_id", "_e"))
    # Either side may be the crowded one.  Hits per module tell how many rows each key has on both.
    # A key has at most as many as its event has hits.
    counted = nodes.join(F.broadcast(hot_keys(nodes, ["event_id"], hot_rows)), "event_id", "left_semi") if narrow else nodes
    per_module = counted.groupBy("event_id", "module_id").agg(F.count(F.lit(1)).alias("n"))
    sources = per_module.join(windows.select("p", "q"), F.col("module_id") == F.col("p")).select(
        "event_id", "q", F.col("n").alias("n_left"), F.lit(0).alias("n_right"))
    counts = sources.unionByName(per_module.select("event_id", F.col("module_id").alias("q"), F.lit(0).alias("n_left"), F.col("n").alias("n_right")))
    crowded = crowded_keys(counts, ["event_id", "q"], hot_rows)
    src = salt_side(src, crowded, ["event_id", "q"], "s_hit_id", "left")
    dst = salt_side(dst, crowded, ["_e", "d_module_id"], "d_hit_id", "right").withColumnsRenamed(
        {"salt_left": "_left", "salt_right": "_right"})
    joined = src.join(
        dst,
        (F.col("event_id") == F.col("_e")) & (F.col("q") == F.col("d_module_id"))
        & (F.col("salt_left") == F.col("_left")) & (F.col("salt_right") == F.col("_right")) & (F.col("s_hit_id") != F.col("d_hit_id")),
    )
    if windows_last:
        bounds = windows.withColumnsRenamed({"p": "_p", "q": "_q"})
        joined = joined.join(bounds, (F.col("s_module_id") == F.col("_p")) & (F.col("d_module_id") == F.col("_q")))
    feats = geo.doublet_features("s_", "d_")
    joined = joined.withColumns(feats)
    keep = F.lit(True)
    for f in schemas.DOUBLET_FEATURES:
        keep = keep & _within(F.col(f), F.col(f"{f}_min"), F.col(f"{f}_max"))
    return joined.where(keep).select(
        "event_id", F.col("s_hit_id").alias("src"), F.col("d_hit_id").alias("dst"),
        "s_module_id", "d_module_id", "s_r", "s_z", "s_phi", "d_r", "d_z", "d_phi", *feats.keys(),
    )


def module_map_doublets(nodes: DataFrame, module_map: DataFrame, narrow: bool = False) -> DataFrame:
    """Candidate edges (event_id, src, dst) from the widest pair windows; ``narrow`` as in :func:`candidate_doublets`."""
    return candidate_doublets(nodes, module_map, narrow=narrow).select("event_id", "src", "dst")


def module_map_triplets(nodes: DataFrame, module_map: DataFrame) -> DataFrame:
    """Edges of hit triplets accepted by an exact row of the map.

    Doublets passing the widest windows are joined to the map rows of their
    module pair (a broadcast dimension), then to the doublets leaving their
    outer hit on the row's third module; both edges of every accepted triplet
    are emitted once.
    """
    small_map = fits_broadcast(module_map, growth=2)
    # Both sides of the triplet join read the doublets, so the largest join runs once and is stored.
    d = cut_lineage(candidate_doublets(nodes, module_map, small_map=small_map).select(
        "event_id", "src", "dst", "s_module_id", "d_module_id", *schemas.DOUBLET_FEATURES, "dydx", "dzdr"))
    rows = broadcast_if(module_map.select(*schemas.MODULE_MAP_COLUMNS), small_map)
    ab = d.join(rows, (F.col("s_module_id") == F.col("module1")) & (F.col("d_module_id") == F.col("module2")))
    keep12 = F.lit(True)
    for f in schemas.DOUBLET_FEATURES:
        keep12 = keep12 & _within(F.col(f), F.col(f"{f}_12_min"), F.col(f"{f}_12_max"))
    ab = ab.where(keep12).select(
        "event_id", F.col("src").alias("a"), F.col("dst").alias("b"), "module3",
        F.col("dydx").alias("dydx_12"), F.col("dzdr").alias("dzdr_12"),
        *[F.col(f"{w}_{m}") for w in [f"{f}_23" for f in schemas.DOUBLET_FEATURES] + schemas.TRIPLET_FEATURES
          for m in ("min", "max")],
    )
    bc = d.select(
        F.col("event_id").alias("_e"), F.col("src").alias("_b"), F.col("dst").alias("c"),
        F.col("d_module_id").alias("_m3"), *[F.col(f).alias(f"{f}_bc") for f in schemas.DOUBLET_FEATURES],
        F.col("dydx").alias("dydx_23"), F.col("dzdr").alias("dzdr_23"),
    )
    abc = ab.join(bc, (F.col("event_id") == F.col("_e")) & (F.col("b") == F.col("_b"))
                  & (F.col("module3") == F.col("_m3")) & (F.col("a") != F.col("c")))
    keep = F.lit(True)
    for f in schemas.DOUBLET_FEATURES:
        keep = keep & _within(F.col(f"{f}_bc"), F.col(f"{f}_23_min"), F.col(f"{f}_23_max"))
    keep = keep & _within(F.col("dydx_23") - F.col("dydx_12"), F.col("diff_dydx_min"), F.col("diff_dydx_max"))
    keep = keep & _within(F.col("dzdr_23") - F.col("dzdr_12"), F.col("diff_dzdr_min"), F.col("diff_dzdr_max"))
    acc = abc.where(keep).select("event_id", "a", "b", "c")
    first = acc.select("event_id", F.col("a").alias("src"), F.col("b").alias("dst"))
    second = acc.select("event_id", F.col("b").alias("src"), F.col("c").alias("dst"))
    return first.unionByName(second).distinct()


def _triplet_instances(groups: DataFrame) -> DataFrame:
    """Consecutive group triples of each particle: one row per hit triple (a, b, c)."""
    pk = ["event_id", "particle_id"]
    g = groups.withColumns(geo.hit_geometry())
    cols = ["module_id", "hit_id", "x", "y", "z", "r", "phi", "eta"]
    a = g.select(*pk, "group_idx", *[F.col(c).alias("a_" + c) for c in cols])
    b = g.select(*pk, (F.col("group_idx") - 1).alias("group_idx"), *[F.col(c).alias("b_" + c) for c in cols])
    c = g.select(*pk, (F.col("group_idx") - 2).alias("group_idx"), *[F.col(c).alias("c_" + c) for c in cols])
    return a.join(b, pk + ["group_idx"]).join(c, pk + ["group_idx"])


def learn_module_map(hits: DataFrame, particles: DataFrame, attributions: DataFrame) -> DataFrame:
    """Derive a module triplet map with windows from the truth of the given events.

    Every triple of hits from three consecutive module groups of a selected
    particle is an instance of its triplet; each window is the least and
    greatest defined value over the instances, and ``occurrences`` counts
    distinct particles.
    """
    learners = map_learning_particles(particles, attributions).select("event_id", "particle_id")
    groups = particle_module_groups(hits, particles).join(learners, ["event_id", "particle_id"], "left_semi")
    t = _triplet_instances(groups)
    f12 = geo.doublet_features("a_", "b_")
    f23 = geo.doublet_features("b_", "c_")
    values = {f"{f}_12": f12[f] for f in schemas.DOUBLET_FEATURES}
    values.update({f"{f}_23": f23[f] for f in schemas.DOUBLET_FEATURES})
    values["diff_dydx"] = f23["dydx"] - f12["dydx"]
    values["diff_dzdr"] = f23["dzdr"] - f12["dzdr"]
    t = t.select(
        "event_id", "particle_id",
        F.col("a_module_id").alias("module1"), F.col("b_module_id").alias("module2"),
        F.col("c_module_id").alias("module3"),
        # Two hits on the beam line have no difference in eta; the greatest value would otherwise be that NaN.
        *[F.nanvl(v, F.lit(None).cast("double")).alias(k) for k, v in values.items()],
    )
    aggs = [F.count_distinct("event_id", "particle_id").alias("occurrences")]
    for k in values:
        aggs += [F.min(k).alias(f"{k}_min"), F.max(k).alias(f"{k}_max")]
    out = t.groupBy("module1", "module2", "module3").agg(*aggs)
    return out.select(*schemas.MODULE_MAP_COLUMNS)


def module_map_coverage(hits: DataFrame, particles: DataFrame, attributions: DataFrame,
                        module_map: DataFrame, events: DataFrame) -> DataFrame:
    """Per event: how many target-particle module triplets the map contains."""
    targets = target_particles(particles, attributions).select("event_id", "particle_id")
    pk = ["event_id", "particle_id"]
    g = (particle_module_groups(hits, particles).join(targets, pk, "left_semi")
         .select(*pk, "group_idx", "module_id").distinct())
    a = g.withColumnRenamed("module_id", "module1")
    b = g.select(*pk, (F.col("group_idx") - 1).alias("group_idx"), F.col("module_id").alias("module2"))
    c = g.select(*pk, (F.col("group_idx") - 2).alias("group_idx"), F.col("module_id").alias("module3"))
    trip = a.join(b, pk + ["group_idx"]).join(c, pk + ["group_idx"])
    keys = module_map.select("module1", "module2", "module3").distinct().withColumn("_in", F.lit(True))
    trip = trip.join(broadcast_if_bounded(keys), ["module1", "module2", "module3"], "left")
    per = trip.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_triplets"), F.count_if(F.col("_in").isNotNull()).alias("n_covered"))
    zero = F.lit(0).cast("long")
    out = events.join(per, "event_id", "left").select(
        "event_id", F.coalesce("n_triplets", zero).alias("n_triplets"),
        F.coalesce("n_covered", zero).alias("n_covered"))
    return out.withColumn("coverage", F.try_divide(F.col("n_covered").cast("double"),
                                                   F.nullif(F.col("n_triplets"), zero).cast("double")))


def merge_module_maps(given: DataFrame, learned: DataFrame) -> DataFrame:
    """One map of both maps' triplets: summed occurrences and windows that cover both.

    A bound that only one map knows is taken from it, so no window narrows.
    """
    key = ["module1", "module2", "module3"]
    widest = [(F.min if c.endswith("_min") else F.max)(c).alias(c) for c in schemas.MODULE_MAP_COLUMNS if c.endswith(("_min", "_max"))]
    both = given.select(*schemas.MODULE_MAP_COLUMNS).unionByName(learned.select(*schemas.MODULE_MAP_COLUMNS))
    return both.groupBy(*key).agg(F.sum("occurrences").alias("occurrences"), *widest).select(*schemas.MODULE_MAP_COLUMNS)
