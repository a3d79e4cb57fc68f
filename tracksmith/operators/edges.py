"""Edge operators: endpoint features, scores, truth labels, adjacency and weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions import geometry as geo

EDGE_KEYS = ["event_id", "src", "dst"]
ENDPOINT_GEOMETRY = ["r", "z", "phi", "eta", "x", "y"]


def gather_endpoints(edges: DataFrame, nodes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Attach both ends' node columns to each edge, prefixed ``s_`` and ``d_``.

    Two equi-joins on (event_id, hit_id); each node row is unique per key, so
    the joins never multiply edges.
    """
    columns = columns or ENDPOINT_GEOMETRY
    s = nodes.select(F.col("event_id"), F.col("hit_id").alias("src"), *[F.col(c).alias("s_" + c) for c in columns])
    d = nodes.select(F.col("event_id"), F.col("hit_id").alias("dst"), *[F.col(c).alias("d_" + c) for c in columns])
    return edges.join(s, ["event_id", "src"]).join(d, ["event_id", "dst"])


def candidate_edge_features(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(event_id, src, dst, dr, dz, deta, dphi, phi_slope, z0) of every edge."""
    g = gather_endpoints(edges.select(*EDGE_KEYS), nodes)
    f = geo.doublet_features("s_", "d_")
    return g.select(*EDGE_KEYS, *[f[k].alias(k) for k in ("dr", "dz", "deta", "dphi", "phi_slope", "z0")])


def stand_in_logit(s: str = "s_", d: str = "d_") -> Column:
    """Fixed geometric logit: straight, pointing edges score high.

    4.05 - 50 |dphi| - 100 |z_s / r_s - z_d / r_d|, NULL when either r is 0.
    """
    dphi = geo.wrap_angle(F.col(f"{d}phi") - F.col(f"{s}phi"))
    cot_s = F.try_divide(F.col(f"{s}z"), F.nullif(F.col(f"{s}r"), F.lit(0.0)))
    cot_d = F.try_divide(F.col(f"{d}z"), F.nullif(F.col(f"{d}r"), F.lit(0.0)))
    return F.lit(4.05) - F.lit(50.0) * F.abs(dphi) - F.lit(100.0) * F.abs(cot_s - cot_d)


def kept(score: str | Column, cut: float) -> Column:
    """An edge survives a cut when its score is above it; NULL and NaN never do."""
    s = F.col(score) if isinstance(score, str) else score
    return F.coalesce(s.isNotNull() & ~F.isnan(s) & (s > F.lit(cut)), F.lit(False))


def score_stand_in(edges_with_endpoints: DataFrame, cut: float = 0.5) -> DataFrame:
    """Score edges that already carry ``s_``/``d_`` r, z, phi with the stand-in logit."""
    score = geo.sigmoid(stand_in_logit())
    return (edges_with_endpoints.withColumn("score", score)
            .withColumn("kept", kept("score", cut)))


def stand_in_edge_scores(edges: DataFrame, nodes: DataFrame, cut: float = 0.5) -> DataFrame:
    """(event_id, src, dst, score, kept) for every edge, scored by the stand-in logit."""
    g = gather_endpoints(edges.select(*EDGE_KEYS), nodes, ["r", "z", "phi"])
    return score_stand_in(g, cut).select(*EDGE_KEYS, "score", "kept")


def unordered(edges: DataFrame) -> DataFrame:
    """Replace (src, dst) by the unordered pair (hit_lo, hit_hi)."""
    return edges.withColumns({
        "hit_lo": F.least("src", "dst"), "hit_hi": F.greatest("src", "dst"),
    })


def label_candidate_edges(candidates: DataFrame, truth: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer intersection of candidate and truth graphs on unordered hit pairs."""
    pair = ["event_id", "hit_lo", "hit_hi"]
    c = unordered(candidates).select(*pair).distinct().withColumn("in_candidates", F.lit(True))
    t_flag = truth.join(targets.select("event_id", "particle_id").withColumn("_t", F.lit(True)),
                        ["event_id", "particle_id"], "left")
    t = (unordered(t_flag).groupBy(*pair)
         .agg(F.bool_or(F.coalesce("_t", F.lit(False))).alias("target"))
         .withColumn("in_truth", F.lit(True)))
    j = c.join(t, pair, "full_outer")
    return j.select(
        *pair,
        F.coalesce("in_candidates", F.lit(False)).alias("in_candidates"),
        F.coalesce("in_truth", F.lit(False)).alias("in_truth"),
        F.coalesce("target", F.lit(False)).alias("target"),
    )


def edge_adjacency(edges: DataFrame) -> DataFrame:
    """Sparse incoming adjacency: (event_id, dst, srcs sorted and distinct, in_degree)."""
    g = edges.groupBy("event_id", "dst").agg(F.sort_array(F.collect_set("src")).alias("srcs"))
    return g.withColumn("in_degree", F.size("srcs").cast("int"))


# Default weighting: every edge weighs 1, true edges of non-target particles
# are masked out, and true edges of target particles weigh 1.  Later rules win.
DEFAULT_WEIGHT_RULES: list[tuple[dict[str, object], float]] = [
    ({"in_truth": False}, 1.0),
    ({"in_truth": True}, 0.0),
    ({"in_truth": True, "target": True}, 1.0),
]


def weight_edges(labelled: DataFrame, rules: list[tuple[dict[str, object], float]] | None = None,
                 default: float = 0.0) -> DataFrame:
    """Per-edge weights from an ordered list of (conditions, weight) rules; the last match wins."""
    rules = rules if rules is not None else DEFAULT_WEIGHT_RULES
    expr = F.lit(default)
    for conds, w in rules:
        m = F.lit(True)
        for k, v in conds.items():
            m = m & F.coalesce(F.col(k) == F.lit(v), F.lit(False))
        expr = F.when(m, F.lit(w)).otherwise(expr)
    return labelled.withColumn("weight", expr.cast("double"))
