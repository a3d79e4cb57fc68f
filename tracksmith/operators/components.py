"""Connected components of scored edge graphs, as distributed joins.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al. (2014), "Connected Components in MapReduce and Beyond".  Every
round is a few aggregations and joins keyed by (event_id, hit_id), so no
event, however large, has to fit in one task, and neither has the neighbourhood
of a hub: its smallest neighbour is found by partial minima and broadcast to its
edges where they are.  The number of rounds grows with the logarithm of the
component size.  Each round's edge list is written to the
shared checkpoint folder so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.session import cut_lineage

E = "event_id"
#: A node with more edges than this, and more than this share of all edges, is a hub.
#: Fewer than 2 / HUB_SHARE nodes can be, so a list of all hubs is small at any size.
HUB_EDGES = 100_000
HUB_SHARE = 1e-4


def _both_ways(edges: DataFrame) -> DataFrame:
    rev = edges.select(E, F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.select(E, "u", "v").unionByName(rev)


def _with_smallest(edges: DataFrame, smallest: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """``edges`` with the smallest neighbour ``_m`` of their u; edges of hubs are not shuffled for it."""
    if hubs is None:
        return edges.join(smallest, [E, "u"])
    of_hubs = smallest.join(F.broadcast(hubs), [E, "u"], "left_semi")
    others = edges.join(F.broadcast(hubs), [E, "u"], "left_anti")
    return others.join(smallest, [E, "u"]).unionByName(edges.join(F.broadcast(of_hubs), [E, "u"]))


def large_star(edges: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = _both_ways(edges)
    m = both.groupBy(E, "u").agg(F.min("v").alias("_m"))
    out = (_with_smallest(both, m, hubs)
           .where(F.col("v") > F.col("u"))
           .select(E, F.col("v").alias("u"), F.least("_m", "u").alias("v")))
    return out.distinct()


def small_star(edges: DataFrame, hubs: DataFrame | None = None) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    o = edges.select(E, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = o.groupBy(E, "u").agg(F.min("v").alias("_m"))
    spokes = _with_smallest(o, m, hubs).where(F.col("v") != F.col("_m")).select(E, F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = m.select(E, "u", F.col("_m").alias("v"))
    return spokes.unionByName(centre).distinct()


def star_forest_and_hubs(edges: DataFrame) -> tuple[bool, DataFrame | None]:
    """(whether every leaf u has exactly one centre v that is no leaf itself, (event_id, u) of all hubs or None).

    Large-star and small-star rounds keep every edge pointing from a larger
    to a smaller node and never change connectivity.  Once each leaf has a
    single centre and no centre is a leaf, every component is one star around
    its smallest hit and the labels are final.  A leaf with two centres still
    joins two stars that belong together, so both conditions are needed.
    """
    roles = edges.select(E, F.col("u").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        edges.select(E, F.col("v").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
    counts = roles.groupBy(E, "node").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
    degree = F.col("leaf") + F.col("centre")
    unfinished = (F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0))
    found = counts.agg(F.max(unfinished).alias("unfinished"), F.sum("leaf").alias("edges"), F.max(degree).alias("degree")).first()
    limit = max(HUB_EDGES, HUB_SHARE * (found["edges"] or 0))
    hubs = None
    if found["unfinished"] and found["degree"] > limit:
        hubs = cut_lineage(counts.where(degree > limit).select(E, F.col("node").alias("u")))
    return not found["unfinished"], hubs


def component_roots(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(event_id, hit_id, root) for every hit with an edge; root is its component's smallest hit_id.

    ``edges`` has columns (event_id, src, dst); direction is ignored.  Each
    round is cut from its lineage in the shared checkpoint folder.  Raises
    when the rounds do not converge, rather than returning partial labels.
    """
    cur = (edges.select(E, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
           .where(F.col("u") != F.col("v")).distinct())
    cur = cut_lineage(cur)
    for _ in range(max_rounds):
        done, hubs = star_forest_and_hubs(cur)
        if done:
            break
        # A round makes hubs of its own: the smallest nodes that it links many others to.
        linked = large_star(cur, hubs)
        if hubs is not None:
            linked = cut_lineage(linked)
            hubs = star_forest_and_hubs(linked)[1]
        cur = cut_lineage(small_star(linked, hubs))
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    pairs = cur.select(E, F.col("u").alias("hit_id"), F.col("v").alias("root")).unionByName(
        cur.select(E, F.col("v").alias("hit_id"), F.col("v").alias("root")))
    return pairs.groupBy(E, "hit_id").agg(F.min("root").alias("root"))


def number_components(roots: DataFrame, first: int = 0) -> DataFrame:
    """Number each event's components from ``first`` in order of their smallest hit_id.

    The window sees one row per component root, not one per hit.
    """
    r = roots.select(E, "root").distinct()
    w = Window.partitionBy(E).orderBy("root")
    r = r.withColumn("track_id", (F.row_number().over(w) - 1 + first).cast("long"))
    return roots.join(r, [E, "root"]).select(E, "hit_id", "track_id")


def connected_component_labels(nodes: DataFrame, kept_edges: DataFrame, first: int = 0) -> DataFrame:
    """(event_id, hit_id, track_id) for every node; -1 when the hit has no kept edge."""
    labels = number_components(component_roots(kept_edges), first)
    return (nodes.select(E, "hit_id").join(labels, [E, "hit_id"], "left")
            .select(E, "hit_id", F.coalesce("track_id", F.lit(-1).cast("long")).alias("track_id")))
