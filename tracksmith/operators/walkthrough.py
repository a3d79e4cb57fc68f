"""Walkthrough track building: split branching components into paths.

Components are first found at a loose cut with the distributed component
operator.  Components that are simple chains (every hit with at most one
edge in and one out, edges oriented outward) are tracks as they are, decided
by degree aggregates alone.  The remaining branching components lose their
edges at or below the low cut, which no walk may use, and fall apart into
smaller ones; chains among these are tracks again.  Only what still branches
is walked, each component in one grouped pandas call: from the hits without an
incoming edge, follow every edge above the high cut or, failing that, the best
edge above the low cut; keep the longest path, remove its hits and repeat.
"""

from __future__ import annotations

from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.operators.components import component_roots
from tracksmith.operators.edges import kept
from tracksmith.session import cut_lineage, ship_package

E = "event_id"
WALK_SCHEMA = "event_id long, path array<long>"


def orient_outward(scored: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges oriented from the end with the smaller (r2, hit_id), keeping the best score per pair."""
    r2 = nodes.select(E, "hit_id", "r2")
    s = scored.join(r2.withColumnRenamed("hit_id", "src").withColumnRenamed("r2", "_rs"), [E, "src"]) \
              .join(r2.withColumnRenamed("hit_id", "dst").withColumnRenamed("r2", "_rd"), [E, "dst"])
    fwd = F.struct("_rs", "src") < F.struct("_rd", "dst")
    o = s.select(E, F.when(fwd, F.col("src")).otherwise(F.col("dst")).alias("src"),
                 F.when(fwd, F.col("dst")).otherwise(F.col("src")).alias("dst"), "score")
    return o.groupBy(E, "src", "dst").agg(F.max("score").alias("score"))


def _outward_order(out: dict[int, list[tuple[float, int]]], incoming: dict[int, int]) -> list[int]:
    """The hits in an order in which every edge runs from an earlier to a later one."""
    open_edges = dict(incoming)
    order = [h for h, n in incoming.items() if n == 0]
    for h in order:
        for _, d in out[h]:
            open_edges[d] -= 1
            if open_edges[d] == 0:
                order.append(d)
    return order


def walk_component(edges: pd.DataFrame, high: float, low: float) -> list[list[int]]:
    """Paths of one branching component, longest first, each removing its hits from the rest.

    Every hit keeps the path that a walk from it takes.  Removing a path's hits
    renews only the paths that led into them.
    """
    edges = edges[edges["score"] > low]
    out, into = defaultdict(list), defaultdict(list)
    for s, d, score in zip(edges["src"].tolist(), edges["dst"].tolist(), edges["score"].tolist()):
        out[s].append((score, d))
        into[d].append(s)
    incoming = {h: len(into[h]) for h in {*out, *into}}
    order = _outward_order(out, incoming)
    position = {h: i for i, h in enumerate(order)}
    alive, onward, starts = set(order), {}, []

    def offer(h: int) -> None:
        if incoming[h] == 0 and len(onward[h]) > 1:
            heappush(starts, (-len(onward[h]), onward[h]))

    def renew(hits: set[int]) -> None:
        # Outermost hits first, so that a hit is renewed once, after all it leads to.
        queue = [-position[h] for h in hits]
        heapify(queue)
        while queue:
            h = order[-heappop(queue)]
            ahead = [(score, d) for score, d in out[h] if d in alive]
            follow = [d for score, d in ahead if score > high] or [d for _, d in sorted(ahead)[-1:]]
            path = [h] + max((onward[d] for d in follow), key=_path_key, default=[])
            if path != onward.get(h):
                onward[h] = path
                offer(h)
                for p in into[h]:
                    if p in alive and p not in hits:
                        hits.add(p)
                        heappush(queue, -position[p])

    renew(set(order))
    paths = []
    while starts:
        path = heappop(starts)[1]
        if path[0] not in alive or onward[path[0]] != path:
            continue
        paths.append(path)
        alive.difference_update(path)
        for h in path:
            for _, d in out[h]:
                incoming[d] -= 1
                if d in alive:
                    offer(d)
        renew({p for h in path for p in into[h] if p in alive})
    return paths


def _path_key(p: list[int]) -> tuple:
    """Longer paths first, then the lexicographically smallest hit ids."""
    return (len(p), [-x for x in p])


def split_chains(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components of outward ``edges``: (event_id, path) of simple chains, and the edges of all others with their root."""
    roots = component_roots(edges.select(E, "src", "dst"))
    e = edges.join(roots.withColumnRenamed("hit_id", "src"), [E, "src"])
    ends = e.select(E, "root", F.explode(F.array(F.struct(F.lit("out").alias("way"), F.col("src").alias("hit_id")),
                                                 F.struct(F.lit("in").alias("way"), F.col("dst").alias("hit_id")))).alias("end"))
    branching = (ends.groupBy(E, "root", "end").count().where(F.col("count") > 1).select(E, "root").distinct())
    chains = (roots.join(branching, [E, "root"], "left_anti").join(nodes.select(E, "hit_id", "r2"), [E, "hit_id"])
              .groupBy(E, "root").agg(F.transform(F.sort_array(F.collect_list(F.struct("r2", "hit_id"))),
                                                  lambda s: s["hit_id"]).alias("path")))
    return chains.select(E, "path"), e.join(branching, [E, "root"], "left_semi")


def walkthrough_tracks(scored: DataFrame, nodes: DataFrame, loose: float = 0.01, low: float = 0.1,
                       high: float = 0.6, first: int = 1) -> DataFrame:
    """(event_id, track_id, hit_ids) from the walkthrough over scored edges.

    Tracks are numbered per event from ``first`` by smallest hit id; hits are
    listed innermost first (the walk runs outward).
    """
    ship_package(scored.sparkSession)
    edges = scored.where(kept("score", loose) & (F.col("src") != F.col("dst")))
    chains, rest = split_chains(cut_lineage(orient_outward(edges, nodes)), nodes)
    usable = cut_lineage(rest.where(kept("score", low)).select(E, "src", "dst", "score"))
    more_chains, branching = split_chains(usable, nodes)

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        paths = walk_component(pdf, high, low)
        return pd.DataFrame({E: np.full(len(paths), pdf[E].iloc[0], dtype=np.int64), "path": paths})

    walked = branching.select(E, "root", "src", "dst", "score").groupBy(E, "root").applyInPandas(walk, WALK_SCHEMA)
    paths = chains.unionByName(more_chains).unionByName(walked).select(E, F.col("path").alias("hit_ids"))
    w = Window.partitionBy(E).orderBy(F.array_min("hit_ids"))
    return paths.select(E, (F.row_number().over(w) - 1 + first).cast("long").alias("track_id"), "hit_ids")
