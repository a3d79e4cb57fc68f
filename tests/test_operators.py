"""Operator laws checked on small inputs built here: brute force, round trips and invariants."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tracksmith.jobs import common, evaluation, tracks as track_jobs
from tracksmith.operators import components
from tracksmith.operators.walkthrough import walk_component, walkthrough_tracks
from tracksmith.session import cut_lineage
from tracksmith.sources import tracks as track_files
from tracksmith.sources.tables import read_table


def _components_brute(edges: list[tuple[int, int, int]]) -> dict[tuple[int, int], int]:
    """Union-find labels: component number from 0 by smallest hit id, per event."""
    parent: dict[tuple[int, int], tuple[int, int]] = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for e, s, d in edges:
        ra, rb = find((e, s)), find((e, d))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    roots = {k: find(k) for k in list(parent)}
    out = {}
    for e in {k[0] for k in roots}:
        ordered = sorted({r for k, r in roots.items() if k[0] == e})
        for k, r in roots.items():
            if k[0] == e:
                out[k] = ordered.index(r)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    # Random sparse graphs over two events that reuse the same hit ids.
    edges = [(e, rnd.randrange(60), rnd.randrange(60)) for e in (1, 2) for _ in range(45)]
    nodes = spark.createDataFrame([(e, h) for e in (1, 2) for h in range(60)], "event_id long, hit_id long")
    df = spark.createDataFrame(edges, "event_id long, src long, dst long")
    got = {(r.event_id, r.hit_id): r.track_id
           for r in components.connected_component_labels(nodes, df).collect()}
    want = _components_brute([(e, s, d) for e, s, d in edges if s != d])
    for key, label in got.items():
        assert label == want.get(key, -1)


def test_text_files_parse_back(spark, tiny, scratch_dir):
    t = track_jobs.run_tracks(spark, tiny)
    track_files.write_tracks_text(t, f"{scratch_dir}/text")
    lines = track_files.read_track_text(spark, f"{scratch_dir}/text", "candidate")
    back, bad = track_files.parse_track_lines(lines)
    assert bad.isEmpty()
    got = back.drop("run")
    assert got.exceptAll(t).isEmpty() and t.exceptAll(got).isEmpty()


def test_merge_is_idempotent(spark, tiny, scratch_dir):
    tr = track_jobs.parsed_tracks(spark, tiny)
    path = f"{scratch_dir}/tracks"
    track_files.upsert_event_tracks(tr.where("run = 'baseline'"), path, "baseline")
    track_files.upsert_event_tracks(tr.where("run = 'candidate'"), path, "candidate")
    once = track_files.read_track_table(spark, path).collect()
    track_files.upsert_event_tracks(tr.where("run = 'candidate'"), path, "candidate")
    twice = track_files.read_track_table(spark, path).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def test_efficiency_never_rises_with_the_cut(spark, tiny):
    rows = evaluation.multi_cut_efficiency(spark, tiny).collect()
    by_bin: dict = {}
    for r in rows:
        by_bin.setdefault(r.pt_lo, []).append((r.cut, r.n_found))
    for series in by_bin.values():
        found = [n for _, n in sorted(series)]
        assert found == sorted(found, reverse=True)


def test_walk_follows_strong_edges_and_keeps_longest_path():
    # A made-up branching component: 1 -> 2 -> 3 -> 4 plus a weak branch 2 -> 5.
    e = pd.DataFrame({"src": [1, 2, 3, 2], "dst": [2, 3, 4, 5], "score": [0.9, 0.8, 0.7, 0.2]})
    assert walk_component(e, high=0.6, low=0.1) == [[1, 2, 3, 4]]


def _walk_brute(edges: list[tuple[int, int, float]], high: float, low: float) -> list[list[int]]:
    """The walk by its definition: every path is searched anew after each removal."""
    left, paths = [e for e in edges if e[2] > low], []

    def onward(h: int) -> list[int]:
        ahead = [(score, d) for s, d, score in left if s == h]
        follow = [d for score, d in ahead if score > high] or [d for _, d in sorted(ahead)[-1:]]
        return [h] + min((onward(d) for d in follow), key=lambda p: (-len(p), p), default=[])

    while left:
        path = min((onward(h) for h in {s for s, _, _ in left} - {d for _, d, _ in left}), key=lambda p: (-len(p), p))
        paths.append(path)
        left = [e for e in left if e[0] not in path and e[1] not in path]
    return paths


def _random_walk_edges(rng: random.Random, hits: int) -> list[tuple[int, int, float]]:
    pairs = {tuple(sorted(rng.sample(range(hits), 2))) for _ in range(rng.randint(2, 2 * hits))}
    return [(a, b, rng.choice([0.05, 0.2, 0.2, 0.3, 0.7, 0.9])) for a, b in sorted(pairs)]


def test_walk_equals_its_definition_on_random_components():
    rng = random.Random(3)
    for _ in range(500):
        edges = _random_walk_edges(rng, rng.randint(3, 14))
        got = walk_component(pd.DataFrame(edges, columns=["src", "dst", "score"]), high=0.6, low=0.1)
        assert got == _walk_brute(edges, 0.6, 0.1)


def test_walkthrough_equals_the_walk_of_whole_events(spark):
    # No score lies between the loose and the low cut, where a simple chain would keep its weak edge.
    rng = random.Random(5)
    events = {e: [(a, b, max(s, 0.2)) for a, b, s in _random_walk_edges(rng, 12)] for e in range(40)}
    nodes = spark.createDataFrame([(e, h, float(h)) for e in events for h in range(12)], "event_id long, hit_id long, r2 double")
    scored = spark.createDataFrame([(e, *edge) for e, edges in events.items() for edge in edges],
                                   "event_id long, src long, dst long, score double")
    got = sorted((r.event_id, r.hit_ids) for r in walkthrough_tracks(scored, nodes).collect())
    assert got == sorted((e, path) for e, edges in events.items() for path in _walk_brute(edges, 0.6, 0.1))


def test_walkthrough_splits_a_fork(spark):
    # Made-up hits on a line with a fork: the long branch becomes one track.
    nodes = spark.createDataFrame([(1, h, float(h)) for h in range(1, 7)], "event_id long, hit_id long, r2 double")
    scored = spark.createDataFrame(
        [(1, 1, 2, 0.9), (1, 2, 3, 0.9), (1, 3, 4, 0.9), (1, 2, 5, 0.3), (1, 5, 6, 0.9)],
        "event_id long, src long, dst long, score double")
    got = {tuple(r.hit_ids) for r in walkthrough_tracks(scored, nodes).collect()}
    assert (1, 2, 3, 4) in got and (5, 6) in got


def _edge_geometry(nodes: pd.DataFrame, src, dst, scales) -> np.ndarray:
    """The six geometric inputs of each edge, in plain NumPy."""
    r, phi, z, eta = (nodes[c].to_numpy() for c in ("r", "phi", "z", "eta"))
    dr, dz = r[dst] - r[src], z[dst] - z[src]
    dphi = (phi[dst] - phi[src] + math.pi) % (2 * math.pi) - math.pi
    with np.errstate(divide="ignore", invalid="ignore"):
        slope = np.where(dr == 0, 0.0, dphi / dr)
        z0 = np.where(dr == 0, 0.0, z[src] - r[src] * dz / dr)
    return np.stack([dr / scales[0], dphi / scales[1], dz / scales[2], eta[dst] - eta[src],
                     slope * scales[0] / scales[1], z0 / scales[2]], axis=1)


def relu(a):
    return np.maximum(a, 0.0)


def test_embeddings_have_unit_length(spark, tiny):
    from tracksmith.jobs.networks import embed_hits
    for r in embed_hits(spark, tiny).collect():
        assert r.embedding is None or math.isclose(sum(v * v for v in r.embedding), 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("job", ["module_map_doublets", "module_map_triplets", "radius_neighbour_edges",
                                 "stand_in_edge_scores", "construction_efficiency"])
def test_plans_have_no_pair_explosion_or_python(spark, tiny, job):
    from tracksmith.jobs import graph, networks as net_jobs
    fn = getattr(graph, job, None) or getattr(net_jobs, job, None) or getattr(evaluation, job)
    plan = fn(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_scan_prunes_columns(spark, tiny):
    from tracksmith.jobs import graph
    plan = graph.module_map_doublets(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "cluster_x_2" not in plan


def test_checkpoint_folder_is_taken_from_the_session(spark):
    from tracksmith.session import checkpoint_dir
    assert checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()


def test_odd_rows_survive_ingestion(spark, data_root):
    odd = os.path.join(data_root, "odd")
    raw = read_table(spark, odd, "hits")
    valid = common.valid_hits(spark, odd)
    assert valid.where(F.col("hardware").isNull() | ~F.col("hardware").isin("PIXEL", "STRIP")).isEmpty()
    assert valid.count() <= raw.count()


def test_salting_hot_modules_changes_no_edge(spark, data_root):
    from tracksmith.operators.module_map import candidate_doublets
    odd = os.path.join(data_root, "odd")
    nodes, mm = common.nodes(spark, odd), common.module_map(spark, odd)
    plain = candidate_doublets(nodes, mm).select("event_id", "src", "dst")
    salted = candidate_doublets(nodes, mm, hot_rows=20).select("event_id", "src", "dst")
    assert plain.count() == salted.count()
    assert plain.exceptAll(salted).isEmpty()


def test_shuffled_hits_carry_no_windows(spark, data_root):
    from tracksmith.operators.module_map import NODE_GEOMETRY, candidate_doublets
    odd = os.path.join(data_root, "odd")
    nodes = cut_lineage(common.nodes(spark, odd).select("event_id", *NODE_GEOMETRY))
    mm = common.module_map(spark, odd)
    edges = candidate_doublets(nodes, mm, small_map=True, narrow=True).select("event_id", "src", "dst")
    last = next(line for line in edges._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line)
    # The windows meet the pairs in a join of their own, after the one that shuffles the hits.
    assert "z0_min" in last and "salt_left" not in last
    # Crowded keys and windows too large to broadcast change no edge.
    plain = candidate_doublets(nodes, mm).select("event_id", "src", "dst")
    for other in (edges, candidate_doublets(nodes, mm, hot_rows=20, small_map=False, narrow=True).select("event_id", "src", "dst")):
        assert plain.exceptAll(other).isEmpty() and other.exceptAll(plain).isEmpty()


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_percentiles_equal_sorting(spark, buckets):
    from tracksmith.operators.logs import exact_percentiles
    rnd = random.Random(buckets)
    # Made-up latencies with heavy ties in one group and a single value in another.
    rows = [(1, float(rnd.choice([5, 5, 5, 7, 9, 11, 11, 40]))) for _ in range(500)]
    rows += [(2, float(rnd.randrange(10_000))) for _ in range(997)] + [(3, 42.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.p50_us, r.p90_us, r.p99_us) for r in exact_percentiles(df, "g", "v", [50, 90, 99], buckets).collect()}
    for g in (1, 2, 3):
        vals = sorted(v for k, v in rows if k == g)
        want = tuple(vals[max(1, -(-p * len(vals) // 100)) - 1] for p in (50, 90, 99))
        assert got[g] == want


def test_event_csv_files_read_back(spark, tiny, scratch_dir):
    from tracksmith.sources.hits import read_hit_csv, read_particle_csv
    hits = read_table(spark, tiny, "hits").where(F.col("z").isNotNull() & ~F.isnan("z"))
    events = [r.event_id for r in hits.select("event_id").distinct().collect()]
    for e in events:
        part = hits.where(F.col("event_id") == e).drop("event_id").toPandas()
        part = part.astype({c: "Int64" for c, t in hits.dtypes if t == "bigint" and c != "event_id"})
        part.to_csv(os.path.join(scratch_dir, f"event{e:09d}-truth.csv"), index=False)
    back = read_hit_csv(spark, os.path.join(scratch_dir, "event*-truth.csv"))
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(
        map(repr, map(tuple, hits.select(*back.columns).collect())))
    parts = read_table(spark, tiny, "particles").where(F.col("event_id") == events[0]).drop("event_id").toPandas()
    parts.to_csv(os.path.join(scratch_dir, f"event{events[0]:09d}-particles.csv"), index=False)
    assert read_particle_csv(spark, os.path.join(scratch_dir, "event*-particles.csv")).count() == len(parts)


def test_event_csv_with_other_column_order_fails(spark, tiny, scratch_dir):
    from tracksmith.sources.hits import read_hit_csv
    pdf = read_table(spark, tiny, "hits").limit(5).drop("event_id").toPandas()
    pdf[list(reversed(pdf.columns))].to_csv(os.path.join(scratch_dir, "event000000001-truth.csv"), index=False)
    with pytest.raises(Exception):
        read_hit_csv(spark, os.path.join(scratch_dir, "event*-truth.csv")).collect()


def test_cut_scan_builds_the_stand_in_tracks_at_their_cut(spark, tiny):
    from tracksmith.jobs import evaluation, graph
    rows = {r.cut: r for r in evaluation.track_building_cut_scan(spark, tiny).collect()}
    assert rows[0.5].n_tracks == graph.reconstruct_tracks_stand_in(spark, tiny).count()
    hits = [rows[c].n_track_hits for c in sorted(rows)]
    assert len(rows) == 4 and hits == sorted(hits, reverse=True)


def test_clusters_come_from_the_particle_row_of_a_hit_with_a_noise_copy(spark):
    from tracksmith.operators.nodes import cluster_features
    names = [f"cluster_{c}_{i}" for i in (1, 2) for c in ("index", "x", "y", "z")]
    rows = [(1, 5, p, 1.0, 2.0, 3.0, *[v] * 8) for p, v in ((0, 1.0), (44, 9.0))]
    hits = spark.createDataFrame(rows, ["event_id", "hit_id", "particle_id", "x", "y", "z", *names])
    assert [(r.cluster_x_1, r.cluster_z_2) for r in cluster_features(hits).collect()] == [(9.0, 9.0)]
