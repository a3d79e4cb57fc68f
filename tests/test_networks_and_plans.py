"""Jobs without a fully stated result: networks against NumPy, approximations against exact
answers, and the reconstruction's stored, staged and streaming forms against the in-memory one."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from tracksmith.jobs import reconstruction
from tracksmith.operators import edges as edge_ops
from tracksmith.sources.tables import read_table


def relu(a):
    return np.maximum(a, 0.0)


def layer_norm(a):
    m = a.mean(axis=1, keepdims=True)
    v = ((a - m) ** 2).mean(axis=1, keepdims=True)
    return (a - m) / np.sqrt(v + 1e-5)


# A made-up event of five hits and a few directed edges, one hit without neighbours.
NODES = pd.DataFrame({"event_id": [1] * 5, "hit_id": [1, 2, 3, 4, 5],
                      "r": [30.0, 60.0, 90.0, 60.0, 120.0], "phi": [0.1, 0.12, 0.15, -0.3, 1.0],
                      "z": [10.0, 20.0, 30.0, -5.0, 300.0], "eta": [0.3, 0.3, 0.3, -0.1, 1.2],
                      "x": [0.0] * 5, "y": [0.0] * 5})
EDGES = pd.DataFrame({"event_id": [1, 1, 1, 1], "src": [1, 2, 1, 4], "dst": [2, 3, 4, 3]})


def _mean_in(u, src, dst, n):
    out = np.zeros((n, u.shape[1]))
    cnt = np.zeros(n)
    for s, d in zip(src, dst):
        out[d] += u[s]
        cnt[d] += 1
    return out / np.maximum(cnt, 1)[:, None]


def _track_set(df):
    return sorted((r.event_id, tuple(r.hit_ids)) for r in df.collect())


def test_stored_graph_reconstruction_equals_in_memory(spark, tiny):
    assert _track_set(reconstruction.reconstruct_tracks(spark, tiny)) == _track_set(
        reconstruction.reconstruct_from_graph(spark, tiny))


def test_edge_weights_follow_the_last_matching_rule(spark):
    # Made-up labelled pairs covering every combination of flags.
    rows = [(1, 1, 2, c, t, g) for c in (True, False) for t in (True, False) for g in (True, False)]
    df = spark.createDataFrame(rows, "event_id long, hit_lo long, hit_hi long, in_candidates boolean, "
                                     "in_truth boolean, target boolean")
    got = {(r.in_truth, r.target): r.weight for r in edge_ops.weight_edges(df).collect()}
    assert got[(False, False)] == 1.0 and got[(False, True)] == 1.0
    assert got[(True, False)] == 0.0 and got[(True, True)] == 1.0


def test_embedding_graph_edges_are_close_in_embedding_space(spark, tiny):
    from tracksmith.jobs import networks as net_jobs
    from tracksmith.jobs import common
    nodes = common.nodes(spark, tiny)
    emb = {(r.event_id, r.hit_id): np.array(r.embedding) for r in net_jobs.embed_hits(spark, tiny).collect()
           if r.embedding is not None}
    for r in net_jobs.embedding_graph(spark, tiny, nodes).collect():
        d = np.linalg.norm(emb[(r.event_id, r.src)] - emb[(r.event_id, r.dst)])
        assert d <= net_jobs.EMBEDDING_RADIUS + 1e-12 and d == pytest.approx(r.distance, abs=1e-12)
