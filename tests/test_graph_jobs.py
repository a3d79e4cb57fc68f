"""Component labels on small graphs, stored results, folder tables and graph features."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tracksmith import schemas
from tracksmith.jobs import common, evaluation, graph, streams
from tracksmith.operators import skew
from tracksmith.operators import components
from tracksmith.operators.components import component_roots, star_forest_and_hubs
from tracksmith.operators.module_map import merge_module_maps
from tracksmith.operators.nodes import cluster_features
from tracksmith.sources import graphs
from tracksmith.sources.files import list_files, outdated_graphs, pair_event_files

EDGES = "event_id long, src long, dst long"


def test_a_leaf_with_two_centres_is_one_component(spark):
    rows = component_roots(spark.createDataFrame([(1, 1, 5), (1, 2, 5)], EDGES)).collect()
    assert {(r.hit_id, r.root) for r in rows} == {(1, 1), (2, 1), (5, 1)}
    stars = lambda pairs: star_forest_and_hubs(spark.createDataFrame([(1, u, v) for u, v in pairs], "event_id long, u long, v long"))[0]
    assert stars([(5, 1), (4, 1), (7, 2)])
    assert not stars([(5, 1), (5, 2)]) and not stars([(5, 3), (3, 1)])


@pytest.mark.parametrize("seed", range(8))
def test_small_random_graphs_equal_union_find(spark, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(12), rng.randrange(12)) for _ in range(rng.randint(2, 20))]
    root = list(range(12))
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    rows = component_roots(spark.createDataFrame([(1, a, b) for a, b in edges], EDGES)).collect()
    assert {r.hit_id: r.root for r in rows} == {i: root[i] for a, b in edges if a != b for i in (a, b)}


@pytest.mark.parametrize("seed", range(4))
def test_graphs_with_hubs_equal_union_find(spark, monkeypatch, seed):
    monkeypatch.setattr(components, "HUB_EDGES", 4)
    rng = random.Random(seed)
    hubs = rng.sample(range(60), 3)
    edges = [(rng.choice(hubs), rng.randrange(60)) for _ in range(40)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(12)]
    assert star_forest_and_hubs(spark.createDataFrame([(1, max(e), min(e)) for e in edges], "event_id long, u long, v long"))[1] is not None
    root = list(range(60))
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    rows = component_roots(spark.createDataFrame([(1, a, b) for a, b in edges], EDGES)).collect()
    assert {r.hit_id: r.root for r in rows} == {i: root[i] for a, b in edges if a != b for i in (a, b)}


def test_streams_read_tables_of_part_files(spark, tiny, scratch_dir):
    for name in ("requests", "request_log"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    whole, parts = streams.stream_unpack_requests(spark, tiny), streams.stream_unpack_requests(spark, scratch_dir)
    assert parts.count() == whole.count() > 0
    assert parts.drop("row_index").exceptAll(whole.drop("row_index")).isEmpty()
    assert streams.stream_latency_windows(spark, scratch_dir).count() == streams.stream_latency_windows(spark, tiny).count()


def test_streams_release_their_batches(spark, tiny):
    spark.catalog.clearCache()
    streams.stream_unpack_requests(spark, tiny)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_every_key_above_the_threshold_is_hot(spark):
    rows = spark.range(3000).select((F.col("id") % 300).alias("k"))
    assert skew.hot_keys(rows, ["k"], threshold=5).count() == 300
    assert skew.hot_keys(rows, ["k"], threshold=10).count() == 0


def test_crowded_sources_are_spread(spark):
    many = spark.createDataFrame([(1, i) for i in range(400)], "k long, i long")
    few, spread = skew.salt_join_sides(spark.createDataFrame([(1, 0)], "k long, j long"), many, ["k"], "i", threshold=50, buckets=8)
    assert spread.select("_salt").distinct().count() == 8
    assert few.join(spread, ["k", "_salt"]).count() == 400


def test_keys_crowded_on_either_side_are_spread(spark):
    left = spark.createDataFrame([(k, i) for k, n in ((1, 90), (2, 2), (3, 80)) for i in range(n)], "k long, i long")
    right = spark.createDataFrame([(k, j) for k, n in ((1, 1), (2, 70), (3, 60)) for j in range(n)], "k long, j long")
    counts = left.selectExpr("k", "1 as n_left", "0 as n_right").unionByName(right.selectExpr("k", "0 as n_left", "1 as n_right"))
    crowded = skew.crowded_keys(counts, ["k"], threshold=50)
    assert {tuple(r) for r in crowded.collect()} == {(1, True, False), (2, False, True), (3, True, True)}
    a, b = skew.salt_side(left, crowded, ["k"], "i", "left", 4), skew.salt_side(right, crowded, ["k"], "j", "right", 4)
    pairs = a.join(b, ["k", "salt_left", "salt_right"])
    assert pairs.count() == pairs.select("k", "i", "j").distinct().count() == 90 + 2 * 70 + 80 * 60
    assert pairs.groupBy("k").agg(F.countDistinct("salt_left", "salt_right").alias("n")).where("n < 4").isEmpty()


def _hit(**values):
    names = [n for n, _ in schemas.HIT_COLUMNS]
    return (1, *(values.get(n) for n in names))


def test_cluster_features_of_hand_worked_hits(spark):
    hits = spark.createDataFrame([
        _hit(hit_id=1, particle_id=5, x=1.0, y=1.0, z=1.0, cluster_x_1=3.0, cluster_y_1=4.0, cluster_z_1=0.0),
        _hit(hit_id=2, particle_id=5, x=1.0, y=1.0, z=1.0, cluster_x_1=0.0, cluster_y_1=0.0, cluster_z_1=2.0,
             cluster_x_2=0.0, cluster_y_2=-2.0, cluster_z_2=math.nan),
    ], schemas.HIT_SCHEMA)
    one, two = cluster_features(hits).orderBy("hit_id").collect()
    assert (one.cluster_r_1, one.cluster_phi_1) == (5.0, math.atan2(4, 3)) and one.cluster_eta_1 == pytest.approx(0)
    assert (one.cluster_r_2, one.cluster_phi_2, one.cluster_eta_2) == (None, None, None)
    assert (two.cluster_r_1, two.cluster_eta_1) == (0.0, math.inf)
    assert (two.cluster_r_2, two.cluster_phi_2, two.cluster_eta_2) == (2.0, -math.pi / 2, None)


def test_event_graphs_hold_the_chosen_features(spark, tiny):
    whole = graph.build_event_graphs(spark, tiny)
    some = graph.build_event_graphs(spark, tiny, ["cluster_r_1", "x"])
    assert whole.count() == common.nodes(spark, tiny).count()
    assert some.columns == ["event_id", "hit_id", "cluster_r_1", "x"]
    assert some.exceptAll(whole.select(some.columns)).isEmpty()
    with pytest.raises(ValueError, match="colour"):
        graph.build_event_graphs(spark, tiny, ["colour"])
    with pytest.raises(ValueError, match="track features: colour"):
        graph.build_event_graphs(spark, tiny, track_features=["pt", "colour"])


def test_refresh_replaces_due_graphs_whole_and_keeps_the_rest(spark, scratch_dir):
    nodes = lambda *rows: spark.createDataFrame(rows, "event_id long, hit_id long")
    edges = lambda *rows: spark.createDataFrame(rows, "event_id long, src long, dst long")
    ids = lambda *rows: spark.createDataFrame([(r,) for r in rows], "event_id long")
    graphs.add_version(ids(1, 2, 3), nodes((1, 1), (1, 2), (2, 1), (3, 1)), edges((1, 1, 2)), scratch_dir)
    graphs.add_version(ids(), nodes(), edges(), scratch_dir)
    stored, _ = graphs.add_version(ids(1, 3), nodes((1, 7)), edges(), scratch_dir)
    assert [(r.event_id, r.hit_id) for r in stored.collect()] == [(1, 7)]
    newest_nodes, newest_edges = graphs.read_newest(spark, scratch_dir)
    assert sorted((r.event_id, r.hit_id) for r in newest_nodes.collect()) == [(1, 7), (2, 1)]
    assert newest_edges.isEmpty()


def test_files_on_disk_are_listed_and_paired(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/train")
    for name in ("event000000001-truth.csv", "event000000001-particles.csv", "event000000002-truth.csv", "notes.txt"):
        with open(f"{scratch_dir}/train/{name}", "w") as f:
            f.write("x")
    pairs = pair_event_files(list_files(spark, scratch_dir)).collect()
    assert {(r.event_id, r.split, r.paired) for r in pairs} == {(1, "train", True), (2, "train", False)}


def test_only_missing_and_older_graphs_are_due(spark):
    # Made-up listings: event 1 is stale, 2 equally old, 3 has no graph, 4 only an empty one, 5 no particle file.
    raw = [(f"/d/train/event00000000{e}-{k}.csv", 9, at) for e, at in ((1, 5), (2, 4), (3, 1), (4, 1), (5, 1))
           for k in ("truth", "particles")[: 1 if e == 5 else 2]]
    stored = [("/g/event000000001-graph.pyg", 9, 4), ("/g/event000000002-graph.pyg", 9, 4), ("/g/event000000004-graph.pyg", 0, 9)]
    listing = spark.createDataFrame([*raw, *stored, raw[0]], "path string, size_bytes long, modified_at long")
    assert {(r.event_id, r.split, r.reason) for r in outdated_graphs(listing).collect()} == {
        (1, "train", "stale"), (3, "train", "missing"), (4, "train", "missing")}


def test_merged_maps_never_narrow_and_commute(spark, tiny):
    given, learned = common.module_map(spark, tiny), graph.learn_module_map(spark, tiny).cache()
    merged = merge_module_maps(given, learned)
    assert merged.exceptAll(merge_module_maps(learned, given)).isEmpty()
    key = ["module1", "module2", "module3"]
    narrow = given.alias("g").join(merged.alias("m"), key).where("m.z0_12_min > g.z0_12_min or m.z0_12_max < g.z0_12_max")
    assert narrow.isEmpty() and merged.count() == given.select(key).union(learned.select(key)).distinct().count()
    learned.unpersist()


@pytest.mark.parametrize("job", ["efficiency_rz", "edge_purity_by_region"])
def test_measures_build_the_nodes_once(spark, tiny, monkeypatch, job):
    built, nodes = [], common.nodes
    monkeypatch.setattr(common, "nodes", lambda *where: built.append(where) or nodes(*where))
    plan = getattr(evaluation, job)(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert len(built) == 1
    # Only nodes have an azimuth, and they are read from where they were stored.
    assert "ATAN2" not in plan


def test_region_counts_add_up(spark, tiny):
    total = lambda df, *names: df.agg(*(F.sum(n) for n in names)).first()
    regions = evaluation.edge_purity_by_region(spark, tiny)
    kept, target = total(regions, "n_kept", "n_kept_true"), total(regions, "n_target", "n_found")
    assert kept == total(evaluation.purity_rz(spark, tiny), "n_kept", "n_true")
    assert target == total(evaluation.efficiency_rz(spark, tiny), "n_true", "n_found")
    assert regions.where("region_lo > region_hi or (region_lo is null and region_hi is not null)").isEmpty()
