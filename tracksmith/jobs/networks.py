"""Jobs running the embedding, filter and interaction networks and the radius graphs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.functions.dense import load_weights
from tracksmith.jobs import common
from tracksmith.operators import layers as nn
from tracksmith.operators import networks as nets
from tracksmith.operators import neighbours
from tracksmith.operators.edges import kept
from tracksmith.operators.module_map import NODE_GEOMETRY, module_map_doublets
from tracksmith.session import cut_lineage
from tracksmith.sources import tables

# Radius and neighbour limit of the embedding-space graph, and the filter cut.
EMBEDDING_RADIUS = 0.1
EMBEDDING_K = 1000
FILTER_CUT = 0.1
# Radius and limit of the stand-in radius graph over hit positions / 1000.
HIT_RADIUS = 0.02
HIT_K = 1000
#: Layers (kind, values in, values out) of a filter network of full size.
FILTER_STACK = [layer for a, b in ((37, 256), (256, 512), (512, 1024))
                for layer in ((nn.CONVOLUTION, a, b), (nn.NORMALISATION, b, b), (nn.RECTIFIER, b, b))]


def weights(spark: SparkSession, data_dir: str, model: str):
    return load_weights(tables.read_table(spark, data_dir, "model_params"), model)


def candidates(spark: SparkSession, data_dir: str, nodes: DataFrame, narrow: bool = False) -> DataFrame:
    return module_map_doublets(nodes, common.module_map(spark, data_dir), narrow)


def layer_norm_relu_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer norm then ReLU of every node's scaled (r, phi, z)."""
    return nets.layer_norm_relu_features(common.nodes(spark, data_dir))


def neighbour_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled features of each node's in-neighbours in the module-map graph."""
    nodes = common.nodes(spark, data_dir)
    return nets.neighbour_mean_features(nodes, candidates(spark, data_dir, nodes))


def sage_conv_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """First graph convolution of the filter network over the module-map graph."""
    nodes = common.nodes(spark, data_dir)
    return nets.sage_conv_layer(nodes, candidates(spark, data_dir, nodes), weights(spark, data_dir, "filter"))


def embed_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length embedding of every hit."""
    return nets.embed_hits(common.nodes(spark, data_dir), weights(spark, data_dir, "embedding"))


def radius_neighbour_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour edges within radius 0.02 of the hit positions / 1000, at most 1000 per hit."""
    pts = neighbours.hit_points(common.nodes(spark, data_dir))
    return neighbours.radius_neighbour_edges(pts, 3, HIT_RADIUS, HIT_K)


def approx_radius_neighbour_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs within radius 0.02 of the hit positions / 1000, each found once."""
    pts = neighbours.hit_points(common.nodes(spark, data_dir))
    return neighbours.all_radius_pairs(pts, 3, HIT_RADIUS)


def embedding_points(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    w = weights(spark, data_dir, "embedding")
    e = cut_lineage(nets.embed_hits(nodes, w))
    width = w["layer1.weight"].shape[1]
    pts = e.where(F.col("embedding").isNotNull()).join(nodes.select("event_id", "hit_id", "r2"), ["event_id", "hit_id"])
    return pts.select("event_id", "hit_id", "r2", *[F.col("embedding")[i].alias(f"v{i}") for i in range(width)]), width


def embedding_graph(spark: SparkSession, data_dir: str, nodes: DataFrame) -> DataFrame:
    pts, width = embedding_points(spark, data_dir, nodes)
    return neighbours.radius_neighbour_edges(pts, width, EMBEDDING_RADIUS, EMBEDDING_K)


def filtered_embedding_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding-graph edges (event_id, src, dst, distance, score) that the graph filter network scores above 0.1."""
    nodes = cut_lineage(common.nodes(spark, data_dir).select("event_id", "hit_id", "r", "phi", "z", "r2"))
    w = weights(spark, data_dir, "filter")
    # Large events are scored in another way; apart, no event's edges are found twice.
    scored = [nets.filter_edge_scores(part, embedding_graph(spark, data_dir, part), w, ["distance"])
              for part in nn.events_by_size(nodes, nn.WHOLE_EVENT_HITS) if part is not None]
    return reduce(DataFrame.unionByName, scored).where(kept("score", FILTER_CUT))


def filter_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embedding-graph edges scored by the graph filter network, keeping those above 0.1."""
    return filtered_embedding_graph(spark, data_dir).drop("distance")


def embedding_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed hits, link embedding-space neighbours, then filter the edges with the filter network."""
    return filtered_embedding_graph(spark, data_dir)


def mlp_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module-map candidate edges scored from their two end nodes alone."""
    nodes = common.nodes(spark, data_dir)
    return nets.mlp_edge_scores(nodes, candidates(spark, data_dir, nodes), weights(spark, data_dir, "filter"))


def interaction_gnn_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module-map candidate edges scored by the interaction network."""
    nodes = common.nodes(spark, data_dir)
    return nets.interaction_gnn_scores(nodes, candidates(spark, data_dir, nodes),
                                       weights(spark, data_dir, "interaction_gnn"))


def interaction_gnn_v1_edge_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Module-map candidate edges scored by the earlier interaction network without edge geometry."""
    nodes = common.nodes(spark, data_dir)
    return nets.interaction_gnn_scores(nodes, candidates(spark, data_dir, nodes),
                                       weights(spark, data_dir, "interaction_gnn"), with_edge_features=False)


def stand_in_weights(stack: Sequence[tuple[str, int, int]]) -> dict[str, np.ndarray]:
    """Fixed weights for a stack of layers: sin(i * j) and cos(i * j) over the root of the inputs, i and j from 1."""
    out = {}
    for place, (kind, inputs, outputs) in enumerate(stack):
        angles = np.outer(np.arange(1, inputs + 1), np.arange(1, outputs + 1))
        for tensor, wave in zip(nn.TENSORS.get(kind, ()), (np.sin, np.cos)):
            out[f"{place}.{tensor}"] = wave(angles) / math.sqrt(inputs)
    return out


def layer_list_edge_scores(spark: SparkSession, data_dir: str, stack: Sequence[tuple[str, int, int]] = FILTER_STACK) -> DataFrame:
    """Module-map candidate edges scored by a filter network whose layers are given as data.

    Inputs and weights follow fixed rules, so the job shows what a network of
    this size costs and gives the same scores everywhere.  Input k of a node is
    cos(k * v), with r / 1000, phi / pi and z / 1000 as v in turn.
    """
    layers = nn.layers_of(stack, stand_in_weights(stack))
    n_inputs = stack[0][1] if stack else 3
    width = nn.check_layers(layers, n_inputs)
    nodes = cut_lineage(common.nodes(spark, data_dir).select("event_id", *NODE_GEOMETRY))
    values = [F.col("r") / 1000, F.col("phi") / math.pi, F.col("z") / 1000]
    inputs = nodes.select("event_id", "hit_id", *[F.cos(values[(k - 1) % 3] * k).alias(f"h{k}") for k in range(1, n_inputs + 1)])
    head = np.sin(np.arange(1, 2 * width + 1)) / math.sqrt(2 * width)
    return nn.score_edges(inputs, [f"h{k}" for k in range(1, n_inputs + 1)], candidates(spark, data_dir, nodes, narrow=True), layers, head)
