"""Streaming jobs: the request stream and the request log read as streams.

Each job reads its table as a file stream, runs the query until everything
available is processed, then starts it once more from the same checkpoint,
as a restarted service would; the second run finds nothing new, so the
tables it leaves are the same.  The jobs return the tables the streams wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksmith.jobs.networks import weights
from tracksmith.jobs.reconstruction import NETWORK_CUT
from tracksmith.operators.module_map import module_map_triplets
from tracksmith.operators.networks import interaction_gnn_scores
from tracksmith.operators.tracks import flatten_tracks
from tracksmith.plans.reconstruct import build_nodes, tracks_from_scores
from tracksmith.session import new_output_dir
from tracksmith.jobs import common
from tracksmith.sources.tables import table_path
from tracksmith.streaming import latency
from tracksmith.streaming import requests as request_stream
from pyspark.sql import types as T

#: Bytes of files that one micro-batch takes; a larger file is a micro-batch of its own.
BATCH_BYTES = 2 ** 28
RESPONSE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("pos", T.IntegerType()),
    T.StructField("hit_id", T.IntegerType()), T.StructField("track_id", T.IntegerType()),
])


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Files of table ``name`` arriving in ``data_dir``, read as a stream.

    A micro-batch takes files up to a total size, so that their number, which
    may be large, does not set how often a whole batch job runs.

    A table is a single file, a folder of part files, or several of either as
    new deliveries land (``<name>-<part>.parquet``); a path pattern finds them
    all and leaves out other tables in the folder.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{data_dir}/{name}*.parquet"))


def stream_unpack_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded hit rows of every delivered event, each event once; bad events go to an errors table."""
    out = new_output_dir(spark, "stream_unpack_requests")
    for _ in range(2):
        request_stream.run_to_end(request_stream.start_request_ingest(table_stream(spark, data_dir, "requests"), out))
    return request_stream.read_events(spark, f"{out}/hits", request_stream.UNPACKED_HIT_SCHEMA)


def network_answer(spark: SparkSession, data_dir: str, cut: float = NETWORK_CUT):
    """The service's answer to decoded events: module-map triplet graph, interaction network, components."""
    module_map = common.module_map(spark, data_dir)
    w = weights(spark, data_dir, "interaction_gnn")

    def answer(hits: DataFrame, particles: DataFrame) -> DataFrame:
        nodes = build_nodes(hits, particles)
        scored = interaction_gnn_scores(nodes, module_map_triplets(nodes, module_map), w)
        return flatten_tracks(tracks_from_scores(nodes, scored, cut, first=1))

    return answer


def reconstruct_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service responses (event_id, pos, hit_id, track_id) for every good event of the request stream."""
    out = new_output_dir(spark, "reconstruct_stream")
    answer = network_answer(spark, data_dir)
    for _ in range(2):
        request_stream.run_to_end(
            request_stream.start_reconstruction(table_stream(spark, data_dir, "requests"), out, answer))
    return request_stream.read_events(spark, f"{out}/responses", RESPONSE_SCHEMA)


def stream_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean latency of complete requests per concurrency level, from the log read as a stream."""
    out = new_output_dir(spark, "stream_latency_windows")
    for _ in range(2):
        request_stream.run_to_end(latency.start_request_states(table_stream(spark, data_dir, "request_log"), out))
    return latency.hourly_latency(latency.latest_states(spark, out))
