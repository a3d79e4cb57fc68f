"""The request stream: packed events arriving at the inference service.

Each micro-batch is handled by ``foreachBatch`` as an ordinary batch job.
Results are written to tables partitioned by ``event_id`` with dynamic
partition overwrite, so writing an event replaces exactly that event's
partition.  Deliveries of one event carry the same payload, which makes
every write idempotent: a second delivery in a later micro-batch, or a
micro-batch replayed after a restart from the checkpoint, rewrites the same
rows, and every event ends up in the tables once.  The stream itself keeps
no state, so nothing grows with the number of events seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tracksmith import schemas
from tracksmith.plans.isolation import failing_events
from tracksmith.sources.requests import answer_error, earliest_deliveries, request_error, unpack_deliveries

UNPACKED_HIT_SCHEMA = T.StructType(
    [T.StructField("event_id", T.LongType()), T.StructField("row_index", T.LongType())]
    + [T.StructField(n, t) for n, t in schemas.HIT_COLUMNS])
ERROR_SCHEMA = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("error", T.StringType())])


def write_events(df: DataFrame, path: str) -> None:
    """Replace, in the table at ``path``, the partitions of the events present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_id").parquet(path))


def read_events(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`write_events`, in ``schema``'s column order (empty if never written)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())


def split_batch(batch: DataFrame, error: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(deliveries that decode, errors, cached rows) of one micro-batch: one row per event in the first two.

    ``error`` says why a delivery is set aside.  The caller releases the cached rows when the batch is written.
    """
    d = earliest_deliveries(batch).withColumn("error", error)
    d = d.persist()
    return d.where(F.col("error").isNull()).drop("error"), d.where(F.col("error").isNotNull()).select(
        "event_id", "error"), d


def ingest_batch(batch: DataFrame, hits_path: str, errors_path: str) -> None:
    """Decode one micro-batch of deliveries into the hit table and the errors table."""
    good, errors, cached = split_batch(batch, request_error())
    hits, _ = unpack_deliveries(good)
    write_events(errors, errors_path)
    write_events(hits.select(*UNPACKED_HIT_SCHEMA.fieldNames()), hits_path)
    cached.unpersist()


def start_request_ingest(requests: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ingesting a stream of deliveries into ``out_dir``/hits and ``out_dir``/errors.

    ``requests`` is a streaming DataFrame with the requests layout; progress is
    checkpointed under ``out_dir``/checkpoint, so a restarted query resumes
    where the stopped one ended.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, f"{out_dir}/hits", f"{out_dir}/errors")

    return _start(requests, handle, f"{out_dir}/checkpoint", trigger)


def start_reconstruction(requests: DataFrame, out_dir: str,
                         answer: Callable[[DataFrame, DataFrame], DataFrame],
                         trigger: dict | None = None) -> StreamingQuery:
    """Start answering a stream of deliveries with tracks.

    ``answer(hits, particles)`` turns decoded hit and particle rows of many
    events into service responses (event_id, pos, hit_id, track_id).  Events
    that cannot be decoded never reach it, and where it fails, the events are
    answered in ever smaller parts, so a bad event fails alone; both kinds go to
    the errors table.  Responses and errors are written per event under ``out_dir``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        def respond(deliveries: DataFrame, _: str) -> None:
            hits, particles = unpack_deliveries(deliveries)
            write_events(answer(hits.drop("row_index"), particles.drop("row_index")), f"{out_dir}/responses")

        good, errors, cached = split_batch(batch, answer_error())
        write_events(errors.unionByName(failing_events(good, respond)), f"{out_dir}/errors")
        cached.unpersist()

    return _start(requests, handle, f"{out_dir}/checkpoint", trigger)


def _start(stream: DataFrame, handle, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
