"""Hourly service latency from the request log read as a stream.

Log rows of one request arrive in any order and any number of micro-batches
apart, some of them twice.  A streaming aggregation keyed by
(concurrency, request_id) keeps, per request, the latency of each stage and
the time of its compute_infer row; maxima absorb repeated rows, so a copy
never counts twice and a late row simply completes its request.  In update
mode each micro-batch emits the requests it changed; they are written under
their micro-batch id (overwritten on replay), and the hourly windows are
computed from the latest version of every request.  No row is ever dropped
for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracksmith.schemas import SERVICE_STAGES

KEYS = ["concurrency", "request_id"]


def request_states(log: DataFrame) -> DataFrame:
    """Per (concurrency, request_id): each stage's latency and the compute_infer time.

    Works on batch and streaming DataFrames alike; every aggregate is a
    maximum, so identical rows and copies leave it unchanged.
    """
    return log.groupBy(*KEYS).agg(
        F.max(F.when(F.col("stage") == "compute_infer", F.col("ts"))).alias("infer_ts"),
        *[F.max(F.when(F.col("stage") == s, F.col("latency_us"))).alias(s) for s in SERVICE_STAGES],
    )


def start_request_states(log: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Stream ``log`` into versions of request states under ``out_dir``/states."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/states"))

    return (request_states(log).writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def latest_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every request's state."""
    states = spark.read.parquet(f"{out_dir}/states")
    newest = Window.partitionBy(*KEYS).orderBy(F.col("batch_id").desc())
    return states.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).drop("_v", "batch_id")


def hourly_latency(states: DataFrame) -> DataFrame:
    """(window_start, concurrency, n_requests, mean_latency_us) over complete requests.

    A request is complete when all seven stages have a latency; it falls in
    the UTC hour of its compute_infer row.
    """
    complete = F.lit(True)
    for s in SERVICE_STAGES:
        complete = complete & F.col(s).isNotNull()
    total = sum((F.col(s) for s in SERVICE_STAGES[1:]), F.col(SERVICE_STAGES[0]))
    done = states.where(complete).select(
        F.date_trunc("hour", F.col("infer_ts")).cast("timestamp").alias("window_start"), "concurrency", total.alias("_lat"))
    return done.groupBy("window_start", "concurrency").agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg("_lat").alias("mean_latency_us"))
