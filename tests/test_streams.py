"""Streams deliver each event once and count each log row once, across restarts.

The tests copy table rows into several files of a watched folder, as
deliveries land, and restart the streams between deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import diff, duckdb_views
from tracksmith.jobs import service_sql, streams
from tracksmith.sources.tables import read_table
from tracksmith.streaming import latency
from tracksmith.streaming import requests as request_stream


def _stream(spark, folder, name, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", f"{name}*.parquet").parquet(folder))


def _land(df, folder, name, part):
    """Write ``df`` as one new delivery file ``<name>-<part>.parquet`` in ``folder``."""
    tmp = os.path.join(folder, "_staging", str(part))
    df.coalesce(1).write.parquet(tmp)
    (f,) = [x for x in os.listdir(tmp) if x.endswith(".parquet")]
    os.rename(os.path.join(tmp, f), os.path.join(folder, f"{name}-{part}.parquet"))


def test_latency_windows_count_late_and_repeated_rows_once(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.01")
    log = read_table(spark, src, "request_log")
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    os.makedirs(inbox)
    # Deliver the log in three parts that split requests across files, then repeat a part.
    parts = [log.where(F.pmod(F.hash("request_id", "stage"), F.lit(3)) == k) for k in range(3)]
    for k, part in enumerate(parts):
        _land(part, inbox, "request_log", k)
        request_stream.run_to_end(latency.start_request_states(_stream(spark, inbox, "request_log", log.schema), out))
    _land(parts[0], inbox, "request_log", 3)
    request_stream.run_to_end(latency.start_request_states(_stream(spark, inbox, "request_log", log.schema), out))
    got = latency.hourly_latency(latency.latest_states(spark, out))
    _, _, only_spark, only_sql = diff(got, duckdb_views(src), service_sql.STREAM_LATENCY_WINDOWS_SQL)
    assert not only_spark and not only_sql


def test_many_small_files_are_one_micro_batch(spark, data_root, scratch_dir):
    src = os.path.join(data_root, "sf0.01")
    inbox, out = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out")
    read_table(spark, src, "request_log").repartition(6).write.parquet(f"{inbox}/request_log.parquet")
    request_stream.run_to_end(latency.start_request_states(streams.table_stream(spark, inbox, "request_log"), out))
    assert [d for d in os.listdir(f"{out}/states") if d.startswith("batch_id=")] == ["batch_id=0"]
    _, _, only_spark, only_sql = diff(latency.hourly_latency(latency.latest_states(spark, out)), duckdb_views(src), service_sql.STREAM_LATENCY_WINDOWS_SQL)
    assert not only_spark and not only_sql


def test_requests_in_many_files_are_answered_together(spark, scratch_dir):
    """Every answer sends the module map to all tasks, so their number must not follow that of the files."""
    inbox, out, answers = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "out"), []
    # Made-up events of one hit and no particle.
    events = spark.range(6, numPartitions=1).selectExpr(
        "id AS event_id", "timestamp '2026-03-02' AS sent_at", "timestamp '2026-03-02' AS arrived_at",
        "named_struct('content', array_repeat(1D, 20), 'shape', array(1L, 20L)) AS features_hits",
        "named_struct('content', array_repeat(1D, 0), 'shape', array(0L, 15L)) AS features_particles")
    events.write.option("maxRecordsPerFile", 1).parquet(f"{inbox}/requests.parquet")

    def answer(hits, particles):
        answers.append(hits)
        return hits.selectExpr("event_id", "0 AS pos", "int(hit_id) AS hit_id", "1 AS track_id")

    for _ in range(2):
        request_stream.run_to_end(
            request_stream.start_reconstruction(streams.table_stream(spark, inbox, "requests"), out, answer))
    assert len(spark.read.parquet(f"{inbox}/requests.parquet").inputFiles()) == 6
    assert len(answers) == 1
    responses = request_stream.read_events(spark, f"{out}/responses", streams.RESPONSE_SCHEMA)
    assert sorted(map(tuple, responses.collect())) == [(e, 0, 1, 1) for e in range(6)]
