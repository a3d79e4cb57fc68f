"""Reference SQL of the service, file-listing and load-test jobs in :mod:`tracksmith.jobs.service`."""

from __future__ import annotations

from tracksmith import schemas
from tracksmith.jobs.sql_views import PARTICLES_MERGED, VALID_HITS, with_

PAIRS = r"""named AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM event_files WHERE size_bytes > 0
),
counted AS (
    SELECT path, CAST(regexp_extract(name, '^event([0-9]{9})-(truth|particles)\.csv$', 1) AS BIGINT) AS event_id,
           regexp_extract(name, '^event([0-9]{9})-(truth|particles)\.csv$', 2) AS kind
    FROM named WHERE regexp_full_match(name, 'event[0-9]{9}-(truth|particles)\.csv')
),
by_event AS (
    SELECT event_id, min(path) FILTER (WHERE kind = 'truth') AS truth_path,
           min(path) FILTER (WHERE kind = 'particles') AS particles_path
    FROM counted GROUP BY event_id
),
pairs AS (
    SELECT event_id, regexp_extract(coalesce(truth_path, particles_path), '([^/]+)/[^/]*$', 1) AS split,
           truth_path, particles_path, truth_path IS NOT NULL AND particles_path IS NOT NULL AS paired
    FROM by_event
)"""

PAIR_EVENT_FILES_SQL = with_(PAIRS) + "SELECT * FROM pairs"

SELECT_SPLIT_SQL = with_(PAIRS) + """
SELECT split, event_id, CAST(rank AS INTEGER) AS rank FROM (
    SELECT split, event_id, row_number() OVER (PARTITION BY split ORDER BY event_id) AS rank
    FROM pairs WHERE paired)
WHERE rank <= 1
"""

# Earliest delivery of every event and the checks its hit matrix must pass.
_DELIVERIES = """deliveries AS (
    SELECT event_id, arg_min(features_hits, arrived_at) AS fh, arg_min(features_particles, arrived_at) AS fp
    FROM requests GROUP BY event_id
),
checked AS (
    SELECT *,
        coalesce(len(fh.shape) = 2 AND fh.shape[2] = 20 AND fh.shape[1] >= 0
                 AND fh.shape[1] * 20 = len(fh.content), false) AS hits_shape_ok,
        coalesce(len(fp.shape) = 2 AND fp.shape[2] = 15 AND fp.shape[1] >= 0
                 AND fp.shape[1] * 15 = len(fp.content), false) AS particles_shape_ok
    FROM deliveries
),
flags AS (
    SELECT *,
        hits_shape_ok AND coalesce(list_bool_or(list_transform(range(0, CAST(fh.shape[1] AS BIGINT)),
            lambda i: NOT coalesce(fh.content[i * 20 + 1] IN (0.0, 1.0), false))), false) AS bad_hardware,
        hits_shape_ok AND coalesce(list_bool_or(list_transform(range(0, CAST(fh.shape[1] AS BIGINT)),
            lambda i: coalesce(isnan(fh.content[i * 20 + 8]), true))), false) AS bad_hit_id
    FROM checked
)"""

QUARANTINE_BAD_REQUESTS_SQL = with_(_DELIVERIES) + """
SELECT event_id, error FROM (
    SELECT event_id,
           CASE WHEN NOT (hits_shape_ok AND particles_shape_ok) THEN 'shape_mismatch'
                WHEN bad_hardware THEN 'bad_hardware'
                WHEN bad_hit_id THEN 'bad_hit_id' END AS error
    FROM flags)
WHERE error IS NOT NULL
"""


def _decoded(k: int, name: str, dtype) -> str:
    v = f"fh.content[i * 20 + {k + 1}]"
    if name == "hardware":
        return f"CASE WHEN {v} = 0 THEN 'PIXEL' WHEN {v} = 1 THEN 'STRIP' END AS hardware"
    clean = f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"
    if dtype == schemas.L:
        return f"CAST(trunc({clean}) AS BIGINT) AS {name}"
    return f"{clean} AS {name}"


UNPACK_REQUEST_HITS_SQL = with_(_DELIVERIES) + f"""
SELECT event_id, i AS row_index,
       {", ".join(_decoded(k, n, t) for k, (n, t) in enumerate(schemas.HIT_COLUMNS))}
FROM flags, range(0, CAST(fh.shape[1] AS BIGINT)) r(i)
WHERE hits_shape_ok AND NOT bad_hardware AND NOT bad_hit_id
"""


def _coded(name: str) -> str:
    if name == "hardware":
        return "CASE hardware WHEN 'PIXEL' THEN 0.0 WHEN 'STRIP' THEN 1.0 END"
    return f"coalesce(CAST({name} AS DOUBLE), 'nan'::DOUBLE)"


_HIT_NAMES = [n for n, _ in schemas.HIT_COLUMNS]
_REST = [n for n in _HIT_NAMES if n not in ("hit_id", "particle_id")]
_PARTICLE_NAMES = ["eta_particle" if n == "eta" else n for n, _ in schemas.PARTICLE_COLUMNS]

EXPORT_REQUESTS_JSON_SQL = with_(VALID_HITS, PARTICLES_MERGED) + f""",
h AS (
    SELECT event_id, count(*) AS n,
           flatten(list([{", ".join(_coded(n) for n in _HIT_NAMES)}]
                        ORDER BY hit_id, particle_id, {", ".join(_coded(n) for n in _REST)})) AS content
    FROM valid_hits GROUP BY event_id
),
p AS (
    SELECT event_id, count(*) AS m,
           flatten(list([{", ".join(_coded(n) for n in _PARTICLE_NAMES)}] ORDER BY particle_id)) AS content
    FROM particles_merged GROUP BY event_id
)
SELECT h.event_id,
       {{'content': h.content, 'shape': [h.n, 20]}} AS features_hits,
       {{'content': coalesce(p.content, []::DOUBLE[]), 'shape': [coalesce(p.m, 0), 15]}} AS features_particles
FROM h LEFT JOIN p USING (event_id)
"""

_STAGES = schemas.SERVICE_STAGES

# One row per request: completeness, total latency and stage latencies.
REQUESTS_SUMMARY = f"""log AS (SELECT DISTINCT * FROM request_log),
per_request AS (
    SELECT concurrency, request_id,
           count(DISTINCT stage) FILTER (WHERE latency_us IS NOT NULL
                                         AND stage IN ({", ".join(f"'{s}'" for s in _STAGES)})) = 7 AS complete,
           max(ts) FILTER (WHERE stage = 'compute_infer') AS infer_ts,
           {", ".join(f"max(latency_us) FILTER (WHERE stage = '{s}') AS {s}" for s in _STAGES)}
    FROM log GROUP BY concurrency, request_id
),
latencies AS (
    SELECT *, CASE WHEN complete THEN {" + ".join(_STAGES)} END AS latency FROM per_request
)"""

LATENCY_REPORT_SQL = with_(REQUESTS_SUMMARY) + f""",
ranked AS (
    SELECT concurrency, latency, row_number() OVER (PARTITION BY concurrency ORDER BY latency) AS k,
           count(*) OVER (PARTITION BY concurrency) AS n
    FROM latencies WHERE complete
),
pct AS (
    SELECT concurrency,
           {", ".join(f"max(latency) FILTER (WHERE k = greatest(1, ({p} * n + 99) // 100)) AS p{p}_us"
                      for p in (50, 90, 95, 99))}
    FROM ranked GROUP BY concurrency
),
span AS (
    SELECT concurrency, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds FROM log GROUP BY concurrency
)
SELECT l.concurrency, count(*) AS n_requests, count(*) FILTER (WHERE NOT complete) AS n_failed,
       CASE WHEN any_value(span.seconds) > 0
            THEN count(*) FILTER (WHERE complete) / any_value(span.seconds) END AS throughput,
       {", ".join(f"avg({s}) FILTER (WHERE complete) AS avg_{s}_us" for s in _STAGES)},
       any_value(pct.p50_us) AS p50_us, any_value(pct.p90_us) AS p90_us,
       any_value(pct.p95_us) AS p95_us, any_value(pct.p99_us) AS p99_us
FROM latencies l JOIN span USING (concurrency) LEFT JOIN pct USING (concurrency)
GROUP BY l.concurrency
"""

DEVICE_REPORT_SQL = """
WITH samples AS (SELECT DISTINCT * FROM device_samples),
entries AS (SELECT metric, unnest(string_split(reading, ';')) AS entry FROM samples),
kv AS (
    SELECT metric, trim(substr(entry, 1, instr(entry, ':') - 1)) AS device,
           trim(substr(entry, instr(entry, ':') + 1)) AS value
    FROM entries WHERE instr(entry, ':') > 0
)
SELECT device,
       avg(TRY_CAST(value AS DOUBLE)) FILTER (WHERE metric = 'gpu_utilization') AS avg_utilization,
       avg(TRY_CAST(value AS DOUBLE)) FILTER (WHERE metric = 'gpu_power_usage') AS avg_power_w,
       max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE metric = 'gpu_memory_used') AS max_memory_used,
       max(TRY_CAST(value AS DOUBLE)) FILTER (WHERE metric = 'gpu_memory_total') AS max_memory_total,
       count(TRY_CAST(value AS DOUBLE)) FILTER (WHERE metric = 'gpu_utilization') AS n_samples
FROM kv WHERE device <> '' AND value <> ''
GROUP BY device
"""

STREAM_LATENCY_WINDOWS_SQL = with_(REQUESTS_SUMMARY) + """
SELECT date_trunc('hour', infer_ts) AS window_start, concurrency, count(*) AS n_requests,
       avg(latency) AS mean_latency_us
FROM latencies WHERE complete
GROUP BY ALL
"""
