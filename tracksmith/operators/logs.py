"""Load-test reports of the inference service from its request and device logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracksmith.operators.broadcast import broadcast_if_bounded
from tracksmith.schemas import SERVICE_STAGES

# Latency percentiles of the load-test report, in percent.
PERCENTILES = [50, 90, 95, 99]
# Device metrics of the report and the statistic taken of each.
DEVICE_METRICS = {
    "gpu_utilization": ("avg_utilization", F.avg),
    "gpu_power_usage": ("avg_power_w", F.avg),
    "gpu_memory_used": ("max_memory_used", F.max),
    "gpu_memory_total": ("max_memory_total", F.max),
}


def request_latencies(log: DataFrame) -> DataFrame:
    """One row per (concurrency, request_id): stage latencies, completeness and total latency.

    Identical log rows count once.  A request is complete when all seven
    stages have a latency; its latency is their sum.
    """
    rows = log.distinct()
    ok = F.col("stage").isin(*SERVICE_STAGES) & F.col("latency_us").isNotNull()
    per = rows.groupBy("concurrency", "request_id").agg(
        F.count_distinct(F.when(ok, F.col("stage"))).alias("_n_ok"),
        F.min("ts").alias("_ts_min"), F.max("ts").alias("_ts_max"),
        F.max(F.when(F.col("stage") == "compute_infer", F.col("ts"))).alias("infer_ts"),
        *[F.max(F.when(F.col("stage") == s, F.col("latency_us"))).alias(s) for s in SERVICE_STAGES],
    )
    per = per.withColumn("complete", F.col("_n_ok") == len(SERVICE_STAGES))
    total = sum((F.col(s) for s in SERVICE_STAGES[1:]), F.col(SERVICE_STAGES[0]))
    return per.withColumn("latency_us", F.when(F.col("complete"), total))


def _level_summary(per: DataFrame) -> DataFrame:
    seconds = (F.unix_micros(F.max("_ts_max").cast("timestamp"))
               - F.unix_micros(F.min("_ts_min").cast("timestamp"))) / 1e6
    return per.groupBy("concurrency").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.col("complete")).alias("n_failed"),
        F.count_if("complete").alias("_n_complete"),
        seconds.alias("_span_s"),
        *[F.avg(F.when(F.col("complete"), F.col(s))).alias(f"avg_{s}_us") for s in SERVICE_STAGES],
    )


def exact_percentiles(values: DataFrame, group: str, value: str, pcts: list[int],
                      buckets: int = 256, accuracy: int = 10000) -> DataFrame:
    """Per ``group``: for each p in ``pcts``, the smallest value with at least p% of the group's values at or below it.

    Returns (group, p{p}_us ...).  No group is ever sorted in one task:
    approximate quantiles split each group's values into ``buckets`` ranges;
    exact counts per range give each range's first rank; each wanted rank
    falls into one range, and only that range's distinct values are ordered
    to find it.  The approximation only decides where ranges begin, so the
    answer is exact whatever its error.
    """
    v = values.select(group, value).where(F.col(value).isNotNull())
    if buckets > 1:
        qs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
        bounds = v.groupBy(group).agg(F.percentile_approx(value, qs, accuracy).alias("_bounds"))
        bucketed = v.join(broadcast_if_bounded(bounds), group).withColumn(
            "_b", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    else:
        bucketed = v.withColumn("_b", F.lit(0))
    counts = bucketed.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    lower = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    counts = counts.select(group, "_b", "_c", F.coalesce(F.sum("_c").over(lower), F.lit(0)).alias("_start"),
                           F.sum("_c").over(whole).alias("_n"))
    wanted = counts.select(group, "_b", "_c", "_start", F.explode(F.array(
        *[F.struct(F.lit(p).alias("p"), F.greatest(F.lit(1), F.expr(f"({p} * _n + 99) div 100")).alias("k"))
          for p in pcts])).alias("_w"))
    wanted = wanted.where((F.col("_w.k") > F.col("_start")) & (F.col("_w.k") <= F.col("_start") + F.col("_c")))
    wanted = wanted.select(group, "_b", F.col("_w.p").alias("p"), (F.col("_w.k") - F.col("_start")).alias("_k"))
    distinct = (bucketed.join(broadcast_if_bounded(wanted.select(group, "_b").distinct()), [group, "_b"])
                .groupBy(group, "_b", value).agg(F.count(F.lit(1)).alias("_m")))
    upto = Window.partitionBy(group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = distinct.withColumn("_cum", F.sum("_m").over(upto)).join(wanted, [group, "_b"])
    picked = ranked.where(F.col("_cum") >= F.col("_k")).groupBy(group, "p").agg(F.min(value).alias("_v"))
    return picked.groupBy(group).pivot("p", pcts).agg(F.first("_v")).select(
        group, *[F.col(str(p)).alias(f"p{p}_us") for p in pcts])


def latency_report(log: DataFrame) -> DataFrame:
    """Per concurrency: requests, failures, throughput, mean stage times and exact percentiles."""
    per = request_latencies(log)
    summary = _level_summary(per)
    picks = exact_percentiles(per.where("complete"), "concurrency", "latency_us", PERCENTILES)
    out = summary.join(picks, "concurrency", "left")
    throughput = F.try_divide(F.col("_n_complete").cast("double"), F.nullif(F.col("_span_s"), F.lit(0.0)))
    return out.select(
        F.col("concurrency").cast("int"), "n_requests", "n_failed", throughput.alias("throughput"),
        *[f"avg_{s}_us" for s in SERVICE_STAGES], *[f"p{p}_us" for p in PERCENTILES])


def latency_report_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`latency_report`'s counts and percentiles, with percentiles from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per level and merges partial
    summaries across tasks, so no level's latencies meet in one task; its rank
    error is at most n / ``accuracy``.
    """
    per = request_latencies(log)
    qs = F.array(*[F.lit(p / 100.0) for p in PERCENTILES])
    g = per.groupBy("concurrency").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(~F.col("complete")).alias("n_failed"),
        F.percentile_approx(F.when(F.col("complete"), F.col("latency_us")), qs, accuracy).alias("_q"))
    return g.select(F.col("concurrency").cast("int"), "n_requests", "n_failed",
                    *[F.col("_q")[i].alias(f"p{p}_us") for i, p in enumerate(PERCENTILES)])


def device_readings(samples: DataFrame) -> DataFrame:
    """(ts, server, metric, device, value) from packed ``<device>:<value>;`` cells."""
    rows = samples.distinct()
    e = rows.select("ts", "server", "metric", F.explode(F.split("reading", ";")).alias("_e"))
    pos = F.instr("_e", ":")
    e = e.where(pos > 0).select(
        "ts", "server", "metric",
        F.trim(F.expr("substring(_e, 1, instr(_e, ':') - 1)")).alias("device"),
        F.trim(F.expr("substring(_e, instr(_e, ':') + 1)")).alias("_v"))
    e = e.where((F.length("device") > 0) & (F.length("_v") > 0))
    return e.select("ts", "server", "metric", "device", F.col("_v").try_cast("double").alias("value"))


def device_report(samples: DataFrame) -> DataFrame:
    """Per device: mean utilisation and power, peak used and total memory, number of samples."""
    r = device_readings(samples)
    aggs = [fn(F.when(F.col("metric") == m, F.col("value"))).alias(name) for m, (name, fn) in DEVICE_METRICS.items()]
    aggs.append(F.count(F.when(F.col("metric") == "gpu_utilization", F.col("value"))).alias("n_samples"))
    return r.groupBy("device").agg(*aggs)
