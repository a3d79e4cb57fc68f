"""Hit and particle ingestion: typing, validation, quarantine and storage.

Raw hit files are dirty: hardware labels in mixed case or with blanks, missing
or non-finite coordinates, and repeated rows.  Ingestion normalises what it
can, sets aside what it cannot (with a reason) and never lets a bad row reach
reconstruction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracksmith import schemas

HIT_NAMES = ["event_id"] + [n for n, _ in schemas.HIT_COLUMNS]
PARTICLE_VALUE_NAMES = [n for n, _ in schemas.PARTICLE_COLUMNS if n != "particle_id"]


def normalised_hardware(c: str | Column = "hardware") -> Column:
    """Hardware label with blanks trimmed and letters upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def _finite(c: str) -> Column:
    v = F.col(c)
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def hit_rejection_reason() -> Column:
    """Why a raw hit row cannot be used, or NULL when it can."""
    hw = normalised_hardware()
    return (
        F.when(F.col("hardware").isNull(), F.lit("missing_hardware"))
        .when(~hw.isin(*schemas.HARDWARE_CODES), F.lit("unknown_hardware"))
        .when(~(_finite("x") & _finite("y") & _finite("z")), F.lit("non_finite_position"))
    )


def split_valid_hits(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (valid hits, quarantine) for raw hit rows.

    Valid rows get their hardware normalised and identical rows are kept once;
    the aggregation behind the de-duplication runs partially before the
    shuffle, so repeated rows never travel twice.  Rows sharing
    (event_id, hit_id) are all kept: noise copies and shared hits are resolved
    by later operators.  The quarantine holds every invalid row with its reason.
    """
    tagged = raw.withColumn("_reason", hit_rejection_reason())
    valid = (
        tagged.where(F.col("_reason").isNull())
        .withColumn("hardware", normalised_hardware())
        .select(*HIT_NAMES)
        .dropDuplicates()
    )
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        "event_id", "hit_id", F.col("_reason").alias("reason"), *[c for c in HIT_NAMES if c not in ("event_id", "hit_id")]
    )
    return valid, quarantine


def valid_hits(raw: DataFrame) -> DataFrame:
    return split_valid_hits(raw)[0]


def merge_particle_copies(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (particles, quarantine): one row per (event_id, particle_id).

    Copies of a key that differ only by NULLs are merged column by column; a
    key whose copies disagree on a non-NULL value is quarantined.  One
    aggregation with map-side partial aggregation does both.  ``eta`` is
    renamed ``eta_particle`` so it cannot clash with the hit's own eta.
    """
    aggs = []
    for c in PARTICLE_VALUE_NAMES:
        aggs += [F.min(c).alias(c), (F.min(c) != F.max(c)).alias(f"_conflict_{c}")]
    g = raw.groupBy("event_id", "particle_id").agg(*aggs)
    conflict = F.greatest(*[F.coalesce(F.col(f"_conflict_{c}"), F.lit(False)) for c in PARTICLE_VALUE_NAMES])
    g = g.withColumn("_conflict", conflict)
    out = g.where(~F.col("_conflict")).select(
        "event_id", "particle_id",
        *[F.col(c).alias("eta_particle" if c == "eta" else c) for c in PARTICLE_VALUE_NAMES],
    )
    quarantine = g.where(F.col("_conflict")).select(
        "event_id", "particle_id", F.lit("conflicting_copies").alias("reason")
    )
    return out, quarantine


def _read_event_csv(spark: SparkSession, paths: str | list[str], columns: list[tuple[str, T.DataType]],
                    kind: str) -> DataFrame:
    """Read ``event<9 digits>-<kind>.csv`` files with a declared schema, checked against each header.

    With ``enforceSchema`` off, Spark compares every file's header with the
    declared column names and fails on a file whose columns are named or
    ordered differently, instead of silently reading its values into the
    wrong columns.  ``event_id`` comes from the file name.
    """
    schema = T.StructType([T.StructField(n, t) for n, t in columns])
    df = (spark.read.option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
          .schema(schema).csv(paths))
    event = F.regexp_extract(F.col("_metadata.file_name"), rf"event(\d{{9}})-{kind}\.csv$", 1)
    return df.select(event.cast(T.LongType()).alias("event_id"), *[n for n, _ in columns])


def read_hit_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw hit rows from ``event<9 digits>-truth.csv`` files, in the typed hit layout."""
    return _read_event_csv(spark, paths, schemas.HIT_COLUMNS, "truth")


def read_particle_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw particle rows from ``event<9 digits>-particles.csv`` files, in the typed particle layout."""
    return _read_event_csv(spark, paths, schemas.PARTICLE_COLUMNS, "particles")
