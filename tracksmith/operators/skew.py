"""Spreading hot join keys over many tasks.

A key that holds a large share of one side of a join (a noisy sensor module
holding a tenth of an event's hits, say) would put all of its rows, and all
the pairs they form, into one task.  Rows of such keys on the heavy side are
split into ``buckets`` salted sub-keys, and the rows of the same keys on the
other side are repeated once per bucket, so every pair is still formed
exactly once but by ``buckets`` tasks.  Keys below the threshold get salt 0
and join as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
DEFAULT_HOT_ROWS = 50_000
DEFAULT_BUCKETS = 32
# A key is hot only above this share of all rows, so there are never more than 10,000 of them.
HOT_SHARE = 1e-4


def hot_keys(heavy: DataFrame, keys: list[str], threshold: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """All keys with more than ``threshold`` rows and more than HOT_SHARE of the rows.

    The count is an aggregation with map-side partial counts, so it costs one
    small shuffle.  Fewer than 1 / HOT_SHARE keys can hold such a share each,
    so the result is safe to broadcast at any size of the input.
    """
    counts = heavy.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    share = counts.agg(F.coalesce(F.sum("_n"), F.lit(0)) * HOT_SHARE).scalar()
    return counts.where((F.col("_n") > threshold) & (F.col("_n") > share)).select(*keys, F.lit(True).alias("_hot"))


def salt_join_sides(light: DataFrame, heavy: DataFrame, keys: list[str], row_id: str,
                    light_keys: list[str] | None = None, threshold: int = DEFAULT_HOT_ROWS,
                    buckets: int = DEFAULT_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join on ``keys``.

    ``heavy`` rows of a hot key get a salt from a hash of ``row_id``; ``light``
    rows of a hot key are repeated for every salt.  ``light_keys`` names the
    light side's key columns when they differ from ``keys``.  Join on the keys
    plus ``_salt`` afterwards.
    """
    light_keys = light_keys or keys
    hot = F.broadcast(hot_keys(heavy, keys, threshold))
    h = heavy.join(hot, keys, "left").withColumn(
        SALT, F.when(F.col("_hot"), F.pmod(F.xxhash64(row_id), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    hot_l = hot.select(*[F.col(k).alias(lk) for k, lk in zip(keys, light_keys)], "_hot")
    all_salts = F.sequence(F.lit(0), F.lit(buckets - 1))
    lt = light.join(hot_l, light_keys, "left").withColumn(
        SALT, F.explode(F.when(F.col("_hot"), all_salts).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return lt, h


def crowded_keys(counts: DataFrame, keys: list[str], threshold: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """(keys, spread_left, spread_right) of the keys that are hot on either side of a join.

    ``counts`` holds rows (keys, n_left, n_right), several per key allowed, that
    add up to each side's row counts.  As in :func:`hot_keys`, the result is
    bounded by each key's share of all rows.
    """
    per_key = counts.groupBy(*keys).agg(F.sum("n_left").alias("_l"), F.sum("n_right").alias("_r"))
    share = counts.agg(F.coalesce(F.sum("n_left") + F.sum("n_right"), F.lit(0)) * HOT_SHARE).scalar()
    limit = F.greatest(F.lit(threshold), share)
    return per_key.select(*keys, (F.col("_l") > limit).alias("spread_left"), (F.col("_r") > limit).alias("spread_right")).where(
        "spread_left or spread_right")


def salt_side(df: DataFrame, crowded: DataFrame, keys: list[str], row_id: str, side: str,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One side (``left`` or ``right``) of a join with the columns ``salt_left`` and ``salt_right`` to join on.

    Rows of a key that is crowded on this side are dealt over the buckets of
    this side's salt; where the other side is crowded, they are repeated for
    each of its buckets.  Every pair still meets exactly once.
    """
    other = "right" if side == "left" else "left"
    hot = F.broadcast(crowded.toDF(*keys, "spread_left", "spread_right"))
    own = F.when(F.col(f"spread_{side}"), F.pmod(F.xxhash64(row_id), F.lit(buckets))).otherwise(0).cast("int")
    every = F.when(F.col(f"spread_{other}"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return (df.join(hot, keys, "left").withColumn(f"salt_{side}", own).withColumn(f"salt_{other}", F.explode(every))
            .drop("spread_left", "spread_right"))
