"""Shared inputs of the jobs, each built lazily from the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracksmith.operators.module_map import validate_module_map
from tracksmith.operators.nodes import clean_noise_duplicates, enrich_hits, hit_geometry_features
from tracksmith.sources import tables
from tracksmith.sources.hits import merge_particle_copies, split_valid_hits


def valid_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_valid_hits(tables.read_hits(spark, data_dir))[0]


def particles(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_particle_copies(tables.read_particles(spark, data_dir))[0]


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_noise_duplicates(valid_hits(spark, data_dir))


def geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_geometry_features(valid_hits(spark, data_dir))


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_hits(valid_hits(spark, data_dir), particles(spark, data_dir))


def module_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_module_map(tables.read_module_map(spark, data_dir))[0]


def hit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct event ids of the raw hit table."""
    return tables.read_hits(spark, data_dir).select("event_id").distinct()
