"""Jobs over the saved REST responses and termination export files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from peoplemart.operators import catalog, feeds, malformed, responses
from peoplemart.session import load_time
from peoplemart.sources.tables import read_source


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def catalog_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_profile(_read(spark, source_dir, "catalog_listing"),
                                   _read(spark, source_dir, "catalog_details"))


def catalog_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_type_counts(catalog_profile(spark, source_dir))


def catalog_type_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_type_means(catalog_profile(spark, source_dir))


def catalog_top_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_top_moves(catalog_profile(spark, source_dir))


def catalog_first_listed(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_first_listed(_read(spark, source_dir, "catalog_listing"))


def catalog_ability_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_ability_counts(_read(spark, source_dir, "catalog_listing"),
                                          _read(spark, source_dir, "catalog_details"))


def latest_catalog_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.latest_catalog_details(_read(spark, source_dir, "catalog_details"))


def country_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.country_names(_read(spark, source_dir, "country_snapshots"))


def country_latest_population(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.country_latest_population(_read(spark, source_dir, "country_snapshots"))


def character_episode_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.character_episode_counts(_read(spark, source_dir, "character_pages"))


def paging_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.paging_coverage(_read(spark, source_dir, "character_pages"))


def episode_cast_size(spark: SparkSession, source_dir: str) -> DataFrame:
    return responses.episode_cast_size(_read(spark, source_dir, "character_pages"))


def termination_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.termination_feed_records(_read(spark, source_dir, "termination_feeds")).drop(
        "received_at")


def malformed_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return malformed.malformed_payloads(
        {name: _read(spark, source_dir, name) for name in malformed.EXPECTED_KIND})


def flattened_termination_feeds(spark: SparkSession, source_dir: str,
                                at: dt.datetime | None = None) -> DataFrame:
    """The rows a load of every saved export would write, stamped ``at`` (not stored)."""
    return feeds.ingest_termination_feeds(_read(spark, source_dir, "termination_feeds"), load_time(at))
