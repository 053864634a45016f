"""Catalog profiles from a saved listing and its saved detail documents.

The listing names item urls; each url's current detail document is the
latest parsable fetch.  The choice aggregates only fetch times and ids
(map-side combined), and only the chosen document per url is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplemart.functions.json import array_length_or_zero, first_element, is_json_object
from peoplemart.sources.payloads import explode_positions, parse_object_bodies
from peoplemart.sources.schemas import CATALOG_DETAIL_BODY, CATALOG_LISTING_BODY

CATALOG_REQUEST_LIMIT = 50
TOP_K = 10


def listing_items(listing: DataFrame) -> DataFrame:
    """Every element of every parsable listing page, with its position in the page."""
    docs = parse_object_bodies(listing.select("listing_id", "page_offset", "body"),
                               CATALOG_LISTING_BODY)
    items = explode_positions(docs.select("listing_id", "page_offset",
                                          F.col("doc.results").alias("results")),
                              "results", "item", "item_position")
    return items.select("listing_id", "page_offset", "item_position",
                        F.col("item.name").alias("name"), F.col("item.url").alias("url"))


def catalog_first_listed(listing: DataFrame, n: int = CATALOG_REQUEST_LIMIT) -> DataFrame:
    """The first ``n`` listed elements in listing order (page offset, listing id,
    then document order), numbered from 1.  A top-n sort, not a global one."""
    order = ["page_offset", "listing_id", "item_position"]
    head = listing_items(listing).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return (head.withColumn("position", F.row_number().over(w).cast("bigint"))
            .select("position", "name", "url"))


def latest_details(details: DataFrame) -> DataFrame:
    """Per url, the latest parsable fetch (ties: highest detail_id) and the fetch count.

    The winner is found by a hash aggregation over (fetched_at, detail_id)
    alone, and its document is fetched back by its unique detail_id, so no
    document text is carried through the aggregation or sorted.
    """
    latest_valid = F.max(F.when(is_json_object("body"), F.struct("fetched_at", "detail_id")))
    winners = (details.groupBy("url")
               .agg(F.count(F.lit(1)).alias("fetches"), latest_valid.alias("_w"))
               .filter(F.col("_w").isNotNull())
               .select("url", "fetches", F.col("_w.detail_id").alias("detail_id")))
    picked = details.select("detail_id", "fetched_at", "body").join(winners, "detail_id")
    return (picked.select("url", "detail_id", "fetched_at", "fetches", "body")
            .withColumn("doc", F.from_json("body", CATALOG_DETAIL_BODY)))


def latest_catalog_details(details: DataFrame) -> DataFrame:
    d = latest_details(details)
    return d.select("url", "detail_id", "fetched_at", "fetches",
                    F.col("doc.name").alias("name"), F.col("doc.height").alias("height"),
                    F.col("doc.weight").alias("weight"))


def profiled_items(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Listed urls (each once) joined to their chosen detail document."""
    listed = listing_items(listing).filter(F.col("url").isNotNull()).select("url").distinct()
    return latest_details(details).join(listed, "url")


def catalog_profile(listing: DataFrame, details: DataFrame) -> DataFrame:
    d = profiled_items(listing, details)
    return d.select(
        "url", F.col("doc.name").alias("name"),
        first_element("doc.types")["type"]["name"].alias("primary_type"),
        first_element("doc.abilities")["ability"]["name"].alias("primary_ability"),
        array_length_or_zero("doc.moves").alias("moves_count"),
        F.col("doc.height").alias("height"), F.col("doc.weight").alias("weight"))


def catalog_type_counts(profile: DataFrame) -> DataFrame:
    return (profile.filter(F.col("primary_type").isNotNull())
            .groupBy("primary_type").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("primary_type").asc()))


def catalog_type_means(profile: DataFrame) -> DataFrame:
    return (profile.filter(F.col("primary_type").isNotNull())
            .groupBy("primary_type")
            .agg(F.avg("height").alias("avg_height"), F.avg("weight").alias("avg_weight"))
            .orderBy(F.col("avg_height").desc_nulls_last(), F.col("primary_type").asc()))


def catalog_top_moves(profile: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` items with the most moves; ties by name (NULLs last), then url."""
    return (profile.select("name", "moves_count", "url")
            .orderBy(F.col("moves_count").desc(), F.col("name").asc_nulls_last(),
                     F.col("url").asc())
            .limit(k))


def catalog_ability_counts(listing: DataFrame, details: DataFrame) -> DataFrame:
    """Items listing each ability, and items where an entry of it is hidden."""
    d = profiled_items(listing, details)
    entries = d.select("url", F.explode("doc.abilities").alias("a")).select(
        "url", F.col("a.ability.name").alias("ability"),
        F.coalesce(F.col("a.is_hidden"), F.lit(False)).alias("hidden"))
    per_item = (entries.filter(F.col("ability").isNotNull())
                .groupBy("url", "ability").agg(F.max("hidden").alias("hidden")))
    return (per_item.groupBy("ability")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.count_if("hidden").cast("bigint").alias("hidden_items"))
            .orderBy(F.col("items").desc(), F.col("ability").asc()))
