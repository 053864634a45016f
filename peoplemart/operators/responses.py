"""Country snapshots and paged character crawls.

Country bodies are top-level arrays; one row per element and snapshot.
Character crawls are read page by page: the first page announces the page
count, each page number from 1 to that count is read once (its latest
fetch), and the elements of the chosen pages are the crawl's characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplemart.functions.json import array_length_or_zero, first_map_value, is_json_object
from peoplemart.sources.payloads import explode_positions, parse_array_bodies
from peoplemart.sources.schemas import CHARACTER_PAGE_BODY, COUNTRY_ARRAY


def country_elements(snapshots: DataFrame) -> DataFrame:
    docs = parse_array_bodies(snapshots.select("snapshot_id", "fetched_at", "body"), COUNTRY_ARRAY)
    return explode_positions(docs.select("snapshot_id", "fetched_at", "doc"), "doc", "country")


def country_names(snapshots: DataFrame) -> DataFrame:
    """Official name, first native names in document order, and population."""
    native = first_map_value("country.name.nativeName")
    return country_elements(snapshots).select(
        "snapshot_id", "position", F.col("country.name.official").alias("official"),
        native["official"].alias("native_official"), native["common"].alias("native_common"),
        F.col("country.population").alias("population"))


def country_latest_population(snapshots: DataFrame) -> DataFrame:
    """Latest known population per official name across snapshots."""
    rows = country_elements(snapshots).select(
        "snapshot_id", "fetched_at", "position",
        F.col("country.name.official").alias("official"),
        F.col("country.population").alias("population"))
    latest = F.max(F.when(F.col("population").isNotNull(),
                          F.struct("fetched_at", "snapshot_id", "position", "population")))
    out = (rows.filter(F.col("official").isNotNull())
           .groupBy("official")
           .agg(latest.alias("_l"), F.count_distinct("snapshot_id").alias("snapshots")))
    return out.select("official", F.col("_l.population").alias("population"),
                      F.col("_l.snapshot_id").alias("snapshot_id"),
                      F.col("_l.fetched_at").alias("fetched_at"), "snapshots")


def latest_fetch_per_page(pages: DataFrame) -> DataFrame:
    """Per (crawl, page), the latest fetch (ties: highest page_id), parsed when valid.

    The latest fetch is chosen over (fetched_at, page_id) alone and its body
    fetched back by its unique page_id, so bodies are never sorted.
    """
    chosen = (pages.groupBy("crawl_id", "page")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_c"))
              .select(F.col("_c.page_id").alias("page_id")))
    flat = pages.select("crawl_id", "page", "page_id", "fetched_at", "body").join(chosen, "page_id")
    return flat.withColumn("doc", F.when(is_json_object("body"),
                                         F.from_json("body", CHARACTER_PAGE_BODY)))


def announced_pages(latest: DataFrame) -> DataFrame:
    """info.pages of each crawl's parsable page 1."""
    return (latest.filter((F.col("page") == 1) & F.col("doc").isNotNull())
            .select("crawl_id", F.col("doc.info.pages").alias("pages_expected")))


def read_pages(pages: DataFrame) -> DataFrame:
    """The pages each crawl reads once: numbers 1..N, latest fetch, parsable."""
    latest = latest_fetch_per_page(pages)
    announced = announced_pages(latest)
    return (latest.join(announced, "crawl_id")
            .filter(F.col("doc").isNotNull()
                    & (F.col("page") >= 1) & (F.col("page") <= F.col("pages_expected"))))


def crawl_characters(pages: DataFrame) -> DataFrame:
    chosen = read_pages(pages).select("crawl_id", "page", F.col("doc.results").alias("results"))
    return explode_positions(chosen, "results", "character")


def character_episode_counts(pages: DataFrame) -> DataFrame:
    return crawl_characters(pages).select(
        "crawl_id", "page", "position", F.col("character.name").alias("name"),
        array_length_or_zero("character.episode").alias("episodes"))


def episode_cast_size(pages: DataFrame) -> DataFrame:
    """Character entries listing each episode, per crawl (distinct within an entry)."""
    chars = crawl_characters(pages).select(
        "crawl_id", "page", "position",
        F.explode(F.array_distinct("character.episode")).alias("episode"))
    return (chars.filter(F.col("episode").isNotNull())
            .groupBy("crawl_id", "episode").agg(F.count(F.lit(1)).alias("characters")))


def paging_coverage(pages: DataFrame) -> DataFrame:
    """Pages fetched versus the count page 1 announces: missing, stale, repeated."""
    latest = latest_fetch_per_page(pages)
    announced = announced_pages(latest)
    per_page = pages.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("_fetches"))
    crawls = per_page.select("crawl_id").distinct()
    joined = per_page.join(announced, "crawl_id", "left")
    n = F.col("pages_expected")
    in_range = (F.col("page") >= 1) & (F.col("page") <= n)
    stats = joined.groupBy("crawl_id").agg(
        F.first("pages_expected", ignorenulls=True).alias("pages_expected"),
        F.count_if(in_range).cast("bigint").alias("_found"),
        F.count_if(F.col("page") > n).cast("bigint").alias("stale_pages"),
        F.count_if(F.col("_fetches") > 1).cast("bigint").alias("refetched_pages"))
    out = crawls.join(stats, "crawl_id", "left")
    return out.select(
        "crawl_id", F.col("pages_expected").cast("int").alias("pages_expected"),
        F.when(n.isNotNull(), F.col("_found")).alias("pages_found"),
        F.when(n.isNotNull(), n - F.col("_found")).cast("bigint").alias("pages_missing"),
        F.coalesce(F.col("stale_pages"), F.lit(0)).cast("bigint").alias("stale_pages"),
        F.coalesce(F.col("refetched_pages"), F.lit(0)).cast("bigint").alias("refetched_pages"))
