"""Cast jobs: on-air report titles, their cast, and the actor image cache."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tvpulse.operators import enrich as E
from tvpulse.plans.audience import REPORT_DATE, profile_rows
from tvpulse.plans.catalog import LATEST_LINEUP, all_records
from tvpulse.session import cut_lineage, work_dir
from tvpulse.sources.keyed_json import read_keyed_json, write_keyed_json
from tvpulse.sources.tables import scan_table
from tvpulse.sources.versioned import VersionedTable


def _onair_rows(spark, source, as_of=REPORT_DATE) -> DataFrame:
    profile = profile_rows(spark, source, as_of)
    return E.filter_active_titles(profile, scan_table(spark, source, "lineup_rows"))


def onair_profile_titles(spark: SparkSession, source: str) -> DataFrame:
    """Report rows whose title is on air in the newest line-up file."""
    return _onair_rows(spark, source).select("title", "genre", "sub_genres", "cast_info")


def onair_cast_names(spark: SparkSession, source: str) -> DataFrame:
    """Distinct cast names of on-air report titles."""
    return E.explode_names(_onair_rows(spark, source))


def cast_cache_misses(spark: SparkSession, source: str) -> DataFrame:
    """On-air cast names the image cache lacks or holds only as null or ''."""
    return E.find_cache_misses(onair_cast_names(spark, source),
                               scan_table(spark, source, "image_cache"))


def person_image_lookup(spark: SparkSession, source: str, prefix: str = E.IMAGE_PREFIX) -> DataFrame:
    """Image URL from the first result of each recorded person-search response."""
    ps = scan_table(spark, source, "person_search")
    return ps.select("query", E.first_image_url(F.col("http_status"), F.col("body"), prefix)
                     .alias("image_url"))


def image_cache_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Resolved, unresolved and total entries of the image cache."""
    return E.cache_coverage(scan_table(spark, source, "image_cache"))


def image_cache_json_export(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the cache as one JSON document and read it back."""
    path = output or work_dir(spark, "image-cache-json")
    write_keyed_json(scan_table(spark, source, "image_cache"), path)
    return read_keyed_json(spark, path)


def refresh_image_cache(spark: SparkSession, source: str, cache_root: str,
                        search=None, onair: DataFrame | None = None) -> dict:
    """Look up the on-air cast names the cache misses and write the new cache once.

    ``search`` asks a person-search service (see ``enrich.look_up_images``); without
    it the recorded responses answer.  ``onair`` are the on-air report rows, if
    already known.  Returns the coverage of the new cache.
    """
    onair = _onair_rows(spark, source) if onair is None else onair
    misses = E.find_cache_misses(E.explode_names(onair), scan_table(spark, source, "image_cache"))
    if search is None:
        fetched = E.lookup_recorded(misses, scan_table(spark, source, "person_search"))
    else:
        fetched = E.look_up_images(misses, search).select("name", F.col("image_url").alias("value"))
    fetched = cut_lineage(fetched)
    store = VersionedTable(spark, cache_root)
    current = store.read()
    if current is None:
        current = scan_table(spark, source, "image_cache")
    merged = E.merge_cache(current, fetched)
    store.write(merged)
    row = E.cache_coverage(store.read()).first()
    return {"total": row["total"], "resolved": row["resolved"]}


def upcoming_cast_lookups(spark: SparkSession, source: str, search,
                          snapshot_at: dt.datetime = LATEST_LINEUP) -> DataFrame:
    """Picture lookups for the cast of titles coming soon whose images the cache lacks, one row per name."""
    soon = all_records(spark, source, snapshot_at).where(F.col("status") == "soon")
    names = E.find_cache_misses(E.explode_names(soon, "cast"), scan_table(spark, source, "image_cache"))
    return E.look_up_images(names, search)


def cast_image_enrichment(spark: SparkSession, source: str, search=None, onair: DataFrame | None = None) -> DataFrame:
    """The image cache after refreshing the cast of on-air report titles."""
    root = work_dir(spark, "image-cache")
    refresh_image_cache(spark, source, root, search, onair)
    return VersionedTable(spark, root).read()


def cast_image_cards(spark: SparkSession, source: str) -> DataFrame:
    """Per on-air title, its cast names with the image URL after enrichment."""
    onair = cut_lineage(_onair_rows(spark, source))
    cache = cast_image_enrichment(spark, source, onair=onair)
    names = E.explode_names(onair, keep=("title",))
    urls = cache.select(F.col("key").alias("name"),
                        F.when(E.resolved(F.col("value")), F.col("value")).alias("image_url"))
    return names.join(urls, "name", "left").select("title", "name", "image_url")


