"""Client coordinates from fetched client profiles.

Profiles land as JSON payloads, one or more fetches per client. The latest
fetch per client is kept (a grouped aggregate, not a driver-side loop) and
joined to visits by the trimmed client ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.json_fields import profile_coordinates
from careledger.functions.text import clean_text
from careledger.operators.joins import attach


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per trimmed client ID: coordinates of the latest fetched payload."""
    keyed = profiles.withColumn("membership_key", clean_text("membership_id")).filter(
        F.col("membership_key").isNotNull())
    latest = keyed.groupBy("membership_key").agg(F.max_by("payload", "fetched_at").alias("_payload"))
    lat, lon = profile_coordinates("_payload")
    return latest.select("membership_key", lat.alias("latitude"), lon.alias("longitude"),
                         F.lit(True).alias("_profile"))


def geo_enrichment(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per visit with its client's coordinates, null when unknown or malformed."""
    joined = attach(visits, latest_profiles(profiles), "membership_key")
    return joined.select("visit_id", F.col("membership_key").alias("membership_id"),
                         "latitude", "longitude")


def geo_enrichment_stats(visits: DataFrame, profiles: DataFrame) -> DataFrame:
    """How well profiles cover the visits: rows, IDs, IDs matched, failed and with coordinates.

    Visits are counted per client first, so the join meets one row per client
    and the large group-residence account is never one task's worth of rows.
    """
    per_client = visits.groupBy("membership_key").agg(F.count(F.lit(1)).alias("_rows"))
    joined = per_client.join(latest_profiles(profiles), "membership_key", "left")
    key = F.col("membership_key")
    matched = F.col("_profile").isNotNull()
    coords = F.col("latitude").isNotNull()
    stats = joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(key.isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
        .alias("rows_with_id"),
        F.count(key).alias("distinct_ids"),
        F.count(F.when(matched, key)).alias("ids_matched"),
        F.count(F.when(coords, key)).alias("ids_with_coordinates"))
    return stats.select("rows", "rows_with_id", "distinct_ids", "ids_matched",
                        (F.col("distinct_ids") - F.col("ids_matched")).alias("ids_failed"),
                        "ids_with_coordinates")


def enrich_first_n(visits: DataFrame, profiles: DataFrame, n: int = 100) -> DataFrame:
    """Geo-enrich only the ``n`` visits with the lowest IDs as a trial run; others stay unenriched.

    The first ``n`` are picked with a distributed top-k; only they meet the profiles.
    """
    first = visits.select("visit_id", "membership_key").orderBy("visit_id").limit(n)
    found = attach(first, latest_profiles(profiles), "membership_key").select(
        "visit_id", "latitude", "longitude", F.lit(True).alias("enriched"))
    return visits.select("visit_id").join(found, "visit_id", "left").select(
        "visit_id", "latitude", "longitude", F.coalesce("enriched", F.lit(False)).alias("enriched"))
