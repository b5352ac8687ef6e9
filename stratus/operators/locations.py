"""Configured locations against the data: staleness, gaps, and aliases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.text import normalize_query

def _place_dates(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("city").isNotNull() & F.col("country").isNotNull() & F.col("date").isNotNull())


def stale_locations(locations: DataFrame, silver: DataFrame, as_of, max_age_days: int = 14) -> DataFrame:
    """Active locations whose place has no silver date within ``max_age_days`` of ``as_of``."""
    last = _place_dates(silver).groupBy(F.col("city").alias("name"), "country").agg(F.max("date").alias("last_date"))
    as_of_d = F.lit(str(as_of)).cast("date")
    joined = locations.where(F.col("active")).join(last, ["name", "country"], "left")
    stale = F.col("last_date").isNull() | (F.col("last_date") < F.date_sub(as_of_d, max_age_days))
    return joined.where(stale).select(
        "location_id", "name", "country", "last_date",
        F.datediff(as_of_d, F.col("last_date")).cast("int").alias("days_since"))


def backfill_requests(locations: DataFrame, silver: DataFrame) -> DataFrame:
    """Requests for the dates missing inside each active location's silver history.

    Silver is scanned once: missing dates lie between a date held and the place's next one.
    """
    present = _place_dates(silver).select(F.col("city").alias("name"), "country", "date").distinct()
    following = F.lead("date").over(Window.partitionBy("name", "country").orderBy("date"))
    gaps = present.withColumn("next", following).where(F.datediff("next", "date") > 1)
    missing = gaps.select("name", "country", F.explode(
        F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"))
    active = locations.where(F.col("active")).select("location_id", "query", "name", "country")
    return active.join(missing, ["name", "country"], "inner").select(
        "location_id", "query", F.col("date").alias("target_date"))


def alias_groups(locations: DataFrame) -> DataFrame:
    """Connected components of locations linked by place, query text or rounded coordinates.

    Links are not expanded into pairs: each location points to its link keys
    (a bipartite graph). Every location starts labelled with its own id;
    each round, the smallest label spreads through the keys to all their
    members, and then every location takes its label's label (pointer
    jumping), which halves the length of any chain of labels. Rounds end
    when no label changes; labels only decrease and always name a location
    of the same component, so the final label is the component's smallest
    id. The labels are checkpointed each round so the plan stays short. A
    key shared by a third of all locations is one aggregation group,
    combined on the map side.
    """
    kinds = [
        F.concat(F.lit("p\u0000"), F.col("name"), F.lit("\u0000"), F.col("country")),
        F.concat(F.lit("q\u0000"), normalize_query(F.col("query"))),
        F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
               F.concat(F.lit("c\u0000"), F.format_string("%.2f,%.2f", F.round("lat", 2), F.round("lon", 2)))),
    ]
    members = reduce(lambda a, b: a.unionByName(b), [
        locations.select("location_id", k.alias("key")) for k in kinds
    ]).where(F.col("key").isNotNull()).distinct().checkpoint(eager=True)
    labels = locations.select("location_id", F.col("location_id").alias("label")).checkpoint(eager=True)
    while True:
        key_label = members.join(labels, "location_id").groupBy("key").agg(F.min("label").alias("klabel"))
        proposed = members.join(key_label, "key").groupBy("location_id").agg(F.min("klabel").alias("new"))
        spread = labels.join(proposed, "location_id", "left").select(
            "location_id", F.least("label", F.coalesce("new", "label")).alias("label"))
        hop = spread.select(F.col("location_id").alias("_at"), F.col("label").alias("_next"))
        jumped = spread.join(hop, spread["label"] == hop["_at"], "left").select(
            "location_id", F.least("label", F.coalesce("_next", "label")).alias("label"))
        updated = (jumped.join(labels.withColumnRenamed("label", "_old"), "location_id")
                   .withColumn("_changed", F.col("label") < F.col("_old")).drop("_old")
                   .checkpoint(eager=True))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    size = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return labels.join(size, "label").select("location_id", F.col("label").alias("group_id"), "group_size")


def coordinate_conflicts(locations: DataFrame, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Places whose coordinates differ between configuration, documents and silver.

    A place is ``(name, country)`` with both known; only rows with both
    coordinates count. For every place holding more than one distinct
    (lat, lon) pair over the three sources, one row per source and pair
    with the number of rows carrying it. Each source is scanned once and
    reduced to distinct (place, pair) counts, so the comparison moves little data.
    """
    from stratus.operators.payload import Doc

    doc = Doc.of(bronze, "payload")
    sources = [
        locations.select(F.col("name").alias("city"), "country", F.lit("config").alias("source"), "lat", "lon"),
        bronze.select(doc.get("location.name", "string").alias("city"),
                      doc.get("location.country", "string").alias("country"),
                      F.lit("document").alias("source"),
                      doc.get("location.lat", "double").alias("lat"),
                      doc.get("location.lon", "double").alias("lon")),
        silver.select("city", "country", F.lit("silver").alias("source"), "lat", "lon"),
    ]
    known = (F.col("city").isNotNull() & F.col("country").isNotNull()
             & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    counts = reduce(lambda a, b: a.unionByName(b), [
        src.where(known).groupBy("city", "country", "source", "lat", "lon").agg(F.count(F.lit(1)).alias("rows"))
        for src in sources])
    place = Window.partitionBy("city", "country")
    pair = F.struct("lat", "lon")
    differ = counts.withColumn("_differ", F.min(pair).over(place) != F.max(pair).over(place))
    return differ.where("_differ").select("city", "country", "source", "lat", "lon", "rows")
