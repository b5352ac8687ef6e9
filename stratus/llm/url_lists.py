"""URL filters with dated lists: a capture is judged by the entries active when it was fetched.

Block lists change daily. Judging an old capture by today's list would drop
pages that were fine then and keep pages whose domain has changed hands since.
Each dated change of an entry becomes a validity interval, and an as-of join
finds the intervals that hold a capture's fetch day. Captures of one host and
day share their verdict, so the join sees each such pair once, however many
captures a host has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.staging import stage, with_lookup


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; NULL if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, domain, valid_from, valid_to)`` from dated changes ``(list, domain, changed_on, listed)``.

    An entry holds from the day it is listed up to the day of its next change,
    or without end. Of several changes on one day a removal wins. Changes
    without a day are ignored.
    """
    later = Window.partitionBy("list", "domain").orderBy("changed_on", F.desc("listed"))
    dated = changes.where("changed_on is not null").withColumn("domain", F.lower("domain"))
    spans = dated.withColumn("valid_to", F.lead("changed_on").over(later))
    return spans.where(F.col("listed") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_on")))).select(
        "list", "domain", F.col("changed_on").alias("valid_from"), "valid_to")


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with their ``host``, whether they are ``blocked``, and the ``lists`` that say so.

    ``captures`` has ``url`` and ``fetched_at``. An entry covers its domain and
    all subdomains. Captures without a host or a fetch time match no entry.
    Columns with the names of the results are replaced.
    """
    captures = captures.drop("lists", "blocked", "_day")
    rows = captures.withColumns({"host": host_of(captures["url"]), "_day": F.to_date("fetched_at")})
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.select("host", "_day").where("host is not null and _day is not null").distinct().withColumn(
        "domain", F.explode(domains))
    active = (F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to")))
    hits = asked.join(validity_intervals(changes), "domain").where(active).groupBy(
        F.col("host").alias("_host"), F.col("_day").alias("_on")).agg(F.sort_array(F.collect_set("list")).alias("lists"))
    judged = with_lookup(rows, stage(hits, "url-verdicts"), {"host": "_host", "_day": "_on"})
    return judged.withColumn("blocked", F.col("lists").isNotNull()).drop("_day")
