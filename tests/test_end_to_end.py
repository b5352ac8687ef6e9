"""The whole flow on a fake service: plan, fetch, land, load, merge, dashboard."""

import json
import os

from pyspark.sql import functions as F

from stratus.operators import dashboard as dash
from stratus.operators.flatten import empty_silver
from stratus.operators.merge import new_rows
from stratus.operators.requests import latest_successful_documents, plan_requests
from stratus.sources import bronze as bronze_load
from stratus.sources import fetch, landing
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import Lake
from tests.builders import BASE, bronze_df, payload

# Made up for the test: not a real access key.
KEY = "e2e-key"


class FakeService:
    """A document for every request; the first attempt for 'Beta' fails with 503."""

    def __init__(self):
        self.tries = {}

    def get(self, url, params, timeout):
        n = self.tries[params["q"]] = self.tries.get(params["q"], 0) + 1
        if params["q"] == "Beta" and n == 1:
            return fetch.Response(503, "<html>busy</html>")
        doc = payload(location__name=params["q"])
        doc["forecast"]["forecastday"] = [dict(doc["forecast"]["forecastday"][0], date=params["dt"])]
        for h in doc["forecast"]["forecastday"][0]["hour"]:
            h["time"] = params["dt"] + h["time"][10:]
        return fetch.Response(200, json.dumps(doc))


def test_fetch_land_load_merge_and_show(spark, scratch_dir):
    locations = spark.createDataFrame(
        [(1, "Alpha", "Alpha", "Testland", True), (2, "Beta", "Beta", "Testland", True),
         (3, "Gamma", "Gamma", "Testland", False)],
        "location_id long, query string, name string, country string, active boolean")
    requests = plan_requests(locations, "2024-01-01", "2024-01-02")
    log = fetch.fetch_history(requests, KEY, "http://service", transport_factory=FakeService, backoff=0.0,
                              partitions=2).checkpoint(eager=True)
    log = log.withColumn("request_id", F.xxhash64("location_id", "target_date")).withColumn(
        "response_id", F.xxhash64("location_id", "target_date", "attempt"))
    docs = latest_successful_documents(log)
    assert docs.count() == 4
    root = os.path.join(scratch_dir, "weather", "raw")
    landing.write_documents(docs, root)
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_e2e")
    new = bronze_load.load(lake, landing.read_files(spark, root), "2025-01-15 01:00:00")
    assert new.count() == 4
    inserted = silver_jobs.merge(lake, "2025-01-14 18:00:00", new)
    assert inserted.count() == 4 * 3
    figures = dash.overview(lake.read_silver()).first()
    assert figures["top_condition"] == "Mist"
    # A second refresh over the same landing zone changes nothing.
    again = bronze_load.load(lake, landing.read_files(spark, root), "2025-01-16 01:00:00")
    assert again.count() == 0
    assert silver_jobs.merge(lake, "2025-01-15 18:00:00", lake.read_bronze()).count() == 0


def test_hot_key_held_by_many_rows(spark):
    # Thousands of loads of one document: every key is hot; the merge still keeps one row per key.
    docs = [BASE] * 3000
    cands = silver_jobs.candidates("2024-12-02 18:00:00", bronze_df(spark, docs))
    out = new_rows(empty_silver(spark), cands)
    assert out.count() == 4
    assert dash.overview(out).first()["avg_temp"] == 28.0
