"""History fetch with an in-process fake transport (no network)."""

import datetime as dt
import json

import pandas as pd
import pytest

from stratus.sources import fetch
from tests.builders import BASE

# Made up for the test: not a real access key.
KEY = "test-key-123"


class Scripted:
    """Answers each GET with the next scripted status."""

    def __init__(self, statuses):
        self.statuses = list(statuses)
        self.calls = []

    def get(self, url, params, timeout):
        self.calls.append(params)
        status = self.statuses.pop(0)
        if status == "timeout":
            raise TimeoutError(f"read timed out for {url}?key={params['key']}")
        body = json.dumps(BASE) if status == 200 else json.dumps({"error": {"message": "no"}})
        return fetch.Response(status, body)


def run(statuses, retries=3):
    transport = Scripted(statuses)
    req = pd.DataFrame({"request_id": [100], "location_id": [1], "query": ["Alpha"], "target_date": [dt.date(2024, 1, 1)]})
    out = list(fetch.fetch_partition(iter([req]), lambda: transport, "http://service", KEY, 10.0, retries, 1.0,
                                     sleep=lambda s: None))
    return pd.concat(out), transport


def test_success_on_third_attempt():
    log, t = run([503, 503, 200])
    assert list(log["status_code"]) == [503, 503, 200]
    assert list(log["attempt"]) == [1, 2, 3]
    assert t.calls[0] == {"key": KEY, "q": "Alpha", "dt": "2024-01-01", "aqi": "no"}


def test_gives_up_after_four_attempts():
    log, _ = run([503] * 10)
    assert len(log) == 4


def test_client_error_is_not_retried_and_key_never_logged():
    log, _ = run([401])
    assert len(log) == 1 and log["status_code"].iloc[0] == 401
    log, _ = run(["timeout", 200])
    assert log["status_code"].isna().iloc[0]
    assert all(KEY not in str(v) for v in log["error"].dropna())


def test_missing_key_fails_before_any_task(spark):
    req = spark.createDataFrame([(1, "Alpha", dt.date(2024, 1, 1))], "location_id long, query string, target_date date")
    with pytest.raises(ValueError):
        fetch.fetch_history(req, "", base_url="http://service")


class AlwaysOk:
    def get(self, url, params, timeout):
        return fetch.Response(200, json.dumps(BASE))


def test_fetch_runs_on_executors_and_returns_the_log(spark):
    req = spark.createDataFrame([(i, f"q{i}", dt.date(2024, 1, 1)) for i in range(20)],
                                "location_id long, query string, target_date date")
    log = fetch.fetch_history(req, KEY, base_url="http://service", transport_factory=AlwaysOk, partitions=4)
    rows = log.collect()
    assert len(rows) == 20 and {r["status_code"] for r in rows} == {200}


def test_run_date_in_zone(spark):
    d = spark.range(1).select(fetch.run_target_date("2025-12-22 23:30:00", "Asia/Bangkok").alias("d")).first()["d"]
    assert d == dt.date(2025, 12, 23)
