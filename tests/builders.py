"""Small hand-written weather documents for tests (made up for the tests)."""

from __future__ import annotations

import copy
import datetime as dt
import json

from pyspark.sql import functions as F

BASE = {
    "location": {"name": "Alpha", "country": "Testland", "lat": 10.25, "lon": 100.5},
    "forecast": {"forecastday": [
        {"date": "2024-01-01",
         "astro": {"sunrise": "06:40 AM", "sunset": "06:01 PM"},
         "day": {"avgtemp_c": 27.0, "avghumidity": 74.5, "uv": 8.0},
         "hour": [
             {"time": "2024-01-01 00:00", "temp_c": 24.5, "humidity": 80, "condition": {"text": "Mist"}},
             {"time": "2024-01-01 01:00", "temp_c": 24.0, "humidity": 82, "condition": {"text": "Clear"}},
             {"time": "2024-01-01 02:00", "temp_c": 23.5, "humidity": 84, "condition": {"text": "Mist"}}]},
        {"date": "2024-01-02",
         "astro": {"sunrise": "06:41 AM", "sunset": "06:02 PM"},
         "day": {"avgtemp_c": 31.0, "avghumidity": 61, "uv": 10.0},
         "hour": [
             {"time": "2024-01-02 00:00", "temp_c": 26.0, "humidity": 70, "condition": {"text": "Clear"}}]}]},
}


def payload(**changes) -> dict:
    doc = copy.deepcopy(BASE)
    for path, value in changes.items():
        target = doc
        keys = path.split("__")
        for k in keys[:-1]:
            target = target[int(k)] if k.isdigit() else target[k]
        last = keys[-1]
        if value is ...:
            del target[int(last) if last.isdigit() else last]
        elif last.isdigit():
            target[int(last)] = value
        else:
            target[last] = value
    return doc


def files_df(spark, files: dict[str, str], modified: dt.datetime | None = None):
    """A landed-files table from ``{path: content}``."""
    modified = modified or dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(p, c, modified, len(c.encode("utf-8"))) for p, c in files.items()]
    return spark.createDataFrame(rows, "file_path string, content string, modified_at timestamp, size_bytes bigint")


def bronze_df(spark, docs: list, source_file: str = "date=2024-01-01/a.json", load_ts: str = "2024-01-03 01:00:00"):
    """Bronze rows with variant payloads from documents."""
    rows = [(json.dumps(d), source_file, i, load_ts) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "j string, source_file string, doc_index int, load_ts string")
    return df.select(F.parse_json("j").alias("payload"), "source_file", "doc_index",
                     F.col("load_ts").cast("timestamp_ntz").alias("load_ts"))
