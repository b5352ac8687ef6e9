"""Properties of flatten and merge on generated documents, against a pure-Python brute force."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratus.operators.flatten import SILVER_KEY, SILVER_NAMES, empty_silver
from stratus.operators.merge import new_rows
from stratus.sources import silver as silver_jobs

AS_OF = "2024-12-02 18:00:00"

# Generated documents are made up for the tests: few places, days and hours so keys collide often.
hour_st = st.fixed_dictionaries({
    "time": st.one_of(st.none(), st.sampled_from(["2024-01-01 00:00", "2024-01-01 01:00", "2024-01-02 00:00"])),
    "temp_c": st.one_of(st.none(), st.sampled_from([1.0, 2.5, -3.0])),
    "humidity": st.one_of(st.none(), st.sampled_from([74.5, 80, -74.5, 12.4])),
    "condition": st.fixed_dictionaries({"text": st.sampled_from(["Clear", "Mist", "clear "])}),
})
day_st = st.fixed_dictionaries({
    "date": st.one_of(st.none(), st.sampled_from(["2024-01-01", "2024-01-02"])),
    "day": st.fixed_dictionaries({"avgtemp_c": st.sampled_from([1.0, 2.0]), "avghumidity": st.sampled_from([60.5, 61]),
                                  "uv": st.one_of(st.none(), st.just(5.0))}),
    "hour": st.lists(hour_st, max_size=3),
})
doc_st = st.fixed_dictionaries({
    "location": st.fixed_dictionaries({"name": st.one_of(st.none(), st.sampled_from(["A", "B"])),
                                       "country": st.just("X"), "lat": st.just(1.0), "lon": st.just(2.0)}),
    "forecast": st.fixed_dictionaries({"forecastday": st.one_of(st.none(), st.lists(day_st, max_size=2))}),
})
batch_st = st.lists(doc_st, min_size=1, max_size=4)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def bronze(spark, docs, load_ts, name):
    rows = [(json.dumps(d), f"date=2024-01-01/{name}_{i}.json", load_ts) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "j string, source_file string, load_ts string")
    return df.select(F.parse_json("j").alias("payload"), "source_file", F.col("load_ts").cast("timestamp_ntz"))


def brute_keys(docs):
    """Place-hour keys of the flattened rows, computed in Python."""
    keys = set()
    for d in docs:
        for fd in d["forecast"]["forecastday"] or []:
            for h in fd["hour"]:
                keys.add((d["location"]["name"], d["location"]["country"], fd["date"], h["time"]))
    return keys


@SETTINGS
@given(docs=batch_st)
def test_flatten_row_count_is_total_hours(spark, docs):
    want = sum(len(fd["hour"]) for d in docs for fd in (d["forecast"]["forecastday"] or []))
    assert silver_jobs.candidates(AS_OF, bronze(spark, docs, "2024-01-03 01:00:00", "a")).count() == want


@SETTINGS
@given(first=batch_st, second=batch_st)
def test_merge_is_idempotent_and_incremental_equals_batch(spark, first, second):
    b1 = bronze(spark, first, "2024-01-03 01:00:00", "a")
    b2 = bronze(spark, second, "2024-01-04 01:00:00", "b")
    schema = empty_silver(spark).schema
    # Incremental: merge the first wave, then the second against what the first inserted.
    r1 = new_rows(empty_silver(spark), silver_jobs.candidates(AS_OF, b1)).collect()
    t1 = spark.createDataFrame(r1, schema)
    r2 = new_rows(t1, silver_jobs.candidates(AS_OF, b2)).collect()
    both = spark.createDataFrame(r1 + r2, schema)
    # Merging again inserts nothing, and existing rows are untouched.
    assert new_rows(both, silver_jobs.candidates(AS_OF, b1, b2)).count() == 0
    # One batch of both waves gives the same rows.
    batch = silver_jobs.dedupe(silver_jobs.candidates(AS_OF, b1, b2)).collect()
    as_set = lambda rows: sorted((tuple(r) for r in rows), key=repr)
    assert as_set(r1 + r2) == as_set(batch)
    # One row per key, and every key of the documents is present.
    keys = [tuple(r[k] for k in SILVER_KEY) for r in r1 + r2]
    assert len(keys) == len(set(keys))
    got = {(c, k, str(d) if d else None, t.strftime("%Y-%m-%d %H:%M") if t else None) for c, k, d, t in keys}
    assert got == brute_keys(first + second)
    assert [r["updated_at"] is not None for r in r1 + r2].count(False) == 0
    assert all(name in SILVER_NAMES for name in both.columns)
