"""Incremental jobs: batch boundaries, restarts and idle runs do not change results."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from stratus.operators.flatten import SILVER_NAMES
from stratus.sources import bronze as bronze_load
from stratus.sources import silver as silver_jobs
from stratus.sources.tables import Lake
from stratus.streaming import aggregates, ingest, refresh
from tests.builders import BASE, bronze_df, payload

AS_OF = "2024-12-02 18:00:00"


def _write_bronze_wave(spark, folder, docs, load_ts, name):
    df = bronze_df(spark, docs, source_file=f"date=2024-01-01/{name}.json", load_ts=load_ts)
    df.write.mode("append").parquet(folder)


def _bronze_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_silver_stream_equals_batch_merge_across_waves_and_restarts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bronze")
    # Two overlapping waves: the second re-sends day one with new temperatures and adds a place.
    wave1 = [BASE]
    wave2 = [payload(forecast__forecastday__0__hour__0__temp_c=99.0), payload(location__name="Beta")]
    _write_bronze_wave(spark, folder, wave1, "2024-01-03 01:00:00", "w1")
    schema = spark.read.parquet(folder).schema
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_stream")
    refresh.refresh(lake, _bronze_stream(spark, folder, schema), AS_OF)
    assert lake.read_silver().count() == 4
    # Idle run: nothing new, nothing written.
    refresh.refresh(lake, _bronze_stream(spark, folder, schema), AS_OF)
    assert lake.read_silver().count() == 4
    # Restart after bronze grew.
    _write_bronze_wave(spark, folder, wave2, "2024-01-04 01:00:00", "w2")
    refresh.refresh(lake, _bronze_stream(spark, folder, schema), AS_OF)
    streamed = lake.read_silver()
    batch = silver_jobs.dedupe(silver_jobs.candidates(AS_OF, spark.read.parquet(folder)))
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.select(*SILVER_NAMES).collect()),
                                                                      key=str)
    kept = streamed.where("city = 'Alpha' AND hour = TIMESTAMP_NTZ'2024-01-01 00:00'").first()
    assert kept["hourly_temp"] == 24.5


def test_reset_stream_starts_over(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_reset")
    first = lake.stream_checkpoint("silver_refresh")
    lake.reset_stream("silver_refresh")
    assert lake.stream_checkpoint("silver_refresh") != first


def _land(folder, name, text, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    ts = when.timestamp()
    os.utime(path, (ts, ts))


def test_bronze_ingest_stream_is_exactly_once_across_restarts(spark, scratch_dir):
    root = os.path.join(scratch_dir, "landing")
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_ingest")
    now = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    doc, other = json.dumps(BASE), json.dumps(payload(location__name="Beta"))
    _land(root, "date=2024-01-01/a.json", f"[{doc},{other}]", now)
    _land(root, "date=2024-01-02/b.json", doc[:50], now)
    ingest.ingest(lake, root, "2025-01-15 01:00:00", files_per_batch=1)
    assert lake.read_bronze().count() == 2
    assert lake.read(lake.quarantine).count() == 1
    # Idle restart writes nothing.
    ingest.ingest(lake, root, "2025-01-15 01:00:00", files_per_batch=1)
    assert lake.read_bronze().count() == 2
    # A backfill with an old folder date and old modification time is still ingested.
    _land(root, "date=2023-06-01/c.json", f"{doc}\n{other}\n", now - dt.timedelta(days=400))
    ingest.ingest(lake, root, "2025-01-16 01:00:00", files_per_batch=1)
    summary = bronze_load.summarize(lake.read_bronze())
    assert summary.count() == 4
    assert summary.where("source_file = 'date=2023-06-01/c.json'").count() == 2


@pytest.mark.parametrize("limit, batches", [({"bytes_per_batch": 1 << 30}, 1), ({"bytes_per_batch": 1}, 3)])
def test_ingest_batches_are_bounded_by_bytes_not_by_the_number_of_files(spark, scratch_dir, limit, batches):
    root = scratch_dir + "/landing"
    os.makedirs(root)
    for n in range(3):
        with open(f"{root}/{n}.json", "w") as out:
            json.dump(payload(), out)
    lake = Lake.create(spark, scratch_dir + "/lake", f"t_bytes{batches}")
    ingest.ingest(lake, root, "2025-01-15 01:00:00", **limit)
    assert lake.read_bronze().select("source_file").distinct().count() == lake.read_bronze().count() == 3
    done = os.listdir(lake.stream_checkpoint("bronze_ingest") + "/commits")
    assert len([name for name in done if name.isdigit()]) == batches


def test_streaming_dashboard_totals_match_batch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "silver")
    rows = silver_jobs.dedupe(silver_jobs.candidates(AS_OF, bronze_df(spark, [BASE, payload(location__name="Beta")])))
    rows.limit(3).write.mode("append").parquet(folder)
    rows.write.mode("append").parquet(folder)
    schema = spark.read.parquet(folder).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    state = os.path.join(scratch_dir, "state")
    aggregates.dashboard_totals(stream, os.path.join(scratch_dir, "ck"), state)
    got = aggregates.dashboard_figures(spark.read.parquet(state)).first()
    whole = spark.read.parquet(folder)
    want = whole.agg(F.count(F.lit(1)).alias("rows"), F.avg("avg_daily_temp").alias("t")).first()
    assert got["rows"] == want["rows"]
    assert abs(got["avg_temp"] - want["t"]) < 1e-9


def test_request_outcomes_stream_ignores_repeated_log_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "log")
    ok_body = json.dumps(BASE)
    cols = "response_id bigint, request_id bigint, location_id bigint, target_date date, attempt int, " \
           "status_code int, body string, fetched_at timestamp"
    t0 = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    first = [(1, 10, 5, dt.date(2024, 11, 30), 1, 503, "<html>", t0),
             (1, 10, 5, dt.date(2024, 11, 30), 1, 503, "<html>", t0)]
    second = [(2, 10, 5, dt.date(2024, 11, 30), 2, 200, ok_body, t0 + dt.timedelta(seconds=5)),
              (1, 10, 5, dt.date(2024, 11, 30), 1, 503, "<html>", t0)]
    spark.createDataFrame(first, cols).write.mode("append").parquet(folder)
    spark.createDataFrame(second, cols).write.mode("append").parquet(folder)
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_outcomes")
    changes = f"{lake.bronze_db}.changes"
    spark.sql(f"CREATE TABLE {changes} (request_id BIGINT, location_id BIGINT, target_date DATE, attempts INT, "
              "final_status INT, succeeded BOOLEAN, batch_id BIGINT) USING parquet")
    stream = spark.readStream.schema(cols).option("maxFilesPerTrigger", 1).parquet(folder)
    aggregates.request_outcome_changes(stream, os.path.join(scratch_dir, "ck"), changes, lake)
    out = aggregates.latest_outcomes(lake.read(changes)).collect()
    assert [(r["request_id"], r["attempts"], r["final_status"], r["succeeded"]) for r in out] == [(10, 2, 200, True)]


def test_full_refresh_loads_then_merges_and_is_idle_when_nothing_is_new(spark, scratch_dir):
    from stratus.streaming import pipeline

    root = os.path.join(scratch_dir, "landing")
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_pipeline")
    now = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    _land(root, "date=2024-01-01/a.json", json.dumps(BASE), now)
    pipeline.refresh_all(lake, root, "2025-01-15 01:00:00", AS_OF)
    assert lake.read_silver().count() == 4
    pipeline.refresh_all(lake, root, "2025-01-16 01:00:00", AS_OF)
    assert lake.read_bronze().count() == 1 and lake.read_silver().count() == 4
    _land(root, "date=2024-01-05/b.json", json.dumps(payload(location__name="Beta")), now)
    pipeline.refresh_all(lake, root, "2025-01-17 01:00:00", AS_OF)
    assert lake.read_silver().count() == 8


def test_bronze_load_time_defaults_to_the_insert_time(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_default")
    lake.create_bronze(replace=True)
    spark.sql(f"INSERT INTO {lake.bronze} (payload, source_file, doc_index) SELECT parse_json('{{}}'), 'x', 0")
    assert lake.read_bronze().first()["load_ts"] is not None


def test_replay_of_a_batch_that_failed_after_writing_inserts_nothing_twice(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bronze")
    _write_bronze_wave(spark, folder, [BASE, payload(location__name="Beta")], "2024-01-03 01:00:00", "w1")
    schema = spark.read.parquet(folder).schema
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_replay")
    # A first attempt wrote its rows to silver and died before the stream committed its offset.
    crashed = silver_jobs.dedupe(silver_jobs.candidates(AS_OF, spark.read.parquet(folder)))
    lake.append_silver(crashed)
    refresh.refresh(lake, _bronze_stream(spark, folder, schema), AS_OF)
    rows = lake.read_silver()
    assert rows.count() == 8
    assert rows.groupBy("city", "country", "date", "hour").count().where("count > 1").count() == 0
