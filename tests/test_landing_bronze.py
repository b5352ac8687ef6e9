"""Landed file shapes, the bronze load and the landing write."""

import json
import os

from pyspark.sql import functions as F

from stratus.functions.casts import as_wall_clock
from stratus.sources import bronze as bronze_load
from stratus.sources import landing
from stratus.sources.tables import Lake
from tests.builders import BASE, files_df, payload

DOC = json.dumps(BASE)
OTHER = json.dumps(payload(location__name="Beta"))


def shapes(spark, files):
    return {r["file_path"]: (r["shape"], r["documents"]) for r in landing.file_shapes(files_df(spark, files)).collect()}


def test_shapes_of_landed_files(spark):
    got = shapes(spark, {
        "o": DOC, "o_nl": DOC + "\n", "a": f"[{DOC},{OTHER}]", "l": f"{DOC}\n{OTHER}\n", "e": "", "w": " \n ",
        "t": DOC[:-5], "lt": f"{DOC}\n{OTHER[:-3]}\n", "pp": json.dumps(BASE, indent=2), "n": "3", "ea": "[]",
    })
    assert got == {
        "o": ("object", 1), "o_nl": ("object", 1), "a": ("array", 2), "l": ("lines", 2), "e": ("empty", 0),
        "w": ("empty", 0), "t": ("invalid", 0), "lt": ("invalid", 0), "pp": ("object", 1), "n": ("lines", 1),
        "ea": ("array", 0),
    }


def test_load_splits_arrays_and_lines_and_quarantines_truncated_files(spark, scratch_dir):
    lake = Lake.create(spark, scratch_dir, "t_load")
    files = files_df(spark, {
        "weather/raw/date=2024-01-01/a.json": f"[{DOC},{OTHER}]",
        "weather/raw/date=2024-01-01/b.json": f"{DOC}\n{OTHER}",
        "weather/raw/date=2024-01-02/c.json": DOC[:100],
        "weather/raw/date=2024-01-02/_committed_1": "",
    })
    rows = bronze_load.load(lake, files, "2025-01-15 01:00:00")
    summary = bronze_load.summarize(rows).orderBy("source_file", "doc_index").collect()
    assert [(r["source_file"], r["doc_index"], r["city"]) for r in summary] == [
        ("date=2024-01-01/a.json", 0, "Alpha"), ("date=2024-01-01/a.json", 1, "Beta"),
        ("date=2024-01-01/b.json", 0, "Alpha"), ("date=2024-01-01/b.json", 1, "Beta")]
    assert summary[0]["n_days"] == 2
    assert [r["file_path"] for r in lake.read(lake.quarantine).collect()] == ["weather/raw/date=2024-01-02/c.json"]
    # The bronze payload keeps every field, including those silver ignores.
    keys = lake.read_bronze().select(F.to_json("payload").alias("j")).first()["j"]
    assert "avgtemp_c" in keys
    # A second run over the same files adds nothing.
    assert bronze_load.load(lake, files, "2025-01-16 01:00:00").count() == 0
    assert lake.read_bronze().count() == 4


def test_landing_write_replaces_only_rewritten_dates(spark, scratch_dir):
    root = os.path.join(scratch_dir, "weather", "raw")
    day1 = spark.createDataFrame([("2024-01-01", DOC), ("2024-01-01", OTHER), ("2024-01-02", DOC)],
                                 "file_date string, body string").withColumn("file_date", F.col("file_date").cast("date"))
    landing.write_documents(day1, root)
    again = spark.createDataFrame([("2024-01-02", OTHER)], "file_date string, body string").withColumn(
        "file_date", F.col("file_date").cast("date"))
    landing.write_documents(again, root)
    files = landing.read_files(spark, root)
    docs = {r["file_path"].split("/")[0]: r["content"] for r in files.collect() if r["content"]}
    assert sorted(docs) == ["date=2024-01-01", "date=2024-01-02"]
    assert len(docs["date=2024-01-01"].strip().split("\n")) == 2
    assert json.loads(docs["date=2024-01-02"])["location"]["name"] == "Beta"
    assert not any("key" in p for p in docs)


def test_load_reads_a_real_landing_folder(spark, scratch_dir):
    root = os.path.join(scratch_dir, "weather", "raw")
    df = spark.createDataFrame([("2024-01-01", DOC), ("2024-01-01", OTHER)], "file_date string, body string")
    landing.write_documents(df.withColumn("file_date", F.col("file_date").cast("date")), root)
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_real")
    rows = bronze_load.load(lake, landing.read_files(spark, root), "2025-01-15 01:00:00")
    assert rows.count() == 2
    assert rows.select("source_file").distinct().first()[0].startswith("date=2024-01-01/")


def test_parse_files_sets_load_time(spark):
    files = files_df(spark, {"weather/raw/date=2024-01-01/a.json": DOC}).withColumn(
        "source_file", F.lit("date=2024-01-01/a.json"))
    rows, rejected = bronze_load.parse_files(files, as_wall_clock("2025-01-15 01:00:00"))
    assert rows.first()["load_ts"].isoformat() == "2025-01-15T01:00:00"
    assert rejected.count() == 0


def test_later_loads_leave_files_of_earlier_ones_closed(spark, scratch_dir):
    root, lake = os.path.join(scratch_dir, "raw"), Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_new")

    def land(name, text, changed_at):
        path = os.path.join(root, "date=2024-01-01", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(text)
        os.utime(path, (changed_at, changed_at))

    def names():
        files = bronze_load.read_new_files(lake, root)
        found = sorted(r["file_path"].split("/")[-1] for r in files.collect())
        bronze_load.load(lake, files, "2025-01-15 01:00:00")
        return found

    land("a.json", DOC, 1_700_000_000)
    land("empty.json", "", 1_700_000_001)
    land("bad.json", DOC[:50], 1_700_000_002)
    assert names() == ["a.json", "bad.json"]
    assert names() == []
    land("c.json", OTHER, 1_700_000_100)
    assert names() == ["c.json"]
    # A file that arrives with an old change time is loaded too.
    land("late.json", OTHER, 1_699_999_000)
    assert "late.json" in names()
    assert lake.read_bronze().count() == 3
    assert lake.read(lake.quarantine).count() == 1
