"""Weather of events, against plain Python."""

import datetime as dt

from stratus.operators.events import with_weather


def test_each_event_meets_the_last_reading_of_its_place(spark):
    # Made-up events and readings.
    at = lambda h, m=0, d=1: dt.datetime(2024, 1, d, h, m)
    silver = spark.createDataFrame(
        [("A", "X", at(7), at(1), 1.0, 50, "a"), ("A", "X", at(9), at(1), 2.0, 50, "a"), ("A", "X", at(9), at(2), None, 60, "b"),
         ("A", "X", at(9), at(2), None, 60, "b"), ("A", "X", at(9, 30), at(1), 4.0, None, None), ("A", "Y", at(10), at(1), 5.0, 1, "y"),
         (None, "X", at(10), at(1), 6.0, 1, "n"), ("A", "X", None, at(1), 7.0, 1, "n"), ("A", "X", at(0, d=2), at(1), 8.0, 1, "m")],
        "city string, country string, hour timestamp_ntz, updated_at timestamp, hourly_temp double, hourly_humidity long, condition string")
    zone = "Etc/GMT-7"
    events = [(1, at(2, 29), "A", "X", zone), (2, at(2, 30), "A", "X", zone), (3, at(5, 30), "A", "X", zone), (4, at(5, 31), "A", "X", zone),
              (5, at(18), "A", "X", zone), (6, None, "A", "X", zone), (7, at(2, 29), "A", "X", "No/Zone"), (8, at(2, 29), None, "X", zone),
              (1, at(2, 29), "A", "X", zone), (9, at(0), "A", "X", zone)]
    got = with_weather(spark.createDataFrame(events, "id long, ts timestamp_ntz, city string, country string, tz_id string"), silver)
    found = sorted(((r["id"], r["local_time"], r["reading_hour"], r["hourly_temp"], r["condition"]) for r in got.collect()), key=str)
    assert found == [
        (1, at(9, 29), at(9), None, "b"), (1, at(9, 29), at(9), None, "b"), (2, at(9, 30), at(9, 30), 4.0, None),
        (3, at(12, 30), at(9, 30), 4.0, None), (4, at(12, 31), None, None, None), (5, at(1, d=2), at(0, d=2), 8.0, "m"),
        (6, None, None, None, None), (7, None, None, None, None), (8, at(9, 29), None, None, None), (9, at(7), at(7), 1.0, "a")]
