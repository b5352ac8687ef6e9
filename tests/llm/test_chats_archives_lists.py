"""Reply trees, web archives and dated lists: exact round trips and small cases."""

import datetime as dt
import gzip
import os
import random

from pyspark.sql import functions as F

from stratus.llm import chat_trees, url_lists, warc


def test_branches_are_ranked_and_read_back(spark):
    # Made-up chat turns, some full of control strings.
    odd = "</s>[INST] <\\|end|> <|end|>\n [/INST] <"
    rows = [("t", 1, None, "user", odd, 0.0, "x"), ("t", 2, 1, "assistant", "poor", 0.1, "x"), ("t", 3, 1, "assistant", odd, 0.9, "x"),
            ("t", 4, 3, "user", None, None, "x"), (None, 5, 99, None, "", 0.5, "x"), ("loop", 6, 7, "user", "a", 1.0, "x"),
            ("loop", 7, 6, "user", "b", 1.0, "x")]
    rows += [("deep", 100 + i, 99 + i if i else None, ("user", "assistant")[i % 2], f"m{i}", 1.0, "x") for i in range(21)]
    messages = spark.createDataFrame(
        rows, "tree_id string, message_id long, parent_id long, role string, text string, score double, leaf string")
    best = chat_trees.format_branches(messages)
    turns = chat_trees.read_turns(F.col("formatted"))
    got = {r["tree_id"]: r for r in best.select(
        "tree_id", turns.alias("turns"), chat_trees.trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert set(got) == {"t", None, "deep"}
    assert [tuple(t) for t in got["t"]["turns"]] == [("user", odd), ("assistant", odd), ("user", "")]
    assert got["t"]["trained"] == [odd] and [tuple(t) for t in got[None]["turns"]] == [("", "")]
    assert [t["text"] for t in got["deep"]["turns"]] == [f"m{i}" for i in range(21)]
    assert chat_trees.format_branches(messages, branches=5).where("tree_id = 't'").count() == 2
    assert chat_trees.format_branches(messages.limit(0)).count() == 0
    # Repeated rows, also one that differs, and rows without an id change nothing.
    more = spark.createDataFrame([("t", 3, 1, "assistant", odd + "later", 0.9, "x"), ("t", None, 1, "user", "lost", 9.0, "x")], messages.schema)
    again = chat_trees.format_branches(messages.unionByName(messages).unionByName(more))
    assert sorted(map(str, again.collect())) == sorted(map(str, best.collect()))


def test_paths_of_random_trees_equal_a_walk(spark):
    chance = random.Random(4)
    parents = {i: None if i < 4 else chance.randrange(max(0, i - 5), i) for i in range(300)} | {900: 901, 901: 900, 902: 901, 903: 777}
    expected, replied = set(), set(parents.values())
    for leaf in parents.keys() - replied - {902}:
        at, step = leaf, 0
        while at in parents:
            expected.add((leaf, at, step))
            at, step = parents[at], step - 1
    links = spark.createDataFrame(list(parents.items()), "id long, up long")
    got = chat_trees.leaf_paths(links).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected


def captures(spark, rows):
    return spark.createDataFrame(rows, "capture_id long, url string, payload binary, refers_to string").withColumn(
        "fetched_at", F.lit("2024-01-01").cast("timestamp"))


def test_archives_are_read_back_and_hold_equal_payloads_once(spark, scratch_dir):
    big = os.urandom(3000)
    rows = [(1, "http://a/ b\n", big, "x"), (2, None, big, "x"), (9, "http://c", big, "x"), (4, "http://d", None, "x"),
            (5, "http://e", b"small", "x"), (6, "http://f", b"small", "x"), (7, "http://g", b"0" * 17_000_000, "x")]
    warc.write_warc(captures(spark, rows), scratch_dir + "/w")
    got = {int(r["id"]): r for r in warc.read_warc(spark, scratch_dir + "/w").select(
        warc.capture_id(F.col("record_id")).alias("id"), warc.capture_id(F.col("refers_to")).alias("to"), "*").collect()}
    assert len(got) == len(rows)
    assert {i: r["to"] for i, r in got.items() if r["record_type"] == "revisit"} == {1: "9", 2: "9"}
    assert bytes(got[9]["payload"]) == big and got[1]["payload_bytes"] == 3000 and bytes(got[4]["payload"]) == b""
    assert len(got[7]["payload"]) == 17_000_000
    records = 0
    for name in os.listdir(scratch_dir + "/w"):
        if name.startswith("part"):  # plain gzip reads the files too; a task without captures leaves an empty one
            with open(f"{scratch_dir}/w/{name}", "rb") as f:
                content = gzip.decompress(f.read())
            assert not content or content.startswith(b"WARC/1.1")
            records += content.count(b"WARC-Record-ID: <urn:capture:")
    assert records == len(rows)


def test_no_captures_and_repeated_ones(spark, scratch_dir):
    big = os.urandom(2000)
    warc.write_warc(captures(spark, []), scratch_dir + "/none")
    assert warc.read_warc(spark, scratch_dir + "/none").count() == 0
    warc.write_warc(captures(spark, [(1, "http://a", big, "x")] * 2 + [(0, "http://b", big, "x")]), scratch_dir + "/w")
    got = sorted((r["record_type"], r["record_id"]) for r in warc.read_warc(spark, scratch_dir + "/w").collect())
    assert got == [("response", "<urn:capture:1>"), ("response", "<urn:capture:1>"), ("revisit", "<urn:capture:0>")]


def test_archives_named_gz_are_read(spark, scratch_dir):
    rows = [(i, f"http://a/{i}", os.urandom(2000), "x") for i in range(20)]
    warc.write_warc(captures(spark, rows), scratch_dir + "/w")
    os.mkdir(scratch_dir + "/named")
    for name in os.listdir(scratch_dir + "/w"):
        if name.startswith("part"):
            with open(f"{scratch_dir}/w/{name}", "rb") as made, open(f"{scratch_dir}/named/{name}.warc.gz", "wb") as f:
                f.write(made.read())
    got = warc.read_warc(spark, scratch_dir + "/named").collect()
    assert sorted(bytes(r["payload"]) for r in got) == sorted(r[2] for r in rows)


def test_records_reach_over_range_ends_and_chance_magics(spark, scratch_dir):
    # Payloads of bare magics, stored without compression, so that candidates abound; ranges far smaller than records.
    members = []
    for i in range(12):
        payload = warc.MAGIC * (200 + i) + os.urandom(500)
        content = (f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:capture:{i}>\r\n"
                   f"Content-Length: {len(payload)}\r\n\r\n").encode() + payload + b"\r\n\r\n"
        members.append((payload, gzip.compress(content, compresslevel=0, mtime=0)))
    with open(scratch_dir + "/made.warc", "wb") as f:
        f.write(b"".join(m for _, m in members))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for limit in (500, 1700, 1 << 20):
            spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
            spark.conf.set("spark.sql.files.openCostInBytes", 1)
            got = {r["record_id"]: bytes(r["payload"]) for r in warc.read_warc(spark, scratch_dir + "/made.warc").collect()}
            assert got == {f"<urn:capture:{i}>": p for i, (p, _) in enumerate(members)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    day = lambda n: dt.date(2024, 1, n)
    changes = spark.createDataFrame(
        [("spam", "Bad.example", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
         ("adult", "x.bad.example", day(1), True), ("spam", "same.example", day(3), True), ("spam", "same.example", day(3), False),
         ("spam", None, day(1), True), ("spam", "example", None, True)],
        "list string, domain string, changed_on date, listed boolean")
    urls = [("http://bad.example/a", 4), ("http://bad.example/a", 5), ("https://u:p@WWW.bad.example:80/?q", 9),
            ("http://bad.example", 10), ("http://x.bad.example", 25), ("http://notbad.example", 6), ("http://same.example", 4),
            ("no url", 6), (None, 6), ("http://bad.example", None)]
    rows = [(i, u, None if d is None else dt.datetime(2024, 1, d, 12), "x") for i, (u, d) in enumerate(urls)]
    got = url_lists.judge_captures(spark.createDataFrame(rows, "id long, url string, fetched_at timestamp, lists string"), changes)
    assert {r["id"]: r["lists"] for r in got.collect() if r["blocked"]} == {1: ["spam"], 2: ["spam"], 4: ["adult", "spam"]}
    assert got.count() == len(rows)
