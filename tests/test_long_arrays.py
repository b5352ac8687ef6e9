"""Landed arrays of any length: cut between their elements, loaded whole."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from stratus.functions.json_arrays import cut_array
from stratus.functions.json_docs import count_documents, with_documents
from stratus.sources import bronze
from stratus.sources.landing import read_files
from stratus.sources.tables import Lake
from tests.builders import files_df


def awkward_values(seed: int) -> list:
    """Made-up values full of the characters that matter to a scanner."""
    draw = random.Random(seed)
    text = lambda: "".join(draw.choice('[]{},:"\\é \n') for _ in range(draw.randrange(12)))
    return [draw.choice((text(), [text(), [1, []]], {text(): text(), "a": {"b": [{}]}}, 1.5, None, True)) for _ in range(80)]


@pytest.mark.parametrize("seed", range(20))
def test_pieces_hold_all_elements_in_order(seed):
    values = awkward_values(seed)
    text = " \n" + json.dumps(values, ensure_ascii=seed % 2 == 0, indent=seed % 3 or None) + "\n"
    for piece, block in ((1, 7), (40, 16), (300, 64), (10**6, 10**6)):
        pieces = cut_array(text, piece, block)
        assert [v for _, p in pieces for v in json.loads(p)] == values
        firsts = [len(json.loads(p)) for _, p in pieces]
        assert [i for i, _ in pieces] == [sum(firsts[:k]) for k in range(len(pieces))]


@pytest.mark.parametrize("text", ['[1, 2', '[1,,2]', '[1,2,]', '[1, ,2]', '[1] [2]', '{"a": [1]}', '[1}', '["a, 2]', "[1, NaN]", "[{]}", "[1]]", "", "[,1]"])
def test_what_is_no_array_is_not_cut(text):
    assert cut_array(text, 1, 4) is None


def test_empty_array():
    assert cut_array("[ ]", 1, 4) == [(0, "[ ]")]


def test_long_and_short_files_give_the_same_documents(spark):
    documents = [{"n": i, "text": "x" * 50} for i in range(100)]
    files = {"long.json": json.dumps(documents), "cut.json": json.dumps(documents)[:-1], "one.json": json.dumps(documents[0]),
             "lines.json": "\n".join(map(json.dumps, documents)), "empty.json": "", "repeated.json": '[{"a": 1, "a": 2}, {"b": 3}]'}
    for limit in (10**9, 1000, 10):
        found = with_documents(files_df(spark, files), long_text=limit)
        assert {tuple(r) for r in count_documents(found, "file_path").collect()} == {
            ("long.json", "array", 100), ("cut.json", "invalid", 0), ("one.json", "object", 1), ("lines.json", "lines", 100),
            ("empty.json", "empty", 0), ("repeated.json", "array", 2)}


def test_a_long_file_is_cut_and_loaded_whole(spark, scratch_dir):
    n, folder = 2_000, os.path.join(scratch_dir, "raw", "date=2024-01-01")
    os.makedirs(folder)
    with open(os.path.join(folder, "big.json"), "w") as file:
        for i in range(n):
            file.write(("," if i else "[") + json.dumps({"location": {"name": f"Place {i}"}, "note": "a" * 10_000}))
        file.write("]")
    lake = Lake.create(spark, os.path.join(scratch_dir, "lake"), "t_long")
    bronze.load(lake, read_files(spark, os.path.join(scratch_dir, "raw")), "2025-01-15 01:00:00")
    rows = lake.read_bronze().select("doc_index", F.variant_get("payload", "$.location.name", "string").alias("name"))
    assert rows.where(F.col("name") == F.concat(F.lit("Place "), F.col("doc_index").cast("string"))).distinct().count() == n
    assert lake.read(lake.quarantine).isEmpty() and lake.read(lake.ingested).first()["documents"] == n
