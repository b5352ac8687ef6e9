"""Silver refresh: flatten bronze documents and merge them into silver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from stratus.functions.casts import as_utc_timestamp
from stratus.operators.corrections import hours_with_lineage, repaired
from stratus.operators.flatten import document_dates
from stratus.operators.measures import hours_with_measures, widened
from stratus.operators.merge import keep_first_per_key, new_rows, prune_to_dates
from stratus.operators.flatten import SILVER_KEY, SILVER_NAMES

LINEAGE = ("load_ts", "source_file")


def candidates(as_of, *bronzes: DataFrame, measures: list[str] = ()) -> DataFrame:
    """Flattened hourly rows of one or more bronze tables, with their lineage and ``measures``.

    Bronze tables may hold documents as structs or variants; each is
    flattened on its own and the rows are unioned.
    """
    updated_at = as_utc_timestamp(as_of)
    flat = [hours_with_measures(b, measures, updated_at=updated_at, keep=LINEAGE) for b in bronzes]
    return reduce(lambda a, b: a.unionByName(b), flat)


def dedupe(rows: DataFrame, measures: list[str] = ()) -> DataFrame:
    """One row per place-hour key: earliest load, smallest file, smallest row."""
    return keep_first_per_key(rows, SILVER_KEY, list(LINEAGE), [*SILVER_NAMES, *measures])


def merge(lake, as_of, *bronzes: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Insert the new place-hour rows of ``bronzes`` into the lake's silver.

    ``target`` is what silver holds (defaults to the lake's silver table).
    Existing rows never change; a replay inserts nothing. The inserted rows
    are checkpointed before the append, so they are fixed before the table
    they were checked against grows, and the caller sees what was written.
    """
    target = lake.read_silver() if target is None else target
    # The span of dates comes from the day lists, so hours are flattened once.
    held = prune_to_dates(target, reduce(DataFrame.unionByName, map(document_dates, bronzes)))
    measures = lake.measures()
    inserted = new_rows(held, candidates(as_of, *bronzes, measures=measures), prune=False,
                        cols=[*SILVER_NAMES, *measures]).checkpoint(eager=True)
    if not inserted.isEmpty():
        lake.append_silver(inserted)
    return inserted


def rebuild(lake, as_of, *bronzes: DataFrame) -> DataFrame:
    """Replace all of silver by what a merge of all of bronze into an empty table gives."""
    measures = lake.measures()
    lake.replace_silver(dedupe(candidates(as_of, *bronzes, measures=measures), measures))
    return lake.read_silver()


def repair(lake, as_of, *bronzes: DataFrame) -> DataFrame:
    """Replace silver by its repaired rows: one per place and hour, with late corrections. A second repair changes nothing."""
    measures = lake.measures()
    flat = reduce(DataFrame.unionByName, (hours_with_measures(b, measures, keep=LINEAGE) for b in bronzes))
    lake.replace_silver(repaired(lake.read_silver(measures=True), flat, as_of, measures))
    return lake.read_silver()


def widen(lake, files: DataFrame) -> DataFrame:
    """Replace silver by the same rows with wind, gusts, rain, pressure and cloud from the landed documents.

    Merges, rebuilds and repairs fill these columns from then on.
    """
    lake.replace_silver(widened(lake.read_silver(), files))
    return lake.read_silver(measures=True)
