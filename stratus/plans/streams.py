"""Streaming jobs over the given tables, each in a fresh lake.

The tables are read as file streams, so the same jobs keep up with tables that
grow by appended files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.plans.bronze import MERGE_AS_OF, SILVER_MERGE_SQL
from stratus.plans.dashboard import DASHBOARD_OVERVIEW_SQL
from stratus.plans.requests import _BODY_OK_SQL, _RESPONSES_SQL
from stratus.sources.tables import BRONZE, RESPONSES, SILVER, Lake, read_table
from stratus.streaming import aggregates, refresh


def table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """A table, stored as one Parquet file or as a folder of them, read as a stream."""
    schema = read_table(spark, tables, name).schema
    # A file stream takes a single file only by pattern; this one matches just the table's own name.
    return spark.readStream.schema(schema).parquet(f"{tables.rstrip('/')}/{name}.parque[t]")


def silver_stream_refresh(spark: SparkSession, tables: str, as_of=MERGE_AS_OF) -> DataFrame:
    """Merge bronze into silver incrementally; returns every row the stream inserted."""
    lake = Lake.for_run(spark, "silver_stream_refresh")
    refresh.refresh(lake, table_stream(spark, tables, BRONZE), as_of, base_silver=read_table(spark, tables, SILVER))
    return lake.read_silver()


SILVER_STREAM_REFRESH_SQL = SILVER_MERGE_SQL


def streaming_dashboard_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """The dashboard's overview figures kept current while silver grows."""
    lake = Lake.for_run(spark, "streaming_dashboard_kpis")
    state = f"{lake.root}/dashboard_totals"
    aggregates.dashboard_totals(table_stream(spark, tables, SILVER), lake.stream_checkpoint("dashboard_totals"), state)
    return aggregates.dashboard_figures(spark.read.parquet(state))


STREAMING_DASHBOARD_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM silver_hourly WHERE date IS NOT NULL) AS rows, o.*
FROM ({DASHBOARD_OVERVIEW_SQL}) o
"""


def streaming_request_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Each request's outcome, maintained as fetch attempts stream in."""
    lake = Lake.for_run(spark, "streaming_request_outcomes")
    changes = f"{lake.bronze_db}.request_outcome_changes"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {changes} (request_id BIGINT, location_id BIGINT, target_date DATE, "
              "attempts INT, final_status INT, succeeded BOOLEAN, batch_id BIGINT) USING parquet")
    aggregates.request_outcome_changes(table_stream(spark, tables, RESPONSES),
                                       lake.stream_checkpoint("request_outcomes"), changes, lake,
                                       lake.stream_generation("request_outcomes"))
    return aggregates.latest_outcomes(lake.read(changes))


STREAMING_REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, any_value(location_id) AS location_id, any_value(target_date) AS target_date,
       count(DISTINCT attempt)::INT AS attempts, arg_max_null(status_code, attempt) AS final_status,
       coalesce(arg_max_null(status_code = 200 AND {_BODY_OK_SQL}, attempt), false) AS succeeded
FROM {_RESPONSES_SQL} GROUP BY request_id
"""
