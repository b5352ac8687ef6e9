"""The layer tables: where they live and how they are read.

Tables given as Parquet files are read by name from a folder
(``<folder>/<name>.parquet``). Tables the jobs write are managed tables in
two namespaces, ``<prefix>_bronze`` and ``<prefix>_silver``, created in a
folder of the caller's choice. Being managed, they can be truncated by the
catalog while keeping their schema.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.flatten import SILVER_DDL, SILVER_NAMES
from stratus.session import new_run_folder

# Names of the tables of the weather flow.
LOCATIONS = "weather_locations"
RESPONSES = "api_responses"
LANDED = "landed_files"
BRONZE = "bronze_payloads"
SILVER = "silver_hourly"

# Schema of bronze as the load writes it: the document whole, with lineage.
# The load time defaults to the wall clock of the insert.
BRONZE_DDL = "payload VARIANT, source_file STRING, doc_index INT, load_ts TIMESTAMP_NTZ DEFAULT localtimestamp()"
# Files already ingested, one row per file: the load's durable record. It
# holds one small row per file, so it is read whole by the load's anti join.
INGESTED_DDL = "source_file STRING, file_date DATE, documents INT, load_ts TIMESTAMP_NTZ"
# Files that could not be loaded.
QUARANTINE_DDL = "file_path STRING, size_bytes BIGINT, modified_at TIMESTAMP, load_ts TIMESTAMP_NTZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Lake:
    """The written layers of one deployment: bronze, silver and load records."""

    spark: SparkSession
    prefix: str
    root: str = ""

    @property
    def bronze_db(self) -> str:
        return f"{self.prefix}_bronze"

    @property
    def silver_db(self) -> str:
        return f"{self.prefix}_silver"

    @property
    def bronze(self) -> str:
        return f"{self.bronze_db}.weather_bronze"

    @property
    def ingested(self) -> str:
        return f"{self.bronze_db}.ingested_files"

    @property
    def quarantine(self) -> str:
        return f"{self.bronze_db}.quarantined_files"

    @property
    def silver_versions(self) -> str:
        return f"{self.silver_db}.silver_versions"

    def silver_version(self) -> tuple[int, str]:
        """Number and table of the silver that holds now; each replacement is the next number."""
        rows = self.read(self.silver_versions).agg(F.max(F.struct("version", "name")).alias("v")).first()
        return tuple(rows["v"]) if rows["v"] else (0, f"{self.silver_db}.weather_silver")

    @property
    def silver(self) -> str:
        return self.silver_version()[1]

    @classmethod
    def create(cls, spark: SparkSession, root: str, prefix: str = "weather") -> "Lake":
        """Create both namespaces under ``root`` and every table that is absent."""
        root = root.rstrip("/")
        lake = cls(spark, prefix, root)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.bronze_db} LOCATION '{root}/bronze'")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {lake.silver_db} LOCATION '{root}/silver'")
        lake.create_bronze()
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.ingested} ({INGESTED_DDL}) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.quarantine} ({QUARANTINE_DDL}) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.streams} (stream STRING, generation INT) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {lake.silver_versions} (version INT, name STRING) USING parquet")
        lake.create_silver()
        return lake

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Lake":
        """A new lake in a fresh folder under the shared root, for one run of a job."""
        folder = new_run_folder(spark, job)
        return cls.create(spark, folder, "w" + folder.rsplit("-", 1)[-1])

    @property
    def streams(self) -> str:
        return f"{self.bronze_db}.stream_generations"

    def stream_generation(self, stream: str) -> int:
        """How often a stream was started over."""
        return self.read(self.streams).where(f"stream = '{stream}'").agg({"generation": "max"}).first()[0] or 0

    def stream_checkpoint(self, stream: str) -> str:
        """Checkpoint folder of a stream's current generation."""
        return f"{self.root}/_checkpoints/{stream}/gen={self.stream_generation(stream)}"

    def reset_stream(self, stream: str) -> None:
        """Start the stream over: the next run consumes its source from the beginning."""
        generation = self.stream_generation(stream) + 1
        self.spark.createDataFrame([(stream, generation)], "stream string, generation int").write.insertInto(self.streams)

    def create_bronze(self, replace: bool = False) -> None:
        """Create bronze (``replace`` drops an existing one first)."""
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.bronze}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.bronze} ({BRONZE_DDL}) USING parquet")

    def location(self, table: str) -> str:
        """Storage folder of a lake table."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"]

    def create_silver(self, replace: bool = False) -> None:
        """Create silver empty, typed by the flatten's projection, laid out by date."""
        if replace:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.silver}")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.silver} ({SILVER_DDL}) USING parquet PARTITIONED BY (date)")

    def read(self, table: str) -> DataFrame:
        """A lake table as it is now.

        Streaming micro-batches write through their own session, so the
        cached file listing of this session is refreshed first.
        """
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def measures(self) -> list[str]:
        """The columns of a widened silver beyond its own."""
        return [c for c in self.read(self.silver).columns if c not in SILVER_NAMES]

    def read_silver(self, measures: bool = False) -> DataFrame:
        """Silver as it is now, with ``measures`` also the columns it was widened by."""
        return self.read(self.silver).select(*SILVER_NAMES, *(self.measures() if measures else ()))

    def read_bronze(self) -> DataFrame:
        return self.read(self.bronze)

    def append(self, table: str, df: DataFrame) -> None:
        """Append by column name (partition columns sit last in the table)."""
        order = self.read(table).columns
        df.select(*order).write.insertInto(table)

    def append_silver(self, rows: DataFrame) -> None:
        """Append rows to silver, clustered by date.

        Range partitioning on (date, place, hour) puts each date's rows in a
        contiguous run of tasks: a small date lands in one file, a date
        holding a large share of the batch is split over as many tasks as
        its size needs, and AQE merges small partitions. Measures of a widened
        silver that ``rows`` lack are NULL.
        """
        absent = [m for m in self.measures() if m not in rows.columns]
        rows = rows.withColumns({m: F.lit(None).cast("double") for m in absent})
        self.append(self.silver, rows.repartitionByRange("date", "city", "country", "hour"))

    def replace_silver(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of silver's.

        They are written to a table of their own. One row in the list of versions, written
        last, makes that table silver, so readers find the old rows or the new ones, whenever the
        job may stop. The old table is kept. ``rows`` may read silver itself. Only one job may write silver at a time.
        Columns of ``rows`` beyond silver's own are measures, which later merges fill too.
        """
        version, _ = self.silver_version()
        name = f"{self.silver_db}.weather_silver_{uuid.uuid4().hex[:12]}"
        columns = ", ".join([SILVER_DDL, *(f"{c} double" for c in rows.columns if c not in SILVER_NAMES)])
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (date)")
        self.append(name, rows.repartitionByRange("date", "city", "country", "hour"))
        self.spark.createDataFrame([(version + 1, name)], "version int, name string").coalesce(1).write.insertInto(self.silver_versions)

    def truncate(self, table: str) -> None:
        """Empty a table and keep its schema."""
        self.spark.sql(f"TRUNCATE TABLE {table}")
