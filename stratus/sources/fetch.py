"""History fetch from the weather service, run on the executors.

Requests are a DataFrame of ``(location_id, query, target_date)``. Each
partition opens one HTTP session and issues one GET per request with a
timeout, retrying on 429, 500, 502, 503, 504 and timeouts with exponential
backoff. Every attempt becomes one row of the fetch log, the same shape as
the service log the monitoring jobs read, so a fetch is audited like any
other. The partition count caps how many requests run at once, which is the
knob for the service's rate limit.

The access key is sent as a request parameter and never written: not in
the log, not in error texts, not in paths.

Spark may run a task twice (lost executor). A fetch is a side effect, so
materialise the log once (checkpoint or write) before using it twice, and
keep speculation off.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import time
import urllib.parse
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.casts import as_utc_timestamp
from stratus.functions.time import local_date
from stratus.session import ship_with_tasks

# Service endpoint path and query parameters of a history request.
HISTORY_PATH = "/v1/history.json"
# Status codes that are retried.
RETRY_STATUSES = (429, 500, 502, 503, 504)
# Log rows handed on at once, so that a partition's responses are never held together.
ROWS_PER_CHUNK = 100

LOG_SCHEMA = ("response_id bigint, request_id bigint, location_id bigint, query string, target_date date, attempt int, status_code int, "
              "body string, error string, fetched_at timestamp, elapsed_ms int")


class Response:
    """What a transport returns for one GET: status and body text."""

    def __init__(self, status: int, text: str):
        self.status = status
        self.text = text


class HttpTransport:
    """HTTP(S) GET over one connection that stays open between requests."""

    def __init__(self):
        self.connection = None

    def get(self, url: str, params: dict, timeout: float) -> Response:
        parts = urllib.parse.urlsplit(url)
        if self.connection is None:
            kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
            self.connection = kind(parts.netloc, timeout=timeout)
        try:
            self.connection.request("GET", f"{parts.path}?{urllib.parse.urlencode(params)}")
            answer = self.connection.getresponse()
            return Response(answer.status, answer.read().decode("utf-8"))
        except Exception:
            self.connection.close()
            self.connection = None
            raise


def _redact(text: str, secret: str) -> str:
    return text.replace(secret, "***") if secret else text


def fetch_partition(rows: Iterator[pd.DataFrame], transport_factory: Callable[[], object], base_url: str,
                    api_key: str, timeout: float, retries: int, backoff: float,
                    sleep: Callable[[float], None] = time.sleep) -> Iterator[pd.DataFrame]:
    """Fetch every request of one partition; yield the attempt log."""
    transport = transport_factory()
    url = base_url.rstrip("/") + HISTORY_PATH
    columns = [column.split()[0] for column in LOG_SCHEMA.split(", ")]
    log = lambda out: pd.DataFrame(out, columns=columns).astype(
        {"status_code": "Int32", "attempt": "int32", "elapsed_ms": "int32"})
    out = []
    for batch in rows:
        for rec in batch.itertuples(index=False):
            day = pd.Timestamp(rec.target_date).date()
            params = {"key": api_key, "q": rec.query, "dt": day.isoformat(), "aqi": "no"}
            for attempt in range(1, retries + 2):
                started = time.monotonic()
                fetched_at = dt.datetime.now(dt.timezone.utc)
                status, body, error = None, None, None
                try:
                    resp = transport.get(url, params, timeout)
                    status, body = int(resp.status), resp.text
                except TimeoutError as e:
                    error = _redact(f"timeout: {e}", api_key)
                except (OSError, http.client.HTTPException, UnicodeDecodeError) as e:
                    error = _redact(f"transport error: {type(e).__name__}", api_key)
                elapsed = int((time.monotonic() - started) * 1000)
                out.append((rec.request_id + attempt, rec.request_id, rec.location_id, rec.query, day, attempt, status, body, error,
                            pd.Timestamp(fetched_at), elapsed))
                retry = status is None or status in RETRY_STATUSES
                if not retry or attempt > retries:
                    break
                sleep(backoff * (2 ** (attempt - 1)))
            if len(out) >= ROWS_PER_CHUNK:
                yield log(out)
                out = []
    yield log(out)


def fetch_history(requests: DataFrame, api_key: str, base_url: str,
                  transport_factory: Callable[[], object] = HttpTransport, timeout: float = 10.0,
                  retries: int = 3, backoff: float = 1.0, partitions: int | None = None) -> DataFrame:
    """The attempt log of fetching every request, computed on the executors.

    Each request of each call has its own ``request_id``, each attempt its
    ``response_id``. Fails early, before any task starts, when the key is
    missing.
    """
    if not api_key:
        raise ValueError("the weather service access key is missing")
    if partitions:
        requests = requests.repartition(partitions)
    request_id = F.shiftrightunsigned(F.xxhash64(F.lit(uuid.uuid4().hex), "location_id", "query", "target_date"), 1)
    cols = requests.select(request_id.alias("request_id"), "location_id", "query", "target_date")
    ship_with_tasks(sys.modules[__name__], sys.modules[getattr(transport_factory, "__module__", __name__)])

    def run(rows):
        return fetch_partition(rows, transport_factory, base_url, api_key, timeout, retries, backoff)

    return cols.mapInPandas(run, LOG_SCHEMA)


def run_target_date(run_at, zone: str):
    """The date a scheduled run fetches: the calendar date of its run time (UTC unless it has an offset) in ``zone``."""
    return local_date(as_utc_timestamp(run_at), zone)


def extract_day(locations: DataFrame, run_at, zone: str, landing_root: str, fetch: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A scheduled run: fetch every active location for the run's date and land the documents.

    ``fetch`` takes the requests and returns their attempt log: ``fetch_history``
    with its key and address bound, or ``fetch_recorded`` with a log.
    Returns the manifest: one row per location with the final status and,
    when its document was landed, its folder. The run lands every successful
    document into new files of that date's folder. What earlier runs landed
    there stays, so a place that fails in a rerun keeps its document; of
    repeated ones the merge takes the first. A run without success writes nothing.
    """
    from stratus.operators.requests import body_document, has_day_list
    from stratus.sources.landing import write_documents

    day = run_target_date(run_at, zone)
    requests = locations.where(F.col("active")).select("location_id", "query", day.alias("target_date"))
    log = fetch(requests).checkpoint(eager=True)
    final = (log.groupBy("location_id", "query", "target_date")
             .agg(F.max_by(F.struct("status_code", "body"), "attempt").alias("f"),
                  F.max("attempt").alias("attempts")))
    ok = F.coalesce((F.col("f.status_code") == 200) & has_day_list(body_document(F.col("f.body"))), F.lit(False))
    manifest = final.select("location_id", "query", "target_date", "attempts",
                            F.col("f.status_code").alias("status_code"), ok.alias("succeeded"),
                            F.col("f.body").alias("body")).checkpoint(eager=True)
    good = manifest.where(F.col("succeeded"))
    landed = not good.isEmpty()
    if landed:
        write_documents(good.withColumnRenamed("target_date", "file_date"), landing_root, replace=False)
    return manifest.select(
        "location_id", "query", "target_date", "attempts", "status_code", "succeeded",
        F.when(F.lit(landed) & F.col("succeeded"),
               F.format_string("date=%s", F.date_format("target_date", "yyyy-MM-dd"))).alias("landed_folder"))
