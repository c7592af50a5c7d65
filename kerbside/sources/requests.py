"""Building and fetching API requests on the executors.

``request_table`` turns the logged request parameters into URLs and headers with built-in
string functions. ``fetch_responses`` runs the GETs inside ``mapInPandas``: requests are
spread over ``partitions`` tasks (which also caps concurrency per service), each task sends its
rows through a transport and yields the landed rows. The API key is added only inside the task
and never stored: landed URLs carry '***' in its place.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import checkpointed, run_folder
from kerbside.tables import read_table

# Base URLs of the three services as landed in the responses table.
SERVICE_URLS = {
    "stations": "https://stations.api.example/v1.json",
    "complaints": "https://complaints.api.example/complaintsByVehicle",
    "vehicle": "https://economy.api.example/ws/rest/vehicle",
}

LANDED_SCHEMA = (
    "request_id bigint, endpoint string, url string, status_code int, content_type string, "
    "fetched_at timestamp_ntz, body string, error string, attempts int"
)


def percent_encode(c: Column) -> Column:
    """UTF-8 percent-encoding: letters, digits and - . _ ~ stay, space is %20, the rest %XX.

    ``url_encode`` is form encoding (space as '+', '*' kept, '~' encoded), corrected here.
    """
    enc = F.url_encode(F.coalesce(c, F.lit("")))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def complaints_url(base: str) -> Column:
    """The URL that asks for the complaints about a vehicle (``make``, ``model``, ``model_year``)."""
    return F.concat(
        F.lit(base + "?make="), percent_encode(F.col("make")),
        F.lit("&model="), percent_encode(F.col("model")), F.lit("&modelYear="), percent_encode(F.col("model_year")),
    )


def request_table(requests: DataFrame, urls: dict[str, str] | None = None) -> DataFrame:
    """URL and accept header of every logged request; values keep their case, null is empty."""
    urls = {**SERVICE_URLS, **(urls or {})}
    stations = F.concat(
        F.lit(urls["stations"] + "?access="), percent_encode(F.col("access")),
        F.lit("&fuel_type="), percent_encode(F.col("fuel_type")), F.lit("&state="), percent_encode(F.col("state")),
    )
    complaints = complaints_url(urls["complaints"])
    vehicle = F.concat(F.lit(urls["vehicle"] + "/"), F.coalesce(F.col("vehicle_id").cast("string"), F.lit("")))
    url = (
        F.when(F.col("dataset") == "stations", stations)
        .when(F.col("dataset") == "complaints", complaints)
        .when(F.col("dataset") == "vehicle", vehicle)
    )
    return requests.select("request_id", "dataset", url.alias("url"), F.col("accept_header").alias("accept"))


HELD_CHARS = 8 << 20

Transport = Callable[[dict], tuple[int | None, str | None, str | None, str | None]]


class HttpTransport:
    """GET over HTTP(S) with a timeout; returns (status, content type, body, error)."""

    def __init__(self, api_key: str | None = None, timeout: float = 30.0):
        self.api_key = api_key
        self.timeout = timeout

    def __call__(self, row: dict):
        url = row["url"]
        if self.api_key and row.get("dataset") == "stations":
            url = f"{url}&api_key={self.api_key}"
        headers = {"Accept": row["accept"]} if row.get("accept") else {}
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return resp.status, resp.headers.get("Content-Type"), body, None
        except urllib.error.HTTPError as e:
            body = e.read().decode("utf-8", errors="replace") if e.fp else None
            return e.code, e.headers.get("Content-Type") if e.headers else None, body, None
        except (urllib.error.URLError, OSError, ValueError) as e:
            return None, None, None, f"{type(e).__name__}: {e}"


_KEY_VALUE = re.compile(r"([?&]api_key=)[^&#]*", re.IGNORECASE)


def _landed_url(url: str | None) -> str | None:
    """The URL as stored: any api_key value replaced by '***'."""
    return None if url is None else _KEY_VALUE.sub(r"\1***", url)


def failed(status_code: Column, error: Column) -> Column:
    """Whether a request ended with an HTTP error, or without any answer."""
    return F.coalesce(status_code.between(400, 599), F.lit(False)) | error.isNotNull()


def fetch_responses(requests: DataFrame, transport: Transport, partitions: int = 64, tries: int = 1, pause: float = 0.0) -> DataFrame:
    """GET every request row (request_id, dataset, url, accept) on the executors.

    Returns one landed row per request: status, content type, body, fetch time, an error text when
    no HTTP answer came back, and the ``attempts`` made. After an HTTP error or no answer a request is
    tried again, up to ``tries`` times in all (a column ``tries`` sets this for each row), with a pause
    in seconds that doubles each time; the transport finds the number of the try in ``attempt``. Land
    the result (``write``) before using it more than once, or Spark will send the requests again.
    """

    def answer(row: dict) -> dict:
        most = row.get("tries") or tries
        for attempt in range(1, int(most) + 1):
            status, ctype, body, error = transport({**row, "attempt": attempt})
            if error is None and not 400 <= (status or 0) <= 599:
                break
            if pause and attempt < most:
                time.sleep(pause * 2 ** (attempt - 1))
        return {
            "request_id": row["request_id"], "endpoint": row["dataset"], "url": _landed_url(row["url"]),
            "status_code": status, "content_type": ctype,
            "fetched_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), "body": body, "error": error, "attempts": attempt,
        }

    def landed(rows: list[dict]) -> pd.DataFrame:
        frame = pd.DataFrame(rows)
        frame["status_code"] = frame["status_code"].astype("Int32")
        return frame

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for pdf in batches:
            for row in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                rows.append(answer(row))
                size += len(rows[-1]["body"] or "")
                # Bodies can be large: a task holds a few megabytes of them at a time.
                if size >= HELD_CHARS:
                    yield landed(rows)
                    rows, size = [], 0
        if rows:
            yield landed(rows)

    spread = requests.repartition(partitions, "request_id")
    return spread.mapInPandas(fetch, LANDED_SCHEMA)


class FetchFailed(RuntimeError):
    """Some requests have failed for good."""


def land_responses(fetched: DataFrame, path: str, fail_on_error: bool = False) -> DataFrame:
    """Append fetched responses to the Parquet table at ``path`` and return them.

    With ``fail_on_error`` nothing lands if any request has failed; the job then ends with an error.
    """
    rows = checkpointed(fetched)
    if fail_on_error:
        lost = rows.filter(failed(F.col("status_code"), F.col("error"))).count()
        if lost:
            raise FetchFailed(f"{lost} requests failed; nothing was landed")
    rows.write.mode("append").parquet(path)
    return rows


class ReplayTransport:
    """Answers from the list ``recorded`` on the request row, one for each try.

    Used to re-land a recorded capture offline through the same fetch path.
    """

    def __call__(self, row: dict):
        known = row.get("recorded")
        if known is None or len(known) < row["attempt"]:
            return None, None, None, "no recorded response"
        answer = known[row["attempt"] - 1]
        return answer["status_code"], answer["content_type"], answer["body"], None


def recorded_answers(responses: DataFrame) -> DataFrame:
    """(request_id, recorded, answers): the distinct responses of each request in the order they came
    in, and their ids. A request has as many as it was tried."""
    one = responses.groupBy("request_id", "response_id").agg(
        F.min(F.struct("fetched_at", "response_id", "status_code", "content_type", "body")).alias("r")
    )
    lists = one.groupBy("request_id").agg(F.array_sort(F.collect_list("r")).alias("recorded"))
    return lists.withColumn("answers", F.col("recorded.response_id"))


def replay_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Request rows with their recorded responses, for replay; ``tries`` is their number."""
    table = request_table(requests).join(recorded_answers(responses).drop("answers"), "request_id", "left")
    return table.withColumn("tries", F.size("recorded")).fillna(1, ["tries"])


def fetch_with_retries(
    requests: DataFrame, responses: DataFrame, path: str, fail_on_error: bool = False, partitions: int = 64
) -> DataFrame:
    """Fetches every request for which responses were recorded, trying again after HTTP errors while
    an answer is left, and lands the last answer of each in the table at ``path``.

    Returns request_id, ``attempts`` (answers used), response_id and status_code of the last one, and
    whether it is an error.
    """
    known = checkpointed(recorded_answers(responses))
    asked = request_table(requests).join(known, "request_id").withColumn("tries", F.size("recorded"))
    landed = land_responses(fetch_responses(asked.drop("answers"), ReplayTransport(), partitions), path, fail_on_error)
    return landed.join(known.select("request_id", "answers"), "request_id").select(
        "request_id", "attempts", F.element_at("answers", F.col("attempts")).alias("response_id"), "status_code",
        failed(F.col("status_code"), F.col("error")).alias("failed"),
    )


def run_request_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_table(read_table(spark, tables_dir, "fetch_requests"))


def run_fetch_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-land every logged request through the executor fetch path, answered from the recorded
    responses (no network is used), and write the landed rows."""
    rows = replay_requests(read_table(spark, tables_dir, "fetch_requests"), read_table(spark, tables_dir, "api_responses"))
    parts = max(1, spark.sparkContext.defaultParallelism)
    landed = fetch_responses(rows, ReplayTransport(), partitions=parts)
    path = run_folder(spark, "fetched-responses")
    landed.write.parquet(path)
    return spark.read.parquet(path)


def run_fetch_with_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes of all logged requests, answered from their recorded responses."""
    requests, responses = (read_table(spark, tables_dir, name) for name in ("fetch_requests", "api_responses"))
    parts = max(1, spark.sparkContext.defaultParallelism)
    return fetch_with_retries(requests, responses, run_folder(spark, "fetched-with-retries"), partitions=parts)
