"""Raw API responses: validation and parsing into records.

Bodies are read with ``from_json`` and declared schemas, which take bodies of any size: the record
array of an envelope becomes a list of JSON texts, and each of these small texts is then read
field by field. Nothing but the strictness check leaves the JVM. The strictness check ("exactly one complete JSON value") is an Arrow-batched
helper around Python's ``json`` module, because the JVM parser ignores text after the first value.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.numbers import whole_number
from kerbside.session import run_folder
from kerbside.tables import read_table

# The array that holds the records of each endpoint's JSON envelope.
ENVELOPE_KEYS = {"stations": "fuel_stations", "complaints": "results"}

STATION_RECORD_FIELDS = [
    ("id", "bigint"), ("fuel_type_code", "string"), ("station_name", "string"), ("city", "string"),
    ("state", "string"), ("country", "string"), ("access_code", "string"), ("access_days_time", "string"),
    ("updated_at", "string"), ("ev_level2_evse_num", "double"), ("ev_network", "string"),
    ("ev_connector_types", "array<string>"),
]

COMPLAINT_RECORD_FIELDS = [
    ("odiNumber", "bigint"), ("manufacturer", "string"), ("crash", "boolean"), ("fire", "boolean"),
    ("numberOfInjuries", "int"), ("numberOfDeaths", "int"), ("dateOfIncident", "string"),
    ("dateComplaintFiled", "string"), ("vin", "string"), ("components", "string"), ("summary", "string"),
    ("products", "array<struct<type:string,productYear:string,productMake:string,productModel:string,"
                 "manufacturer:string,size:string>>"),
]


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _kind(body: str | None) -> str | None:
    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    return "scalar"


@F.pandas_udf(T.StringType())
def _json_kind_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(_kind, na_action="ignore")


def json_kind(c: Column | str) -> Column:
    """'object', 'array' or 'scalar' when the text is exactly one JSON value (white space around
    it allowed), else null."""
    return _json_kind_udf(F.col(c) if isinstance(c, str) else c)


def envelope_array(endpoint: Column, body: Column) -> Column:
    """The records of a stations or complaints envelope as JSON texts, null when absent or not an
    array. If a key is repeated, its last value counts."""
    schema = ", ".join(f"`{key}` array<string>" for key in ENVELOPE_KEYS.values())
    doc, out = F.from_json(body, schema), F.lit(None).cast("array<string>")
    for name, key in ENVELOPE_KEYS.items():
        out = F.when(endpoint == name, doc[key]).otherwise(out)
    return out


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every landed response row with its ``status`` and ``records`` (no deduplication).

    Status: 'http_error' (status code not 200), 'not_json' (not exactly one JSON value),
    'no_records' (not an object, or no record array for stations and complaints), 'ok'.
    Records: the array length for usable stations and complaints bodies, 1 for a usable
    vehicle body, 0 otherwise. The content type is not consulted.
    """
    rows = responses.withColumn("_kind", json_kind("body"))
    arr = envelope_array(F.col("endpoint"), F.col("body"))
    enveloped = F.col("endpoint").isin(list(ENVELOPE_KEYS))
    status = (
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(F.col("_kind").isNull(), F.lit("not_json"))
        .when(F.col("_kind") != "object", F.lit("no_records"))
        .when(enveloped & arr.isNull(), F.lit("no_records"))
        .otherwise(F.lit("ok"))
    )
    records = F.when(status != "ok", F.lit(0)).when(enveloped, F.size(arr)).otherwise(F.lit(1))
    out = rows.withColumns({"status": status, "records": records.cast("int")})
    return out.drop("_kind")


def response_validation(responses: DataFrame) -> DataFrame:
    """Status and record count of every distinct response.

    Classification is narrow; only the small result is deduplicated by response_id.
    """
    out = classify_responses(responses).select("response_id", "request_id", "endpoint", "status", "records")
    return out.dropDuplicates(["response_id"])


def _record_fields(fields: list[tuple[str, str]], record: Column) -> list[Column]:
    """Typed fields of one record. VARIANT converts between number, text and flag, but refuses a
    record with a repeated key, which is read by the declared types instead."""
    loose = F.try_parse_json(record)
    strict = F.from_json(record, ", ".join(f"`{name}` {type_}" for name, type_ in fields))
    return [
        F.when(loose.isNotNull(), F.try_variant_get(loose, f"$.{name}", type_)).otherwise(strict[name]).alias(name)
        for name, type_ in fields
    ]


def json_envelope_scan(responses: DataFrame, endpoint: str, fields: list[tuple[str, str]]) -> DataFrame:
    """One row per element of the record array of usable ``endpoint`` responses.

    Output: response_id, rec_pos (0-based) and the typed ``fields``; absent keys and JSON nulls
    give null. Copies of a response count once (dropped after extraction, on the small key).
    """
    rows = responses.filter((F.col("endpoint") == endpoint) & (F.col("status_code") == 200))
    rows = rows.filter(json_kind("body") == "object")
    arr = envelope_array(F.lit(endpoint), F.col("body"))
    recs = rows.select("response_id", F.posexplode(arr).alias("rec_pos", "_rec"))
    out = recs.select("response_id", F.col("rec_pos").cast("int"), *_record_fields(fields, F.col("_rec")))
    return out.dropDuplicates(["response_id", "rec_pos"])


def json_envelope_scan_stations(responses: DataFrame) -> DataFrame:
    return json_envelope_scan(responses, "stations", STATION_RECORD_FIELDS)


def json_envelope_scan_complaints(responses: DataFrame) -> DataFrame:
    return json_envelope_scan(responses, "complaints", COMPLAINT_RECORD_FIELDS)


VEHICLE_FIELDS = ("id", "year", "make", "model", "atvType", "fuelType", "city08", "highway08", "range")


def vehicle_records(responses: DataFrame) -> DataFrame:
    """One vehicle record per usable fuel-economy JSON response (one object per body).

    Numbers may come as JSON numbers or as text; text that is not a whole number gives null.
    The emissions id and score come from the emissions record, or its first one when a list.
    """
    rows = responses.filter((F.col("endpoint") == "vehicle") & (F.col("status_code") == 200))
    rows = rows.filter(json_kind("body") == "object")
    schema = ", ".join(f"`{name}` string" for name in VEHICLE_FIELDS) + ", emissionsList struct<emissionsInfo: string>"
    rows = rows.withColumn("_doc", F.from_json("body", schema))
    # A single emissions record is read as a list of one.
    emissions = F.get(F.from_json("_doc.emissionsList.emissionsInfo", "array<struct<efid: string, score: string>>"), F.lit(0))

    def text(name: str) -> Column:
        return F.col(f"_doc.{name}")

    out = rows.select(
        "response_id", "request_id", "fetched_at",
        whole_number(text("id"), "bigint").alias("vehicle_id"), whole_number(text("year")).alias("year"),
        text("make").alias("make"), text("model").alias("model"), text("atvType").alias("atvType"),
        text("fuelType").alias("fuelType"), whole_number(text("city08")).alias("city08"),
        whole_number(text("highway08")).alias("highway08"), whole_number(text("range")).alias("range"),
        emissions["efid"].alias("emissions_efid"), emissions["score"].alias("emissions_score"),
    )
    return out.dropDuplicates(["response_id"])


API_KEY_PARAM = r"(?i)([?&]api_key=)[^&#]*"


def redact_api_keys(url: Column) -> Column:
    """Every ``api_key`` query value (name in any case) replaced by '***'."""
    return F.regexp_replace(url, API_KEY_PARAM, "$1***")


def has_api_key(url: Column) -> Column:
    return url.rlike(r"(?i)[?&]api_key=")


def redacted_responses(responses: DataFrame) -> DataFrame:
    """Responses with credentials removed from their URLs (all other columns unchanged)."""
    return responses.withColumn("had_key", has_api_key(F.col("url"))).withColumn("url", redact_api_keys(F.col("url")))


def redact_response_urls(responses: DataFrame) -> DataFrame:
    rows = redacted_responses(responses).select(
        "response_id", "request_id", "endpoint", F.col("url").alias("url_redacted"), "had_key"
    )
    return rows.dropDuplicates(["response_id"])


# Runners.

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_responses")


def run_response_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_validation(_responses(spark, tables_dir))


def run_json_envelope_scan_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_envelope_scan_stations(_responses(spark, tables_dir))


def run_json_envelope_scan_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_envelope_scan_complaints(_responses(spark, tables_dir))


def run_vehicle_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse vehicle responses and write the vehicle table, then read it back."""
    path = run_folder(spark, "vehicle-records")
    vehicle_records(_responses(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def run_redact_response_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the responses with redacted URLs, then report them from the written table."""
    path = run_folder(spark, "responses-redacted")
    redacted_responses(_responses(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path).select(
        "response_id", "request_id", "endpoint", F.col("url").alias("url_redacted"), "had_key"
    ).dropDuplicates(["response_id"])
