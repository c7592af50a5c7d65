"""XML vehicle bodies, sent by the fuel-economy service when no JSON accept header is given.

Spark's XPath functions fail the whole task on a malformed document, so each body is read by
an Arrow-batched helper that checks well-formedness and the root element and returns the
root's child texts; typing and filtering then happen on the JVM.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.numbers import whole_number
from kerbside.tables import read_table

VEHICLE_ELEMENTS = ["id", "year", "make", "model", "atvType", "fuelType", "city08", "highway08", "range"]

_FIELDS = T.StructType([T.StructField(n, T.StringType()) for n in VEHICLE_ELEMENTS] + [T.StructField("valid", T.BooleanType())])


def _children(body: str | None, root_name: str) -> dict | None:
    if body is None:
        return None
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if root.tag != root_name:
        return None
    out: dict[str, str | None] = {n: None for n in VEHICLE_ELEMENTS}
    for child in root:
        if child.tag in out and out[child.tag] is None:
            out[child.tag] = "".join(child.itertext())
    return out


def _row(body: str | None) -> dict:
    found = _children(body, "vehicle")
    if found is None:
        return {**{n: None for n in VEHICLE_ELEMENTS}, "valid": False}
    return {**found, "valid": True}


@F.pandas_udf(_FIELDS)
def _vehicle_xml_udf(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_row(b) for b in bodies], columns=VEHICLE_ELEMENTS + ["valid"])


def vehicle_xml_scan(responses: DataFrame) -> DataFrame:
    """One row per well-formed XML vehicle response: the root's child element texts, typed.

    An absent element gives null, an empty one '' for text and null for numbers.
    """
    rows = responses.filter((F.col("endpoint") == "vehicle") & (F.col("status_code") == 200))
    rows = rows.select("response_id", "request_id", _vehicle_xml_udf("body").alias("x")).filter(F.col("x.valid"))
    out = rows.select(
        "response_id", "request_id", whole_number("x.id", "bigint").alias("vehicle_id"),
        whole_number("x.year").alias("year"), F.col("x.make").alias("make"), F.col("x.model").alias("model"),
        F.col("x.atvType").alias("atvType"), F.col("x.fuelType").alias("fuelType"),
        whole_number("x.city08").alias("city08"), whole_number("x.highway08").alias("highway08"),
        whole_number("x.range").alias("range"),
    )
    # Copies of a response are dropped after parsing, on the small typed rows.
    return out.dropDuplicates(["response_id"])


def run_vehicle_xml_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_xml_scan(read_table(spark, tables_dir, "api_responses"))
