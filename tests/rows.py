"""Build small landed tables from dicts, every absent column null. All rows are made up."""

import datetime as dt

from pyspark.sql import types as T

from kerbside.schemas import TABLES


def table(spark, name, rows):
    schema = T._parse_datatype_string(TABLES[name])
    full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
    return spark.createDataFrame(full, schema)


def stations(spark, rows):
    base = {
        "page": 1, "fetched_at": dt.datetime(2026, 1, 1), "station_name": "S", "status_code": "E",
        "country": "US", "access_days_time": "24 hours", "updated_at": "2026-01-01T00:00:00Z",
        "ev_network": "Net", "station_phone": "2025550100",
    }
    out = []
    for i, r in enumerate(rows):
        row = {**base, "request_id": 1, "rec_pos": i, **r}
        out.append(row)
    return table(spark, "station_feed", out)


def complaints(spark, rows):
    base = {
        "crash": False, "fire": False, "numberOfInjuries": 0, "numberOfDeaths": 0,
        "dateComplaintFiled": "01/15/2024", "summary": "made up narrative", "ingested_at": dt.datetime(2026, 1, 1),
    }
    return table(spark, "complaint_feed", [{**base, "request_id": 1, **r} for r in rows])


def product(year, make, model):
    return {"type": "VEHICLE", "productYear": year, "productMake": make, "productModel": model,
            "manufacturer": "P", "size": None}

