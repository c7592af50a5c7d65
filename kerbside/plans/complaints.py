"""Complaints job: landed complaint records to component counts for one vehicle.

Flow per run: read ``complaint_feed`` with its declared schema, parse the two dates (rows with
date text that is not a real date go to quarantine), one row per listed product, one row per
listed component, keep the configured make and model, count per manufacturer, make, model,
model year and component, stamp the extraction date. The plan is scan, two generators and
filters, a partial aggregate, one exchange and the final aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.dates import invalid_us_date, parse_us_date
from kerbside.operators.aggregates import group_count, order_by_keys
from kerbside.operators.cleaning import filter_equals, stamp_snapshot_date
from kerbside.operators.nested import component_pieces
from kerbside.schemas import COMPLAINT_COUNT_COLUMNS
from kerbside.session import run_folder
from kerbside.tables import read_table

# The vehicle the complaints job follows by default.
MAKE = "VANTOR"
MODEL = "RIDGEBACK"

PRODUCT_FIELDS = ["type", "productYear", "productMake", "productModel"]
COUNT_KEYS = COMPLAINT_COUNT_COLUMNS[:5]


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Adds ``invalid`` and replaces both date texts by dates (month/day/year, strict)."""
    bad = invalid_us_date("dateOfIncident") | invalid_us_date("dateComplaintFiled")
    return df.withColumns({
        "invalid": bad,
        "dateOfIncident": parse_us_date("dateOfIncident"),
        "dateComplaintFiled": parse_us_date("dateComplaintFiled"),
    })


def parse_complaint_dates(feed: DataFrame) -> DataFrame:
    """Per landed row: both dates parsed and ``invalid`` when either text is not a real date."""
    return with_parsed_dates(feed).select(
        "odiNumber", "request_id", "ingested_at", "dateOfIncident", "dateComplaintFiled", "invalid"
    )


def invalid_date_rows(feed: DataFrame) -> DataFrame:
    """Landed rows whose date text is present but not a real date: the quarantine."""
    return feed.filter(invalid_us_date("dateOfIncident") | invalid_us_date("dateComplaintFiled"))


def with_products(df: DataFrame) -> DataFrame:
    """One row per listed product, its fields placed where ``products`` was.

    The complaint's own manufacturer is kept; the product's manufacturer and size are dropped.
    A null or empty list gives one row with null product fields.
    """
    cols = []
    for c in df.columns:
        if c == "products":
            cols.append(F.explode_outer("products").alias("_product"))
        else:
            cols.append(F.col(f"`{c}`"))
    exploded = df.select(*cols)
    out = []
    for c in exploded.columns:
        if c == "_product":
            out += [F.col(f"_product.{f}").alias(f) for f in PRODUCT_FIELDS]
        else:
            out.append(F.col(f"`{c}`"))
    return exploded.select(*out)


def explode_products(feed: DataFrame) -> DataFrame:
    return with_products(feed).select(
        "odiNumber", "request_id", "ingested_at", "manufacturer", *PRODUCT_FIELDS
    )


def split_components(feed: DataFrame) -> DataFrame:
    """One row per comma-separated piece of ``components`` with its 0-based position."""
    return component_pieces(
        feed.select("odiNumber", "request_id", "ingested_at", "components"), out="component", pos="pos"
    )


def clean_complaints(feed: DataFrame, make: str | None = MAKE, model: str | None = MODEL) -> DataFrame:
    """One row per valid landed complaint record, matching product and listed component.

    Rows are never merged: copies and repeated complaint numbers stay. ``make`` and ``model``
    compare exactly with the product's make and model (year is not filtered); ``None`` keeps every
    make or model.
    """
    rows = with_parsed_dates(feed).filter(~F.col("invalid")).drop("invalid")
    rows = with_products(rows)
    wanted = {"productMake": make, "productModel": model}
    rows = filter_equals(rows, {column: value for column, value in wanted.items() if value is not None})
    rows = rows.filter(F.col("components").isNotNull())
    pieces = component_pieces(rows, col="components", out="_component")
    return pieces.select(*[F.col("_component").alias("components") if c == "components" else F.col(f"`{c}`") for c in rows.columns])


def complaint_counts(clean: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Clean rows per manufacturer, make, model, model year and component, with the run date.

    A complaint counts once per matching product and component piece; copies count again.
    Rows come in ascending key order.
    """
    counts = group_count(clean, COUNT_KEYS, "numComplaints")
    counts = stamp_snapshot_date(counts, "dateExtraction", as_of)
    return order_by_keys(counts, COUNT_KEYS).select(*COMPLAINT_COUNT_COLUMNS)


def distinct_complaint_counts(clean: DataFrame) -> DataFrame:
    """Distinct complaint numbers per manufacturer, make, model, year and component.

    Landed copies, landings under other requests and a product listed twice count once;
    empty component pieces are left out.
    """
    rows = clean.filter(F.col("components") != "")
    rows = rows.dropna(subset=COUNT_KEYS).select(*COUNT_KEYS, "odiNumber").distinct()
    return rows.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("numComplaints"))


# Runners over a folder of landed tables.

def run_parse_complaint_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_complaint_dates(read_table(spark, tables_dir, "complaint_feed"))


def run_explode_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_products(read_table(spark, tables_dir, "complaint_feed"))


def run_split_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_components(read_table(spark, tables_dir, "complaint_feed"))


def run_clean_complaints(
    spark: SparkSession, tables_dir: str, make: str = MAKE, model: str = MODEL, out_dir: str | None = None
) -> DataFrame:
    """The clean rows; those with invalid date text are written to ``quarantine`` in ``out_dir``,
    by default a new run folder."""
    feed = read_table(spark, tables_dir, "complaint_feed")
    invalid_date_rows(feed).write.parquet(f"{out_dir or run_folder(spark, 'clean-complaints')}/quarantine")
    return clean_complaints(feed, make, model)


def run_complaint_counts(
    spark: SparkSession, tables_dir: str, make: str = MAKE, model: str = MODEL, as_of: dt.date | None = None
) -> DataFrame:
    return complaint_counts(clean_complaints(read_table(spark, tables_dir, "complaint_feed"), make, model), as_of)


def run_complaint_counts_all_vehicles(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Writes the tables ``counts`` and ``quarantine`` (rows with invalid date text) to ``out_dir``,
    by default a new run folder, and returns the counts as written."""
    out_dir = out_dir or run_folder(spark, "complaint-counts")
    feed = read_table(spark, tables_dir, "complaint_feed")
    invalid_date_rows(feed).write.parquet(f"{out_dir}/quarantine")
    complaint_counts(clean_complaints(feed, None, None), as_of).write.parquet(f"{out_dir}/counts")
    return spark.read.parquet(f"{out_dir}/counts").orderBy(*COUNT_KEYS)


def run_distinct_complaint_counts(spark: SparkSession, tables_dir: str, make: str = MAKE, model: str = MODEL) -> DataFrame:
    return distinct_complaint_counts(clean_complaints(read_table(spark, tables_dir, "complaint_feed"), make, model))
