"""Complaints held against recalls of the same vehicle and component.

Recall rows and complaint rows are never paired: what decides is a first or last date for each
vehicle and component, so a component with many complaints and many recalls costs no more than
its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import parse_us_date
from kerbside.functions.text import vehicle_name
from kerbside.plans.complaint_reports import complaint_spike_detection, listed_components, vehicle_products
from kerbside.tables import read_table

VEHICLE = ["productMake", "productModel"]


def recalled_components(recalls: DataFrame) -> DataFrame:
    """Distinct (make, model, year, component, campaign, report date) of recalls with a valid date and
    make and model; names are written as in the complaint reports."""
    rows = recalls.select(
        vehicle_name("make").alias("productMake"), vehicle_name("model").alias("productModel"),
        F.col("model_year").alias("productYear"), F.col("component").alias("components"), "campaign_number",
        parse_us_date("report_date").alias("reported"),
    )
    return listed_components(rows.dropna(subset=[*VEHICLE, "reported"])).distinct()


def complaint_spike_recalls(spikes: DataFrame, recalls: DataFrame) -> DataFrame:
    """Every spike with the last recall before its week and the first one since.

    An as-of join in both directions: spikes and recall dates of a vehicle's component lie in one
    sequence by date, and each spike looks back and ahead in it. Model years play no part.
    """
    keys = [*VEHICLE, "component"]
    dates = recalled_components(recalls).select(*keys, F.col("reported").alias("recall")).distinct()
    both = spikes.select(*keys, "week_start", "complaints").unionByName(dates, allowMissingColumns=True)
    line = Window.partitionBy(*keys).orderBy(F.unix_date(F.coalesce("week_start", "recall")))
    found = both.withColumns({
        "last_recall": F.max("recall").over(line.rangeBetween(Window.unboundedPreceding, -1)),
        "next_recall": F.min("recall").over(line.rangeBetween(0, Window.unboundedFollowing)),
    }).filter(F.col("week_start").isNotNull())
    days = F.datediff("next_recall", "week_start").alias("days_to_recall")
    return found.select(*keys, "week_start", "complaints", "last_recall", "next_recall", days)


def complaint_recall_overlap(feed: DataFrame, recalls: DataFrame) -> DataFrame:
    """Per component, the complaints filed after a recall of it for one of their vehicles, and the
    campaigns that were followed by such complaints.

    A complaint follows some recall if it was filed after the earliest one, and a recall is followed
    by some complaint if it was reported before the latest one. Both are counted once.
    """
    keys = [*VEHICLE, "productYear", "component"]
    named = recalled_components(recalls).dropna(subset=["productYear"])
    rows = vehicle_products(feed, ["odiNumber", "components", "dateComplaintFiled"])
    rows = rows.withColumn("filed", parse_us_date("dateComplaintFiled")).dropna(subset=["productYear", "filed"])
    filed = listed_components(rows).select(*keys, "odiNumber", "filed")
    earliest = named.groupBy(*keys).agg(F.min("reported").alias("earliest"))
    latest = filed.groupBy(*keys).agg(F.max("filed").alias("latest"))
    complaints = filed.join(earliest, keys).filter("filed > earliest").select("component", "odiNumber").distinct()
    campaigns = named.join(latest, keys).filter("reported < latest").select("component", "campaign_number").distinct()
    counts = complaints.groupBy("component").agg(F.count("odiNumber").alias("complaints"))
    return counts.join(campaigns.groupBy("component").agg(F.count("campaign_number").alias("campaigns")), "component")


def run_complaint_spike_recalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    spikes = complaint_spike_detection(read_table(spark, tables_dir, "complaint_feed"))
    return complaint_spike_recalls(spikes, read_table(spark, tables_dir, "recalls"))


def run_complaint_recall_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_recall_overlap(read_table(spark, tables_dir, "complaint_feed"), read_table(spark, tables_dir, "recalls"))
