"""Trend and severity reports over the complaint feed.

Complaints land once per vehicle asked for and responses can land twice, so these reports
count distinct complaint numbers: every one is "dedup the (complaint, key) pairs, then count",
which shuffles on the full pair and so spreads a hot vehicle over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.dates import month_start, parse_us_date, week_start
from kerbside.functions.text import vehicle_name
from kerbside.operators.dedup import first_per_key
from kerbside.operators.nested import component_pieces
from kerbside.plans.complaints import MAKE, MODEL
from kerbside.plans.registry import complaint_master, master_products, vehicle_latest_specs
from kerbside.tables import read_table


def vehicle_products(feed: DataFrame, cols: list[str]) -> DataFrame:
    """One row per landed row and listed product with make and model trimmed and upper-cased;
    products with null make or model are skipped."""
    p = feed.select(*cols, F.explode("products").alias("p"))
    p = p.select(
        *cols, vehicle_name("p.productMake").alias("productMake"), vehicle_name("p.productModel").alias("productModel"),
        F.col("p.productYear").alias("productYear"),
    )
    return p.filter(F.col("productMake").isNotNull() & F.col("productModel").isNotNull())


def listed_components(df: DataFrame) -> DataFrame:
    """Non-empty trimmed component pieces (``component``) in place of ``components``."""
    return component_pieces(df, col="components", out="component", keep_empty=False)


def component_signal_ratio(feed: DataFrame) -> DataFrame:
    """How much more often complaints about a model name a component than those about all others.

    A complaint counts once for each model among its products. ``ratio`` compares the two shares and
    ``ratio_low`` is the lower end of its 95 % interval: well above 1, it points to a defect, without
    any need for fleet sizes. Both are null if no other model has the component.
    """
    model = ["productMake", "productModel"]
    sizes = vehicle_products(feed, ["odiNumber"]).select("odiNumber", *model).distinct().groupBy(*model).agg(F.count("odiNumber").alias("n"))
    named = model_components(feed).groupBy(*model, "component").agg(F.count("odiNumber").alias("a"))
    totals = named.groupBy("component").agg(F.sum("a").alias("all"))
    c, m = F.col("all") - F.col("a"), sizes.agg(F.sum("n")).scalar() - F.col("n")
    rows = named.join(sizes, model).join(totals, "component").withColumns({"c": c, "m": m})
    spread = F.sqrt(1 / F.col("a") - 1 / F.col("n") + 1 / F.col("c") - 1 / F.col("m"))
    ratio = F.col("a") / F.col("n") / (F.col("c") / F.col("m"))
    return rows.select(
        F.col("productMake").alias("make"), F.col("productModel").alias("model"), "component", F.col("a").alias("complaints"),
        F.col("n").alias("model_complaints"), F.col("c").alias("other_complaints"),
        F.when(F.col("c") > 0, ratio).alias("ratio"), F.when(F.col("c") > 0, ratio * F.exp(-1.96 * spread)).alias("ratio_low"),
    )


def complaint_severity_by_model(master: DataFrame) -> DataFrame:
    """Per make and model: distinct complaints and their crash, fire, injury and death totals."""
    rows = master_products(master).select(
        "odiNumber", "productMake", "productModel", "crash", "fire", "numberOfInjuries", "numberOfDeaths"
    ).distinct()
    return rows.groupBy("productMake", "productModel").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(F.col("crash"), 1)).alias("crashes"),
        F.count(F.when(F.col("fire"), 1)).alias("fires"),
        F.coalesce(F.sum("numberOfInjuries"), F.lit(0)).cast("long").alias("injuries"),
        F.coalesce(F.sum("numberOfDeaths"), F.lit(0)).cast("long").alias("deaths"),
    )


def model_components(feed: DataFrame) -> DataFrame:
    """Distinct (complaint, make, model, component) over every landed row."""
    rows = vehicle_products(feed, ["odiNumber", "components"])
    return listed_components(rows).select("odiNumber", "productMake", "productModel", "component").distinct()


def top_components_per_model(feed: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` components with the most distinct complaints per make and model.

    The rank window runs over the aggregate (one row per model and component), never over
    complaint rows.
    """
    counts = model_components(feed).groupBy("productMake", "productModel", "component").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    w = Window.partitionBy("productMake", "productModel").orderBy(F.col("complaints").desc(), F.col("component"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("productMake", "productModel", "rank", "component", "complaints")


def component_counts_by_model_year(feed: DataFrame) -> DataFrame:
    rows = vehicle_products(feed, ["odiNumber", "components"]).filter(F.col("productYear").isNotNull())
    pairs = listed_components(rows).select("odiNumber", "productMake", "productModel", "productYear", "component").distinct()
    return pairs.groupBy("productMake", "productModel", "productYear", "component").agg(
        F.count(F.lit(1)).alias("complaints")
    )


def complaint_trend_by_component(feed: DataFrame, make: str = MAKE, model: str = MODEL) -> DataFrame:
    """Distinct complaints per filing month and component for complaints naming the vehicle.

    A complaint belongs if any of its rows lists the make and model exactly (any year); all its
    rows then count. Membership is a semi join on complaint number.
    """
    listed = feed.select("odiNumber", F.explode("products").alias("p")).filter(
        (F.col("p.productMake") == make) & (F.col("p.productModel") == model)
    ).select("odiNumber").distinct()
    rows = feed.join(listed, "odiNumber", "left_semi")
    rows = rows.select("odiNumber", month_start(parse_us_date("dateComplaintFiled")).alias("filed_month"), "components")
    rows = rows.filter(F.col("filed_month").isNotNull())
    pairs = listed_components(rows).select("odiNumber", "filed_month", "component").distinct()
    return pairs.groupBy("filed_month", "component").agg(F.count(F.lit(1)).alias("complaints"))


def earliest_records(feed: DataFrame, values: list[str]) -> DataFrame:
    """Per complaint number, ``values`` of its earliest landing (least ingested_at, then request_id)."""
    return first_per_key(feed, ["odiNumber"], values, ["ingested_at", "request_id"])


def incident_to_filing_lag(feed: DataFrame) -> DataFrame:
    """Days from incident to filing per component, over each complaint's earliest record."""
    rec = earliest_records(feed, ["dateOfIncident", "dateComplaintFiled", "components"])
    rec = rec.select(
        "odiNumber", "components",
        F.datediff(parse_us_date("dateComplaintFiled"), parse_us_date("dateOfIncident")).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    pairs = listed_components(rec).select("odiNumber", "component", "lag").distinct()
    return pairs.groupBy("component").agg(
        F.count(F.lit(1)).alias("complaints"), F.avg("lag").alias("avg_lag_days"),
        F.percentile(F.col("lag").cast("double"), F.lit(0.5)).alias("median_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def late_complaints_report(feed: DataFrame) -> DataFrame:
    """Per month of first landing: complaints first seen, and those filed over a year earlier."""
    first = first_per_key(feed, ["odiNumber"], ["ingested_at", "dateComplaintFiled"], ["ingested_at", "request_id"])
    rows = first.select(
        month_start(F.to_date("ingested_at")).alias("month"),
        (F.datediff(F.to_date("ingested_at"), parse_us_date("dateComplaintFiled")) > 365).alias("late"),
    )
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("complaints"), F.count(F.when(F.col("late"), 1)).alias("late")
    )
    return agg.withColumn("late_share", F.col("late") / F.col("complaints"))


def complaint_spike_detection(feed: DataFrame, baseline_weeks: int = 8, min_count: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Weeks whose distinct complaints for a vehicle component jump above mean + 3 sd of the
    ``baseline_weeks`` before them (population sd), with at least ``min_count`` complaints.

    Weekly counts form a gap-free series per make, model and component (missing weeks are 0),
    built with ``sequence`` from the first to the last week; the baseline is a sliding window
    over that series. Windows are partitioned by vehicle component and run over weekly rows.
    """
    rows = vehicle_products(feed, ["odiNumber", "components", "dateComplaintFiled"])
    rows = rows.withColumn("week_start", week_start(parse_us_date("dateComplaintFiled"))).filter(
        F.col("week_start").isNotNull()
    )
    keys = ["productMake", "productModel", "component"]
    pairs = listed_components(rows).select("odiNumber", *keys, "week_start").distinct()
    weekly = pairs.groupBy(*keys, "week_start").agg(F.count(F.lit(1)).alias("complaints"))
    spans = weekly.groupBy(*keys).agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    series = spans.select(
        *keys, F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    )
    full = series.join(weekly, keys + ["week_start"], "left").fillna(0, ["complaints"])
    w = Window.partitionBy(*keys).orderBy("week_start").rowsBetween(-baseline_weeks, -1)
    scored = full.select(
        "*", F.count(F.lit(1)).over(w).alias("_n"), F.sum("complaints").over(w).alias("_sum"),
        F.sum(F.col("complaints") * F.col("complaints")).over(w).alias("_squares"),
        F.avg(F.col("complaints").cast("double")).over(w).alias("baseline_mean"),
        F.stddev_pop(F.col("complaints").cast("double")).over(w).alias("baseline_sd"),
    )
    # count > mean + sigmas * sd, squared and in whole numbers, so that rounding decides no tie.
    above = F.col("_n") * F.col("complaints") - F.col("_sum")
    spread = F.col("_n") * F.col("_squares") - F.col("_sum") * F.col("_sum")
    flagged = scored.filter(
        (F.col("_n") == baseline_weeks) & (F.col("complaints") >= min_count)
        & (above > 0) & (above * above > sigmas * sigmas * spread)
    )
    return flagged.select(*keys, "week_start", F.col("complaints").cast("long"), "baseline_mean", "baseline_sd")


def complaints_per_vehicle_spec(feed: DataFrame, specs: DataFrame) -> DataFrame:
    """Complaints and fuel-economy variants per make, model and year present on both sides.

    Each side is aggregated to one row per vehicle before the join, so the join is one-to-one.
    """
    complaints = (
        vehicle_products(feed, ["odiNumber"]).select("odiNumber", "productMake", "productModel", "productYear").distinct()
        .groupBy(F.col("productMake").alias("make"), F.col("productModel").alias("model"), F.col("productYear").alias("year"))
        .agg(F.count(F.lit(1)).alias("complaints"))
    )
    latest = vehicle_latest_specs(specs)
    vehicles = latest.select(
        vehicle_name("make").alias("make"), vehicle_name("model").alias("model"),
        F.col("year").cast("string").alias("year"), "id", "comb08",
    ).groupBy("make", "model", "year").agg(
        F.countDistinct("id").alias("spec_variants"), F.avg("comb08").alias("avg_comb08")
    )
    return complaints.join(vehicles, ["make", "model", "year"]).select(
        "make", "model", "year", "complaints", "spec_variants", "avg_comb08"
    )


# Runners.

def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "complaint_feed")


def run_complaint_severity_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_severity_by_model(complaint_master(_feed(spark, tables_dir)))


def run_top_components_per_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_components_per_model(_feed(spark, tables_dir))


def run_component_counts_by_model_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return component_counts_by_model_year(_feed(spark, tables_dir))


def run_complaint_trend_by_component(spark: SparkSession, tables_dir: str, make: str = MAKE, model: str = MODEL) -> DataFrame:
    return complaint_trend_by_component(_feed(spark, tables_dir), make, model)


def run_incident_to_filing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_to_filing_lag(_feed(spark, tables_dir))


def run_late_complaints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_complaints_report(_feed(spark, tables_dir))


def run_complaint_spike_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaint_spike_detection(_feed(spark, tables_dir))


def run_complaints_per_vehicle_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complaints_per_vehicle_spec(_feed(spark, tables_dir), read_table(spark, tables_dir, "vehicle_specs"))


def run_component_signal_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return component_signal_ratio(read_table(spark, tables_dir, "complaint_feed"))
