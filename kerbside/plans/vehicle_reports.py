"""Reports over the current fuel-economy vehicle records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.plans.registry import vehicle_latest_specs
from kerbside.tables import read_table


def electric_vehicles(latest: DataFrame) -> DataFrame:
    return latest.filter(F.col("atvType") == "EV")


def vehicle_ev_efficiency_by_class(latest: DataFrame) -> DataFrame:
    return electric_vehicles(latest).groupBy("VClass").agg(
        F.count(F.lit(1)).alias("vehicles"), F.avg("combE").alias("avg_combE"),
        F.avg("range").alias("avg_range"), F.max("range").alias("max_range"), F.avg("comb08").alias("avg_comb08"),
    )


def run_vehicle_ev_efficiency_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_ev_efficiency_by_class(vehicle_latest_specs(read_table(spark, tables_dir, "vehicle_specs")))
