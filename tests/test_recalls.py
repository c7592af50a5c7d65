"""Recall reports on rows made up for the test."""

import datetime as dt

from kerbside.plans import recalls
from tests.rows import complaints, product, table

JULY = dt.date(2024, 7, 1)


def recall(campaign, day, component="BRAKES", make="MK", model="MD", year="2020"):
    return {"recall_id": campaign, "campaign_number": campaign, "make": make, "model": model, "model_year": year,
            "component": component, "report_date": day}


def test_spikes_look_back_and_ahead(spark):
    keys = "productMake string, productModel string, component string, week_start date, complaints bigint"
    spikes = spark.createDataFrame(
        [("MK", "MD", "BRAKES", JULY, 5), ("MK", "MD", "BRAKES", JULY + dt.timedelta(7), 6), ("MK", "MD", "ENGINE", JULY, 7)], keys
    )
    rows = [
        recall(1, "6/30/2024"), recall(2, "1/1/2023"), recall(3, "07/01/2024", " brakes"), recall(3, "7/1/2024", "AXLE, BRAKES", "mk ", "Md", "1999"),
        recall(4, "2/30/2025"), recall(5, None), recall(6, "1/1/2025", None), recall(7, "7/20/2024"), recall(7, "7/20/2024"), recall(8, "7/2/2024", model=None),
    ]
    got = {(r["component"], r["week_start"]): tuple(r)[4:] for r in
           recalls.complaint_spike_recalls(spikes, table(spark, "recalls", rows)).collect()}
    assert got == {
        ("BRAKES", JULY): (5, dt.date(2024, 6, 30), JULY, 0),
        ("BRAKES", JULY + dt.timedelta(7)): (6, JULY, dt.date(2024, 7, 20), 12),
        ("ENGINE", JULY): (7, None, None, None),
    }


def test_overlap_counts_each_complaint_and_campaign_once(spark):
    def complaint(number, day, parts="BRAKES", *products):
        return {"odiNumber": number, "dateComplaintFiled": day, "components": parts,
                "products": list(products) or [product("2020", "mk", " MD")]}

    feed = complaints(spark, [
        complaint(1, "7/2/2024"), complaint(1, "7/2/2024"), complaint(2, "7/1/2024"), complaint(3, "12/1/2024", "AXLE, BRAKES"),
        complaint(4, "12/1/2024", "BRAKES", product("2021", "MK", "MD"), product(None, "MK", "MD")), complaint(5, "bad"),
        complaint(6, "12/1/2024", "ENGINE"), complaint(7, "12/1/2024", None),
    ])
    rows = table(spark, "recalls", [
        recall(1, "7/1/2024"), recall(1, "7/1/2024"), recall(2, "8/1/2024"), recall(3, "12/1/2024"), recall(4, "1/1/2025", "ENGINE"),
        recall(5, "9/1/2024", "AXLE", year=None),
    ])
    assert [tuple(r) for r in recalls.complaint_recall_overlap(feed, rows).collect()] == [("BRAKES", 2, 2)]
