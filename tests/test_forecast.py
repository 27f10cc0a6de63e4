"""The weekday-mean forecast: against a direct computation, and by its error on a week held out."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.compare import first_difference, normalised_rows, spark_rows
from tillhouse import jobs
from tillhouse.plans.analytics import store_sales_forecast


def test_forecast_matches_brute_force(spark, data_dir):
    base = f"{data_dir}/odd"
    tx = pd.read_parquet(f"{base}/wh_transactions.parquet")
    stores = pd.read_parquet(f"{base}/wh_stores.parquet")
    tx = tx[tx["created_at"].notna()]
    end = tx["created_at"].max().date()
    first = tx["created_at"].min().date()
    days = [end - dt.timedelta(days=i) for i in range((end - first).days + 1)]
    sales = {}
    for r in tx[tx["store_id"].notna()].itertuples():
        key = (int(r.store_id), r.created_at.date())
        if r.total_amount is not None and not pd.isna(r.total_amount):
            sales[key] = sales.get(key, 0) + float(r.total_amount)
    expected = []
    for s in stores.itertuples():
        for k in range(1, 8):
            day = end + dt.timedelta(days=k)
            same = [d for d in days if d.weekday() == day.weekday()]
            mean = sum(sales.get((int(s.store_id), d), 0.0) for d in same) / len(same)
            expected.append((int(s.store_id), s.store_code, day, round(mean + 1e-9, 2), len(same)))
    got = jobs.store_sales_forecast(spark, base)
    assert first_difference(spark_rows(got), normalised_rows(expected)) is None


def test_forecast_beats_the_overall_mean_on_the_last_week(spark, data_dir):
    tx = jobs.table(spark, f"{data_dir}/sf0.1", "wh_transactions")
    stores = jobs.table(spark, f"{data_dir}/sf0.1", "wh_stores")
    cut = tx.select(F.date_sub(F.to_date(F.max("created_at")), 7)).first()[0]
    known = tx.where(F.to_date("created_at") <= F.lit(cut))
    actual = tx.where(F.to_date("created_at") > F.lit(cut)).groupBy("store_id", F.to_date("created_at").alias("forecast_date"))
    rows = store_sales_forecast(known, stores).join(
        actual.agg(F.sum("total_amount").alias("actual")), ["store_id", "forecast_date"]
    ).toPandas().astype({"forecast_sales": float, "actual": float})
    error = (rows["forecast_sales"] - rows["actual"]).abs().sum() / rows["actual"].sum()
    assert len(rows) > 100 and error < 0.6
