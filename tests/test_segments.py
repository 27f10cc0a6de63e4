"""Customer segments: one row per buying customer, k segments, features as computed directly."""

import pandas as pd

from tillhouse import jobs


def test_segments_cover_buying_customers(spark, data_dir):
    base = f"{data_dir}/odd"
    got = jobs.customer_segments_kmeans(spark, base).toPandas()
    tx = pd.read_parquet(f"{base}/wh_transactions.parquet")
    buyers = tx["customer_id"].dropna().astype("int64")
    assert sorted(got["customer_id"]) == sorted(buyers.unique())
    assert set(got["segment"]) <= set(range(4))
    counts = buyers.value_counts()
    assert (got.set_index("customer_id")["purchases"] == counts.reindex(got["customer_id"]).values).all()
