"""Many small loads into a divided warehouse equal loads one after the other, and touch little of it."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests import warehouse_model as model
from tillhouse import jobs, schema
from tillhouse.functions import collated
from tillhouse.operators import merge
from tillhouse.plans import warehouse
from tillhouse.plans.staging import write_staging


def _files(folder: str) -> list[list[dict]]:
    """Five loadable files of at most 12 documents."""
    bad = {v[0] for v in model.file_verdicts(folder) if v[3] != "ok"}
    files = {}
    for d in model.documents(folder):
        if d["src_file"] and d["src_file"] not in bad and d["line_items"] is not None:
            files.setdefault(d["src_file"], []).append(d)
    return [[{**d, "rec_pos": n} for n, d in enumerate(docs[:12])] for _, docs in sorted(files.items())[:5]]


def _rows_scanned(df) -> int:
    """Rows that the files of a query gave, after row groups were skipped."""
    df.collect()

    def scans(node):
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return scans(node.executedPlan())
        own = node.metrics().apply("numOutputRows").value() if name.startswith("Scan parquet") else 0
        return own + sum(scans(children.apply(i)) for i in range(children.size()))

    return scans(df._jdf.queryExecution().executedPlan())


def test_an_unusual_code_finds_its_plain_equal(spark, data_dir, tmp_path):
    # Made-up spellings of a stored customer's code.
    wh = warehouse.Warehouse.create(spark, str(tmp_path), jobs.warehouse_paths(f"{data_dir}/odd"), bucket_rows=100)
    docs = jobs.docs(spark, f"{data_dir}/odd").where("line_items is not null").limit(1)

    def named(code: str, email: str):
        info = F.struct(F.lit("A B").alias("full_name"), F.lit(email).alias("email"))
        return docs.withColumn("customer", F.struct(F.lit(code).alias("customer_code"), info.alias("personal_info"), F.lit(True).alias("loyalty_member")))

    for code, email in (("CODE-E", "1"), ("códe-é", "2"), ("Ünusual", "3"), ("unusual", "4")):
        wh.load(named(code, email))
    found = wh.table("customers").where("email in ('1', '2', '3', '4')").collect()
    assert sorted((r.customer_code, r.email) for r in found) == [("CODE-E", "2"), ("Ünusual", "4")]


def test_staging_holds_only_the_last_batch(spark, data_dir, tmp_path):
    docs = jobs.distinct_docs(spark, f"{data_dir}/odd")
    for batch in (docs, docs.limit(3)):
        write_staging(batch, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/stg_stores").count() == 3
    jobs.stage_overwrite(spark, f"{data_dir}/odd")
    folder = jobs.checkpoint_root(spark) + "/staging"
    assert spark.read.parquet(f"{folder}/stg_stores").count() == docs.count()


def test_batch_is_judged_once(spark, tmp_path):
    """Merges read the judged documents from storage and do not judge the landed ones again."""
    item = {"product_code": "P1", "sku": "S1", "category": "C", "unit_price": 1.0, "quantity": 2}
    document = {"transaction_code": "T", "timestamp": "2026-01-01T00:00:00", "line_items": [item]}
    rows = [{"src_file": f, "rec_pos": 0, **document} for f in ("a.json", "a.json", "b.json")]
    spark.createDataFrame(rows, schema.LANDED_DOCUMENT).write.parquet(f"{tmp_path}/txn_docs.parquet")
    batch = jobs._batch(spark, str(tmp_path))
    assert batch.count() == 2
    assert not [f for f in batch.inputFiles() if "txn_docs" in f]


def test_codes_of_a_large_batch_are_looked_up_without_sorting(spark, monkeypatch):
    """Sorting works out how codes compare at every comparison."""
    monkeypatch.setattr(merge, "BROADCAST_ROWS", 0)
    arrived, stored = (
        spark.createDataFrame([(c,) for c in codes], "code string").select("code", collated("code").alias("_k"))
        for codes in (["t-e1", "T-2", "t-3"], ["T-É1", "t-2 ", "T-3", "T-4", None])
    )
    absent = merge._Arrivals(arrived, ["_k"]).absent_from(stored)
    assert [r.code for r in absent.collect()] == ["T-2"]
    assert "SortMergeJoin" not in absent._jdf.queryExecution().executedPlan().toString()
