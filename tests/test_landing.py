"""Landing files: verdicts on built files, the JSON-array round trip and the hourly run."""

import datetime as dt
import json
import os
from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import first_difference, spark_rows
from tillhouse import jobs

T0 = dt.datetime(2026, 1, 2, 3, 4, 5)
DOC = '{"transaction_code": "TXN-0000000A", "timestamp": "2026-01-02T03:04:05", "line_items": []}'

# Made-up files for the test, one per verdict.
FILES = [
    ("incoming/a.json", f"[{DOC}, {DOC}]", "accepted", None, 2),
    ("incoming/empty_array.json", "[]", "accepted", None, 0),
    ("incoming/sub/b.json", f"[{DOC}]", "skipped", "subfolder", None),
    ("incoming/_c.json", f"[{DOC}]", "skipped", "hidden_name", None),
    ("incoming/d.JSON", f"[{DOC}]", "skipped", "wrong_suffix", None),
    ("incoming/e.json", "", "skipped", "empty", None),
    ("incoming/f.json", f"[{DOC}", "rejected", "bad_json", None),
    ("incoming/g.json", DOC, "rejected", "not_array", None),
    ("incoming/h.json", "[1, 2]", "rejected", "not_array", None),
    ("incoming/i.json", '[{"transaction_code": "x"}]', "rejected", "missing_line_items", None),
    ("incoming/j.json", '[{"timestamp": "soon", "line_items": []}]', "rejected", "bad_timestamp", None),
    ("incoming/k.json", f"[{DOC}] trailing", "rejected", "bad_json", None),
]


def test_export_round_trip(spark, data_dir):
    base = f"{data_dir}/odd"
    got = jobs.export_json_arrays(spark, base)
    docs = spark.read.parquet(f"{base}/txn_docs.parquet").dropDuplicates()
    from tillhouse.functions import timestamp_valid

    bad_files = docs.where(F.col("line_items").isNull() | ~timestamp_valid(F.col("timestamp"))).select("src_file")
    expected = docs.join(bad_files, "src_file", "left_anti").select("src_file", "rec_pos", "transaction_code", "timestamp")
    assert first_difference(spark_rows(got), spark_rows(expected)) is None


def _old_file(root: Path, name: str, code: str, days: int) -> Path:
    """A made-up landing file dated some days back."""
    path = root / "incoming" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps([{
        "transaction_code": code, "timestamp": "2026-01-02T03:04:05", "line_items": [],
        "store": {"store_code": "STR-10"}, "customer": {"customer_code": "USR-100"},
    }]))
    then = path.stat().st_mtime - days * 86400
    os.utime(path, (then, then))
    return path


def test_load_records_every_file_in_the_ledger(spark, data_dir):
    warehouse = jobs.new_warehouse(spark, f"{data_dir}/odd")
    batch = jobs.docs(spark, f"{data_dir}/odd")
    before = warehouse.ledger().count()
    warehouse.load(batch, files=jobs.landed_files(batch))
    listed = warehouse.ledger()
    assert listed.count() - before == batch.where("src_file is not null").select("src_file").distinct().count()
    assert not spark.sparkContext._jsc.getPersistentRDDs()
