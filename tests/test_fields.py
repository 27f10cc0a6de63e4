"""The profile of landing fields, on made-up files and against the documents read from real ones."""

from pyspark.sql import functions as F

from tillhouse import jobs
from tillhouse.schema import DOCUMENT
from tillhouse.sources.fields import profile_fields, schema_fields

# Made-up file contents, some of them deliberately corrupted.
FILES = {
    "incoming/a.json": '[{"store": {"region": 1, "region": null}, "line_items": [{"sku": "x"}, {"sku": 2, "tags": [[true], []]}, null]}, 7, [{"no": 1}]]',
    "incoming/b.json": '{"store": "s", "a.b": 1e999, "a": {"b": -5}, "line_items": []}',
    "incoming/copy.json": '{"store": "s", "a.b": 1e999, "a": {"b": -5}, "line_items": []}',
    "incoming/long.json": f'[{{"payment": {{"tax": {"9" * 6000}}}, "\\ud800": false}}]',
    "incoming/cut.json": '[{"cut": 1}',
    "incoming/nan.json": '[{"nan": NaN}]',
    "incoming/deep.json": "[" * 200_000,
    "incoming/_hidden.json": '{"hidden": 1}',
    "incoming/empty.json": "",
    "incoming/null.json": None,
}
FOUND = {
    ("store", "object", 1, 1, True), ("store", "string", 2, 2, False), ("store.region", "null", 1, 1, True),
    ("line_items", "array", 3, 3, True), ("line_items[]", "object", 2, 1, True), ("line_items[]", "null", 1, 1, True),
    ("line_items[].sku", "string", 1, 1, True), ("line_items[].sku", "number", 1, 1, False),
    ("line_items[].tags", "array", 1, 1, False), ("line_items[].tags[]", "array", 2, 1, False),
    ("line_items[].tags[][]", "boolean", 1, 1, False), ("a.b", "number", 4, 2, False), ("a", "object", 2, 2, False),
    ("payment", "object", 1, 1, True), ("payment.tax", "number", 1, 1, True), ("?", "boolean", 1, 1, False),
}


def test_every_field_is_counted_with_its_types(spark):
    files = spark.createDataFrame(list(FILES.items()), "path string, content string")
    rows = {tuple(r) for r in profile_fields(files).collect()}
    absent = {path for path, _ in schema_fields(DOCUMENT)} - {path for path, *_ in FOUND}
    assert rows == FOUND | {(path, "missing", 0, 0, False) for path in absent}


def test_no_files_leave_all_fields_missing(spark):
    rows = profile_fields(spark.createDataFrame([], "path string, content string")).collect()
    assert {(r.type, r.expected) for r in rows} == {("missing", False)} and len(rows) == len(schema_fields(DOCUMENT))


def test_counts_agree_with_the_parsed_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    accepted = {r.src_file for r in jobs.ingest_landing_files(spark, folder).select("src_file").distinct().collect()}
    files = jobs.table(spark, folder, "landing_files").where(F.col("path").isin(accepted))
    found = {(r.path, r.type): (r.occurrences, r.documents) for r in profile_fields(files).collect()}
    documents = jobs.ingest_landing_files(spark, folder)
    codes = documents.where("transaction_code is not null").count()
    lines = documents.select(F.sum(F.size("line_items")), F.count(F.when(F.size("line_items") > 0, 1))).first()
    assert found["transaction_code", "string"] == (codes, codes)
    assert found["line_items[]", "object"] == tuple(lines)
