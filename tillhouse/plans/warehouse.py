"""A Parquet warehouse whose batches are published all together or not at all.

Layout under the root folder:

    <table>/batch_id=N/attempt=A/         rows that a batch wrote; dimensions as bucket=K/ folders
    <table>_by_day/batch_id=N/attempt=A/  facts stored by day, as created_date=D/ folders
    quarantine/, files/                   documents set aside, and files considered, likewise by batch
    _attempts/batch_id=N/                 marker written when an attempt starts
    _log/batch_id=N/                      commit record (see commits.py)

Readers see only batches whose commit record exists, so a failed attempt stays invisible and
a retry is safe. Nothing is ever overwritten in place: a table is never written while it is
being read. The commit record also names the files loaded, so both are published by one write.
Batch 0 points at the tables the warehouse started from; they are read, never copied or changed.

A small batch does little work on a large warehouse:

* Dimensions are kept in buckets by code. A load reads and rewrites only those its codes fall in.
* Facts are only added. Their files hold Bloom filters of codes and ids, so a batch of up to
  KEYS_SENT codes skips the files that cannot hold them.
* Row counts and the largest ids stand in the commit record. Many small additions are merged.

compact() stores facts by day, and transactions a second time by customer, for lookups. New facts
also keep the file and position of the document that they came from.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse import schema as S
from tillhouse.functions import collated, strip_ws
from tillhouse.plans import analytics
from tillhouse.plans.commits import Commits, Folder
from tillhouse.plans.load import (
    Tables,
    checked_batch,
    insert_new_items,
    insert_new_transactions,
    split_batch,
    upsert_customers,
    upsert_products,
    upsert_stores,
)
from tillhouse.session import kept, local_rows

DAY, CODE_KEY, BUCKET = "created_date", "code_key", "bucket"
BUCKET_ROWS = 2_000_000
KEYS_SENT = 1000
MERGED_FOLDERS = 16

# Files a batch considered: loaded, quarantined (set aside whole) or rejected (unreadable).
FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("docs", T.LongType()),
])
_ORIGIN = [T.StructField("src_file", T.StringType()), T.StructField("rec_pos", T.IntegerType())]

BY_CUSTOMER = "transactions_by_customer"
COLUMNS = {
    **S.TABLE_SCHEMAS, BY_CUSTOMER: S.TRANSACTIONS, "files": T.StructType([*FILES.fields, *S.FILE_LEDGER.fields[3:]]),
}
# What the warehouse's own files hold besides these.
MORE_COLUMNS = {
    "transactions": [T.StructField(CODE_KEY, T.StringType()), *_ORIGIN], "transaction_items": _ORIGIN,
}
# Columns with a Bloom filter; rows are sorted by the last one.
SEARCHED = {
    "transactions": [CODE_KEY, "customer_id"], BY_CUSTOMER: ["customer_id"], "transaction_items": ["transaction_id"],
    "files": ["path"],
}
CODES = {"stores": "store.store_code", "customers": "customer.customer_code", "products": "line_items.product_code"}
UPSERTS = {"stores": upsert_stores, "customers": upsert_customers, "products": upsert_products}


class LoadInterrupted(RuntimeError):
    """Raised by a load asked to stop part-way, as a recovery drill does."""


def row_checksum(df: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes: equal for the same rows in any order."""
    columns = [*df.columns, *[F.col(c).isNull() for c in df.columns]]  # a hash passes over nulls
    hashes = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(df.agg(F.count(F.lit(1)), *hashes).first())


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Columns of a warehouse table in order and with the warehouse types."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in S.TABLE_SCHEMAS[name].fields])


def code_key(code: Column) -> Column:
    """Equal for codes that compare equal, where both are of printable ASCII; else an empty text.

    A code with other characters may equal any: é compares as e.
    """
    return F.when(code.rlike(r"^[\x20-\x7E]+$"), F.lower(code)).when(code.isNotNull(), "")


def _bucket(key: Column, buckets: int) -> Column:
    """Where a key belongs; null ones are in bucket 0."""
    return F.when(key.isNull(), 0).otherwise(F.pmod(F.xxhash64(key), F.lit(buckets))).cast("int")


def _code_bucket(code: Column, buckets: int) -> Column:
    """Codes that may equal any other are in bucket 0, too."""
    return _bucket(F.nullif(code_key(code), F.lit("")), buckets)


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def _few(df: DataFrame) -> list | None:
    """The values of a single column, if they are few enough to send with a query."""
    rows = df.distinct().limit(KEYS_SENT + 1).collect()
    return [r[0] for r in rows] if len(rows) <= KEYS_SENT else None


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS):
        self.spark, self.root, self.bucket_rows = spark, root.rstrip("/"), bucket_rows
        self.commits = Commits(spark, self.root)

    # ---- creation and state -------------------------------------------------------------
    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        base_tables: dict[str, str] | None = None,
        base_ledger: str | None = None,
        bucket_rows: int = BUCKET_ROWS,
    ) -> "Warehouse":
        """A warehouse starting from existing Parquet tables, or empty typed tables."""
        wh = cls(spark, root, bucket_rows)
        folders = []
        for name in S.TABLE_NAMES:
            path = (base_tables or {}).get(name)
            if path is None:
                path = f"{wh.root}/{name}/batch_id=0/attempt=empty"
                spark.createDataFrame([], S.TABLE_SCHEMAS[name]).write.parquet(path)
            folders.append(wh._described(Folder(name, path, 0)))
        if base_ledger is not None:
            folders.append(Folder("files", base_ledger, 0))
        wh.commits.write(0, folders)
        return wh

    def _described(self, folder: Folder) -> Folder:
        """A folder with its number of rows and largest id."""
        rows = self._read(folder.table_name, [folder])
        count, top = rows.agg(F.count(F.lit(1)), F.max(S.SURROGATE_KEY.get(folder.table_name, F.lit(0)))).first()
        return folder._replace(row_count=count, top_id=top or 0)

    def last_batch(self) -> int:
        return self.commits.batches()[-1]

    def folders(self, name: str, as_of: int | None = None) -> list[Folder]:
        """The folders that make up a table."""
        return [f for f in self.commits.read(as_of) if f.table_name == name]

    def _read(self, name: str, folders: list[Folder], days: Column | None = None, keep: tuple[str, list | None] = ("", None),
              whole: bool = False) -> DataFrame:
        """A table from its folders.

        days: a condition on created_date, for facts whose day is known. keep: a column and the values
        wanted there. Files that cannot hold such rows are skipped. whole: also the columns that only
        the warehouse's own files have.
        """
        own = T.StructType([*COLUMNS[name].fields, *MORE_COLUMNS.get(name, [])])
        base = f"{self.root}/{name}_by_day"
        by_day = [f.path for f in folders if f.path.startswith(f"{base}/")]
        plain = [f.path for f in folders if f.written_by and f.path not in by_day]
        parts = []
        if given := [f.path for f in folders if not f.written_by]:
            rows = self.spark.read.parquet(*given)
            rows = rows.withColumns({f.name: F.lit(None) for f in own.fields if f.name not in rows.columns})
            parts.append(rows.withColumn(CODE_KEY, code_key(F.col("transaction_code"))) if name == "transactions" else rows)
        if plain:
            parts.append(self.spark.read.schema(own).parquet(*plain))
        if days is not None and name == "transactions":
            parts = [rows.withColumn(DAY, F.col("created_at").cast("date")).where(days) for rows in parts]
        if by_day:
            schema = T.StructType([*own.fields, T.StructField(DAY, T.DateType())])
            rows = self.spark.read.schema(schema).option("basePath", base).parquet(*by_day)
            parts.append(rows if days is None else rows.where(days))
        column, values = keep
        fields = (own if whole else COLUMNS[name]).fields
        return reduce(DataFrame.unionByName, [
            (rows if values is None else rows.where(F.col(column).isin(values)))
            .select(*[F.col(f.name).cast(f.dataType) for f in fields]) for rows in parts
        ] or [self.spark.createDataFrame([], T.StructType(fields))])

    def table(self, name: str) -> DataFrame:
        return self.table_as_of(name, None)

    def table_as_of(self, name: str, batch_id: int | None) -> DataFrame:
        """A table as committed by a batch."""
        return self._read(name, self.folders(name, batch_id))

    def tables(self) -> Tables:
        return Tables(**{n: self.table(n) for n in S.TABLE_NAMES})

    # ---- lookups ------------------------------------------------------------------------
    def transactions_in_period(self, start: dt.datetime, end: dt.datetime) -> DataFrame:
        """Transactions with start <= created_at < end; days outside the period are not read."""
        days = F.col(DAY).between(start.date(), (end - dt.timedelta(microseconds=1)).date())
        return analytics.transactions_in_period(self._read("transactions", self.folders("transactions"), days), start, end)

    def transactions_of(self, customers: DataFrame) -> DataFrame:
        """Transactions of the given customer_id values, from files that can hold them."""
        ids = _few(customers.select("customer_id"))
        copies = self.folders(BY_CUSTOMER)
        since = copies[0].written_by if copies else -1
        recent = [f for f in self.folders("transactions") if f.written_by > since]
        if copies and ids is not None:
            wanted = customers.select(_bucket(F.col("customer_id"), copies[0].buckets)).distinct().collect()
            copies = [f for f in copies if f.bucket in {r[0] for r in wanted}]
        keep = "customer_id", ids
        return self._read(BY_CUSTOMER, copies, keep=keep).unionByName(self._read("transactions", recent, keep=keep))

    def customer_history(self, lookups: DataFrame) -> DataFrame:
        """Transactions of the customers that lookups ask for, in time order."""
        customers = self.table("customers")
        found = analytics.customers_by_code(lookups, customers)
        return analytics.customer_history(lookups, customers, self.transactions_of(found))

    def _keys(self, codes: DataFrame) -> list[str] | None:
        """The code_key values of stored transactions that can have one of the codes; None for all."""
        keys = _few(codes.where("code is not null").select(code_key(F.col("code"))))
        return None if keys is None or "" in keys else [*keys, ""]

    def items_for_transaction(self, lookups: DataFrame) -> DataFrame:
        """Items of the transactions that lookups ask for, with their products."""
        keys = self._keys(lookups.where("kind = 'transaction'").select(strip_ws("code").alias("code")))
        transactions = self._read("transactions", self.folders("transactions"), keep=(CODE_KEY, keys))
        found = analytics.matched_transactions(lookups, transactions)
        ids, days = _few(found.select("transaction_id")), _few(found.select(F.col("created_at").cast("date")))
        held = None if days is None else F.col(DAY).isNull() | F.col(DAY).isin([d for d in days if d])
        items = self._read("transaction_items", self.folders("transaction_items"), held, ("transaction_id", ids))
        return analytics.items_for_transaction(lookups, transactions, items, self.table("products"))

    # ---- files considered ---------------------------------------------------------------
    def considered(self, paths: DataFrame) -> DataFrame:
        """What is known of the files with these paths: loaded, set aside or rejected."""
        return self._read("files", self.folders("files"), keep=("path", _few(paths)))

    def ledger(self) -> DataFrame:
        """Files loaded so far: the starting ledger plus every committed batch's files."""
        files = self._read("files", self.folders("files"))
        return files.where("status is null or status != 'rejected'").select(*S.FILE_LEDGER.fieldNames())

    def file_verdicts(self) -> DataFrame:
        """Every file a committed batch considered, with its status and document count."""
        return self._read("files", [f for f in self.folders("files") if f.written_by]).select(*FILES.fieldNames())

    def _added(self, name: str, batch_id: int) -> list[Folder]:
        return [f for f in self.folders(name, batch_id) if f.written_by == batch_id and f.tier == 0]

    def batch_files(self, batch_id: int) -> DataFrame:
        """The files one committed batch considered, with status and document count."""
        return self._read("files", self._added("files", batch_id)).select(*FILES.fieldNames())

    def added_facts(self, name: str, batch_id: int) -> DataFrame:
        """Rows that a committed load added to a fact table, with their src_file and rec_pos."""
        return self._read(name, self._added(name, batch_id), whole=True)

    def unfinished_batches(self) -> list[int]:
        """Batches an attempt started but no commit record completed."""
        return sorted(set(self.commits.batches("_attempts")) - set(self.commits.batches()))

    # ---- writing ------------------------------------------------------------------------
    def _start(self, batch_id: int) -> str:
        attempt = uuid.uuid4().hex[:12]
        started = local_rows(self.spark, [(attempt, _now())], "attempt string, started_at timestamp_ntz")
        started.coalesce(1).write.mode("append").parquet(f"{self.root}/_attempts/batch_id={batch_id}")
        return attempt

    def _write(self, df: DataFrame, name: str, at: str, by: str | None = None, folder: str | None = None) -> str:
        """Write rows of a table, divided by a column if one is given; returns the path."""
        path = f"{self.root}/{folder or name}/{at}"
        if by:
            df = df.hint("rebalance", by).sortWithinPartitions(by, *SEARCHED.get(name, [])[-1:])
        writer = df.write.mode("errorifexists")
        for column in SEARCHED.get(name, []):
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", "true").option("parquet.bloom.filter.candidates.number", "12")
        (writer.partitionBy(by) if by else writer).parquet(path)
        return path

    def _write_fact(self, df: DataFrame, name: str, batch_id: int, at: str, tier: int = 0) -> list[Folder]:
        """Add rows to a fact table, those with a created_date by day; no folder if there are none."""
        by = DAY if DAY in df.columns else None
        path = self._write(df, name, at, by, f"{name}_by_day" if by else None)
        folder = self._described(Folder(name, path, batch_id, tier=tier))
        return [folder] if folder.row_count else []

    def _write_buckets(self, df: DataFrame, name: str, bucket: Column, buckets: int, batch_id: int, at: str) -> list[Folder]:
        """Write rows in buckets; returns a folder for each that has any."""
        path = self._write(df.withColumn(BUCKET, bucket), name, at, BUCKET)
        rows = self.spark.read.schema(T.StructType([COLUMNS[name][0], T.StructField(BUCKET, T.IntegerType())])).parquet(path)
        top = F.max(COLUMNS[name][0].name)
        return [
            Folder(name, f"{path}/{BUCKET}={b}", batch_id, count, most or 0, b, buckets)
            for b, count, most in rows.groupBy(BUCKET).agg(F.count(F.lit(1)), top).collect()
        ]

    def _merged(self, name: str, batch_id: int, at: str) -> list[Folder]:
        """A fact table's folders, after runs of MERGED_FOLDERS equally often merged ones became one."""
        folders, tier = self.folders(name), 0
        while len(run := [f for f in folders if f.written_by and f.tier == tier]) >= MERGED_FOLDERS:
            rows = self._read(name, run, whole=True)
            if name == "transactions":
                rows = rows.withColumn(DAY, F.col("created_at").cast("date"))
            merged = self._write_fact(rows, name, batch_id, f"{at}-merged{tier + 1}", tier + 1)
            folders, tier = [f for f in folders if f not in run] + merged, tier + 1
        return folders

    # ---- loading ------------------------------------------------------------------------
    def load(
        self,
        docs: DataFrame,
        files: DataFrame | None = None,
        source: tuple[str, int] | None = None,
        interrupt_after: str | None = None,
    ) -> DataFrame:
        """Load one batch of documents and publish it; returns per-table row counts.

        files: (path, size_bytes, modified_at, status, docs) rows entered in the ledger by the
        same commit; status 'loaded' or 'quarantined' marks a file as processed. source: a
        stream and the number of its batch; one already committed is skipped.
        interrupt_after='dimensions' stops the load after the dimension tables are written,
        leaving the batch unpublished.
        """
        # The loadable documents feed five merges.
        return self.load_checked(kept(checked_batch(docs), "batch"), files, source, interrupt_after)

    def load_checked(self, checked: DataFrame, files=None, source=None, interrupt_after=None) -> DataFrame:
        """Load documents that checked_batch() has judged; they are read several times."""
        done = [f for f in self.folders("streams") if source and f.path == source[0]]
        if done and done[0].top_id >= source[1]:
            return self.report_since(self.last_batch())
        batch_id = self.last_batch() + 1
        at = f"batch_id={batch_id}/attempt={self._start(batch_id)}"
        batch, quarantine = split_batch(checked)
        with ThreadPoolExecutor(len(UPSERTS)) as pool:
            upsert = inheritable_thread_target(self.spark)(self._upsert)
            dimensions = dict(zip(UPSERTS, pool.map(lambda name: upsert(name, batch, batch_id, at), UPSERTS)))
        if interrupt_after == "dimensions":
            raise LoadInterrupted(f"batch {batch_id} stopped after the dimension tables")
        folders = [f for kept, new in dimensions.values() for f in [*kept, *new]]
        folders += self._add_facts(batch, {n: self._read(n, new) for n, (_, new) in dimensions.items()}, batch_id, at)
        folders.append(Folder("quarantine", self._write(quarantine, "quarantine", at), batch_id))
        folders += self._merged("files", batch_id, at)
        if files is not None:
            considered = files.select(*FILES.fieldNames(), F.lit(batch_id).alias("batch_id"), F.lit(_now()).alias("loaded_at"))
            considered = considered.select(*[F.col(f.name).cast(f.dataType) for f in COLUMNS["files"].fields])
            folders.append(Folder("files", self._write(considered, "files", at), batch_id))
        folders += [f for f in self.folders("streams") if f not in done] + self.folders(BY_CUSTOMER)
        if source:
            folders.append(Folder("streams", source[0], batch_id, top_id=source[1]))
        self.commits.write(batch_id, folders)
        return self.report_since(batch_id - 1)

    def _upsert(self, name: str, batch: DataFrame, batch_id: int, at: str) -> tuple[list[Folder], list[Folder]]:
        """Merge a batch into a dimension; returns the folders left alone, and the new ones."""
        held = self.folders(name)
        wanted = max(sum(f.row_count for f in held) // self.bucket_rows, 1)
        buckets = held[0].buckets if held else None
        touched = held
        if buckets is None or wanted >= 4 * buckets:
            buckets = wanted
        elif buckets > 1:
            codes = batch.select(F.col(CODES[name]).alias("code"))
            if name == "products":
                codes = codes.select(F.explode("code").alias("code"))
            touched = self._buckets_of(name, codes.where("code is not null"), held)
        upserted, _ = UPSERTS[name](self._read(name, touched), batch, max((f.top_id for f in held), default=0))
        bucket = _code_bucket(F.col(S.NATURAL_KEY[name]), buckets)
        new = self._write_buckets(conform_table(upserted, name), name, bucket, buckets, batch_id, at)
        return [f for f in held if f not in touched], new

    def _buckets_of(self, name: str, codes: DataFrame, held: list[Folder]) -> list[Folder]:
        """The buckets that hold, or would hold, any of the codes."""
        buckets, code = held[0].buckets, F.col(S.NATURAL_KEY[name])
        found = {r[0] for r in codes.select(_code_bucket(F.col("code"), buckets)).distinct().collect()} | {0}
        unusual = codes.where(code_key(F.col("code")) == "").select(collated("code").alias("_k")).distinct()
        if not unusual.isEmpty():
            stored = self._read(name, held).select(_code_bucket(code, buckets), collated(code).alias("_k"))
            found |= {r[0] for r in stored.join(unusual, "_k", "left_semi").drop("_k").distinct().collect()}
        return [f for f in held if f.bucket in found]

    def _add_facts(self, batch: DataFrame, dimensions: dict[str, DataFrame], batch_id: int, at: str) -> list[Folder]:
        """Append the unseen transactions and items of a batch; returns both tables' folders."""
        held = {name: self._merged(name, batch_id, at) for name in S.FACTS}
        top = {name: max((f.top_id for f in held[name]), default=0) for name in S.FACTS}
        code = F.col("transaction_code")
        codes = batch.select(F.explode(F.array(code, F.substring(code, 1, S.CODE_LENGTH))).alias("code"))
        keys = self._keys(codes)
        known = self._read("transactions", held["transactions"], keep=(CODE_KEY, keys))
        if keys is not None:
            known.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = insert_new_transactions(known, batch, dimensions["stores"], dimensions["customers"], top["transactions"])
            dated = new.withColumns({DAY: F.col("created_at").cast("date"), CODE_KEY: code_key(code)})
            added = self._write_fact(dated, "transactions", batch_id, at)
            headers = known.unionByName(self._read("transactions", added))
            # Only transactions stored earlier can have items already.
            ids = None if keys is None else _few(known.select("transaction_id"))
            items = self._read("transaction_items", held["transaction_items"], keep=("transaction_id", ids))
            new_items = insert_new_items(items, batch, headers, dimensions["products"], top["transaction_items"])
            return [*held["transactions"], *added, *held["transaction_items"],
                    *self._write_fact(new_items, "transaction_items", batch_id, at)]
        finally:
            known.unpersist()

    # ---- upkeep -------------------------------------------------------------------------
    def compact(self) -> DataFrame:
        """Rewrite all tables into few files, facts by day; returns rows and files per table and day."""
        self.replace(self.tables())
        return self.stored_files()

    def replace(self, tables: Tables) -> None:
        """Publish other contents for all five tables, in one commit.

        Transaction items are stored by the day of their transaction, and transactions a second time
        by customer. Before the commit, a checksum has to show that the files hold the given rows.
        """
        batch_id = self.last_batch() + 1
        at = f"batch_id={batch_id}/attempt={self._start(batch_id)}"
        folders = self.folders("files") + self.folders("streams")
        day = F.col("created_at").cast("date")
        for name in [*S.TABLE_NAMES, BY_CUSTOMER]:
            source = "transactions" if name == BY_CUSTOMER else name
            rows = getattr(tables, source)
            buckets = max(self._rows(source, None) // self.bucket_rows, 1)
            if name in S.DIMENSIONS:
                new = self._write_buckets(rows, name, _code_bucket(F.col(S.NATURAL_KEY[name]), buckets), buckets, batch_id, at)
            elif name == BY_CUSTOMER:
                new = self._write_buckets(rows, name, _bucket(F.col("customer_id"), buckets), buckets, batch_id, at)
            elif name == "transactions":
                dated = rows.withColumns({DAY: day, CODE_KEY: code_key(F.col("transaction_code"))})
                new = self._write_fact(dated, name, batch_id, at, tier=-1)
            else:
                days = tables.transactions.groupBy("transaction_id").agg(F.min(day).alias(DAY))
                new = self._write_fact(rows.join(days, "transaction_id", "left"), name, batch_id, at, tier=-1)
            if row_checksum(self._read(name, new)) != row_checksum(rows):
                raise RuntimeError(f"the new files of {name} differ from the rows given; nothing was replaced")
            folders += new
        self.commits.write(batch_id, folders)

    def stored_files(self) -> DataFrame:
        """(table_name, created_date, row_count, file_count) of compacted tables, counted in their files."""
        parts = []
        for name in S.TABLE_NAMES:
            schema = T.StructType([*S.TABLE_SCHEMAS[name].fields, T.StructField(DAY, T.DateType())])
            rows = self.spark.read.schema(schema).parquet(*[f.path for f in self.folders(name)])
            parts.append(rows.select(DAY, F.col("_metadata.file_path").alias("file")).groupBy(DAY).agg(
                F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("file_count")
            ).select(F.lit(name).alias("table_name"), DAY, "row_count", "file_count"))
        return reduce(DataFrame.unionByName, parts)

    # ---- reports ------------------------------------------------------------------------
    def _rows(self, name: str, batch_id: int | None) -> int:
        return sum(f.row_count for f in self.folders(name, batch_id))

    def replaced(self, name: str, first: int, second: int) -> tuple[DataFrame, DataFrame]:
        """Rows of a table as of two batches, without those in folders that both have."""
        a, b = self.folders(name, first), self.folders(name, second)
        return self._read(name, [f for f in a if f not in b]), self._read(name, [f for f in b if f not in a])

    def compare_batches(self, first: int, second: int) -> DataFrame:
        """Per table: rows after each batch, rows the second added, and rows it changed.

        A changed row is one present in both states (same surrogate id) whose other columns
        differ, nulls comparing equal. Folders that both states share are not read.
        """
        counts = []
        for name in S.TABLE_NAMES:
            old, new = self.replaced(name, first, second)
            key = S.SURROGATE_KEY[name]
            same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in old.columns]
            changed = old.alias("a").join(new.alias("b"), F.col(f"a.{key}") == F.col(f"b.{key}")).where(~reduce(Column.__and__, same))
            n1, n2 = self._rows(name, first), self._rows(name, second)
            counts.append(changed.agg(F.count(F.lit(1)).alias("changed_rows")).select(
                F.lit(name).alias("table_name"), F.lit(n1).cast("long").alias("rows_after_first"),
                F.lit(n2).cast("long").alias("rows_after_second"), F.lit(n2 - n1).cast("long").alias("extra_rows"), "changed_rows",
            ))
        return reduce(DataFrame.unionByName, counts)

    def report_since(self, batch_id: int) -> DataFrame:
        """Rows per table as of batch_id, rows added since, and rows now."""
        return self.report_between(batch_id, self.last_batch())

    def report_between(self, first: int, last: int) -> DataFrame:
        counts = [(n, self._rows(n, first), self._rows(n, last)) for n in S.TABLE_NAMES]
        return local_rows(
            self.spark,
            [(n, before, after - before, after) for n, before, after in counts],
            "table_name string, rows_before bigint, rows_inserted bigint, rows_after bigint",
        )
