"""Merges into warehouse tables: surrogate keys, dimension upserts and insert-if-absent.

Parquet tables have no MERGE, so each merge is a join plus an aggregate that picks the
winning row per key by arrival order, followed by key assignment for the new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.codes import match_keys

_PID = "_pid"
_POS = "_pos"

# Rows of a batch (codes and attributes, each of limited length) that every executor can hold.
BROADCAST_ROWS = 200_000


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id in a table, 0 when it is empty."""
    v = df.agg(F.max(id_col)).first()[0]
    return int(v) if v is not None else 0


def assign_ids(df: DataFrame, order_cols: Sequence[str], start: int, id_col: str) -> DataFrame:
    """Number rows start+1, start+2, ... in the order of order_cols (unique per row).

    The ids equal start + row_number() over (order by order_cols), yet no step runs in one
    task: rows are range-partitioned and sorted, each row records its partition and its
    position inside it, and the result is checkpointed so those positions are fixed. The
    per-partition counts (one number per partition) give each partition's offset. The result
    does not depend on how the input was partitioned. The number of partitions is left to
    adaptive execution, so few new rows make few files.
    """
    pid = F.spark_partition_id()
    placed = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn(_PID, pid)
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .checkpoint(eager=True)
    )
    sizes = dict(placed.groupBy(_PID).agg((F.max(_POS) + 1).alias("n")).collect())
    offsets, acc = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(acc)
        acc += int(sizes.get(p, 0))
    if not offsets:
        return placed.drop(_PID, _POS).withColumn(id_col, F.lit(None).cast("long"))
    base = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_PID) + 1)
    return placed.withColumn(id_col, base + F.col(_POS) + 1).drop(_PID, _POS)


class _Arrivals:
    """One row per key of a batch, kept in the checkpoint folder, to compare with a stored table.

    A batch is usually far smaller than the table, which then is neither shuffled nor sorted:
    up to BROADCAST_ROWS the batch goes to the table; beyond that both are shuffled by key. Keys
    alone are then looked up by hash, without sorting the table.
    """

    def __init__(self, rows: DataFrame, key_cols: Sequence[str]):
        self.rows, self.keys = rows.checkpoint(eager=True), list(key_cols)
        self.small = self.rows.count() <= BROADCAST_ROWS

    def _sent(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small else df

    def beside(self, stored: DataFrame) -> DataFrame:
        """All stored rows, with what arrived for their key."""
        return stored.join(self._sent(self.rows), self.keys, "left")

    def absent_from(self, stored: DataFrame) -> DataFrame:
        """The arrivals whose key is not stored."""
        arrived = self.rows.select(*self.keys)
        if self.small:
            known = stored.select(*self.keys).join(F.broadcast(arrived), self.keys, "left_semi")
            return self.rows.join(known, self.keys, "left_anti")
        known = stored.select(*self.keys).join(arrived.hint("shuffle_hash"), self.keys, "left_semi")
        return self.rows.join(known.hint("shuffle_hash"), self.keys, "left_anti")


def upsert_dimension(
    stored: DataFrame,
    staged: DataFrame,
    *,
    id_col: str,
    code_col: str,
    attr_cols: Sequence[str],
    seq_cols: Sequence[str],
    start: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert keyed on a collated code; returns (whole table, inserted rows).

    Per code present in the batch, the attributes of its last arrival replace the stored ones
    whole (a null overwrites). A stored code keeps its id and spelling; a new code gets one
    row spelled as its first arrival. Each staged row with a null code inserts its own row.
    Other stored rows are unchanged. New ids follow `start`, by default the largest stored id, in
    arrival order.

    The per-code pick is a max/min over structs led by the arrival columns; Spark computes it
    partially before the shuffle, so a hot code costs one row per input partition.
    """
    cols = [id_col, code_col, *attr_cols]
    seq = F.struct(*seq_cols)
    code = F.col(code_col)
    keyed, stored_keyed = match_keys(
        (staged.where(code.isNotNull()), code_col), (stored.where(code.isNotNull()), code_col)
    )
    arrivals = _Arrivals(keyed.groupBy("_k").agg(
        F.max(F.struct(seq.alias("s"), F.struct(*attr_cols).alias("a"))).alias("_last"),
        F.min(F.struct(seq.alias("s"), code.alias("c"))).alias("_first"),
    ), ["_k"])
    in_batch = F.col("_last").isNotNull()
    kept = arrivals.beside(stored_keyed).select(
        id_col,
        code_col,
        *[F.when(in_batch, F.col(f"_last.a.{a}")).otherwise(F.col(a)).alias(a) for a in attr_cols],
    )
    fresh = arrivals.absent_from(stored_keyed).select(
        *[F.col(f"_first.s.{s}").alias(s) for s in seq_cols],
        F.col("_first.c").alias(code_col),
        *[F.col(f"_last.a.{a}").alias(a) for a in attr_cols],
    )
    null_coded = staged.where(code.isNull()).select(*seq_cols, code_col, *attr_cols)
    start = max_id(stored, id_col) if start is None else start
    new_rows = assign_ids(fresh.unionByName(null_coded), seq_cols, start, id_col).select(*cols)
    stored_null = stored.where(code.isNull()).select(*cols)
    return kept.unionByName(stored_null).unionByName(new_rows), new_rows


def insert_absent(
    stored_keys: DataFrame,
    staged: DataFrame,
    *,
    id_col: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    seq_cols: Sequence[str],
    start: int,
    null_key_col: str | None = None,
) -> DataFrame:
    """Rows to append: per key the first arrival, only where the key is not yet stored.

    key_cols must be columns present in both inputs (match_keys() of codes, or ids).
    Rows whose null_key_col is null never conflict and are all appended. Returns the new
    rows with ids above start, in arrival order.
    """
    seq = F.struct(*seq_cols)
    has_key = F.lit(True) if null_key_col is None else F.col(null_key_col).isNotNull()
    firsts = staged.where(has_key).groupBy(*key_cols).agg(
        F.min(F.struct(seq.alias("s"), F.struct(*value_cols).alias("v"))).alias("_f")
    )
    rows = _Arrivals(firsts, key_cols).absent_from(stored_keys).select(
        *[F.col(f"_f.s.{s}").alias(s) for s in seq_cols], "_f.v.*"
    )
    if null_key_col is not None:
        rows = rows.unionByName(staged.where(~has_key).select(*seq_cols, *value_cols))
    return assign_ids(rows, seq_cols, start, id_col)


def rank_within(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence, rank_col: str
) -> DataFrame:
    """1-based row_number() within each group, ordered by order_cols (unique per group).

    A window partitioned by the group would put a whole group in one task; here a group may
    span several range partitions. Each (partition, group) slice is counted, a window over
    those counts (at most one row per partition a group touches) gives each slice's offset,
    and rows add their position inside the slice.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pid = F.spark_partition_id()
    sort_cols = [*group_cols, *order_cols]
    placed = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PID, pid)
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
        .checkpoint(eager=True)
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy(_PID, *group_cols)
        .agg(F.min(_POS).alias("_first"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    return (
        placed.join(slices, [_PID, *group_cols], "inner")
        .withColumn(rank_col, (F.col("_off") + F.col(_POS) - F.col("_first") + 1).cast("int"))
        .drop(_PID, _POS, "_first", "_off")
    )
