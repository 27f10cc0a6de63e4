"""Sharding documents by a k-d tree over their metadata, with near-equal bytes per shard.

A node of the tree is split along its widest dimension, relative to the whole table's width, at
the weighted median: the point below which lies the left child's part of the bytes. The median is
found by counting bytes in bins, then in finer bins inside the one where it falls, for all nodes
of a level at once. The driver sees one count for each node and bin, whatever the table's size.
Equal values are told apart by a hash of the key and, where that is null or repeated, by one of the
row's number, so a value that very many rows share can be split as well.

Nulls in a dimension sort below all values. Empty tables give no rows, and some shards stay empty
if there are fewer rows than shards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 4096
_TIES = 2**62  # the upper 31 bits come from the key, the lower ones from the row's number


@dataclass
class Node:
    """Shards first to first + shards - 1. Rows below (value, tie) in `dimension` go left."""

    first: int
    shards: int
    dimension: str
    value: int = 0
    tie: int = 0

    @property
    def middle(self) -> int:
        return self.first + self.shards // 2

    def goes_right(self) -> Column:
        x = F.col(self.dimension)
        below = (x < self.value) | ((x == self.value) & (F.col("_tie") < self.tie))
        return (F.col("_node") == self.first) & ~below


@dataclass
class _Search:
    """Looks for the point in [low, end) below which `target` bytes lie; `below` lie under low."""

    node: Node
    target: float
    low: int
    end: int
    below: int = 0
    tied: bool = False  # the value is found, and rows that have it are split by their hash

    @property
    def width(self) -> int:
        return -(-(self.end - self.low) // BINS)

    def bin(self) -> Column:
        x = F.col("_tie" if self.tied else self.node.dimension)
        inside = (F.col("_node") == self.node.first) & (x >= self.low) & (x < self.end)
        if self.tied:
            inside &= F.col(self.node.dimension) == self.node.value
        axis = "_tie" if self.tied else self.node.dimension
        return F.when(inside, F.expr(f"cast(({axis} - {self.low}L) div {self.width}L as int)"))

    def narrow(self, bins: list[tuple[int, int, int]]) -> bool:
        """Take in (bin, bytes, rows), sorted; true once the split is settled."""
        width, start = self.width, self.low
        for number, size, rows in bins:
            if self.below + size >= self.target or number == bins[-1][0]:
                low = start + number * width
                end = min(low + width, self.end)
                if rows == 1 or (self.tied and width == 1):
                    nearer = self.target - self.below < size / 2
                    self._settle(low if nearer else end)
                    return True
                if width == 1:
                    self.node.value, self.tied, self.low, self.end = low, True, 0, _TIES
                else:
                    self.low, self.end = low, end
                return False
            self.below += size
        return True

    def _settle(self, at: int) -> None:
        if self.tied:
            self.node.tie = at
        else:
            self.node.value = at


def _split_level(rows: DataFrame, level: dict[int, int], dimensions: list[str], whole: dict[str, int]) -> list[Node]:
    """How to split each node that has rows. level: shards by node; whole: the table's width by dimension."""
    ends = [f(d).alias(f"{f.__name__}_{d}") for d in dimensions for f in (F.min, F.max)]
    nodes, searches = [], []
    for row in rows.groupBy("_node").agg(F.sum("size").alias("bytes"), *ends).collect():
        if level.get(row["_node"], 1) == 1:
            continue
        widths = {d: row[f"max_{d}"] - row[f"min_{d}"] for d in dimensions}
        if not whole:
            whole.update({d: w or 1 for d, w in widths.items()})
        widest = max(dimensions, key=lambda d: widths[d] / whole[d])
        node = Node(row["_node"], level[row["_node"]], widest)
        target = row["bytes"] * (node.shards // 2) / node.shards
        nodes.append(node)
        searches.append(_Search(node, target, row[f"min_{widest}"], row[f"max_{widest}"] + 1))
    while searches:
        bins = rows.withColumn("_bin", F.coalesce(*[s.bin() for s in searches])).where("_bin is not null")
        counts: dict[int, list[tuple[int, int, int]]] = {}
        for r in bins.groupBy("_node", "_bin").agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
            counts.setdefault(r["_node"], []).append((r["_bin"], r["b"], r["n"]))
        searches = [s for s in searches if not s.narrow(sorted(counts[s.node.first]))]
    return nodes


def shard_by_metadata(rows: DataFrame, dimensions: dict[str, Column], key: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) to rows that have `size` in bytes and a `key` column.

    Other columns stay as they are, whatever their names; an earlier `shard` is replaced.

    Read `rows` from a checkpoint or a table: they are passed over several times for each level.
    For shards of a target size, ask for the total size divided by it.
    """
    named = {f"_d{i}": F.coalesce(c.cast("long"), F.lit(-1)) for i, c in enumerate(dimensions.values())}
    of_key = F.shiftrightunsigned(F.xxhash64(key, F.lit("tie")), 33)
    of_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 33)
    tie = F.shiftleft(of_key, 31).bitwiseOR(of_row)
    kept = F.struct(*[c for c in rows.columns if c != "shard"]).alias("_row")
    ready = rows.select(
        kept, "size", *[c.alias(name) for name, c in named.items()], tie.alias("_tie"), F.lit(0).alias("_node")
    ).checkpoint()  # row numbers must not change between passes
    level = {0: shards}
    whole: dict[str, int] = {}
    while max(level.values()) > 1:
        nodes = _split_level(ready, level, list(named), whole)
        moved = F.coalesce(*[F.when(n.goes_right(), F.lit(n.middle)) for n in nodes], F.col("_node"))
        ready = ready.withColumn("_node", moved).checkpoint()
        level = {f: n for first, k in level.items() for f, n in ((first, max(k // 2, 1)), (first + k // 2, k - k // 2))}
    return ready.select("_row.*", F.col("_node").alias("shard"))
