"""Finding passages of a benchmark inside documents.

Each benchmark item is compared with the windows of a document that have as many words as the
item. A document shorter than the item is compared whole, as one window. They match by the exact
similarity of their five-word shingles, weighted by how often they occur (the sum of the lesser
weights over that of the greater).

To reach the similarity, a window and an item of known sizes must share some number of shingles.
Windows in which fewer occur in any item of that size are passed over, which loses no match. The
others are reduced to SimHash fingerprints of their shingles, like the items. Fingerprints are cut
into `RADIUS` + 1 blocks, and those within the radius agree on one block at least, so an index by
block finds all of them. The radius is so wide that a similar enough item is hardly ever beyond it.

Where not even one may be missed, `lossless` looks up items by shingle instead: an item that is
similar enough lacks so few of the window's shingles that it holds one of the rarest.

Words are compared in lower case and without ASCII punctuation. An item of fewer than five
words is one shingle, and only a document that consists of just these words has it. Items and
documents without words, or null, match nothing.

The benchmark goes to the tasks in blocks of at most `ITEMS` items. Each block is one pass over
the documents, and is released before the next one.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import LOWER_PLAIN, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 24
ITEMS = 50_000
_PAIRS = 2**23  # windows times items whose fingerprints are compared at a time
_FILTER_BITS = 22


def _shingles(text: str | None) -> np.ndarray:
    return shingle_hashes(word_hashes((text or "").lower(), LOWER_PLAIN), SHINGLE_WORDS)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash, along a new last axis."""
    return np.unpackbits(np.ascontiguousarray(hashes).view(np.uint8).reshape(*hashes.shape, 8), axis=-1, bitorder="little")


def fingerprints(windows: np.ndarray) -> np.ndarray:
    """SimHash of each row of shingles: a bit is set where it is in over half of them."""
    votes = _bits(windows).sum(axis=1, dtype=np.int64)
    return np.packbits(votes * 2 > windows.shape[1], axis=-1, bitorder="little").view(np.uint64)[:, 0]


class HammingIndex:
    """Finds all fingerprints within RADIUS, by a table for each block of their bits."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64(2 ** (b - a) - 1)) for a, b in zip(edges, edges[1:])]
        self.tables = [
            np.arange(int(mask) + 1, dtype=np.uint64)[:, None] == (prints >> shift & mask) for shift, mask in self.blocks
        ]

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, print) index pairs."""
        candidates = np.zeros((len(queries), len(self.prints)), bool)
        for (shift, mask), table in zip(self.blocks, self.tables):
            candidates |= table[(queries >> shift & mask).astype(np.int64)]
        query, item = np.nonzero(candidates)
        near = np.bitwise_count(queries[query] ^ self.prints[item]) <= RADIUS
        return query[near], item[near]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two arrays of shingles."""
    values, weights_a = np.unique(a, return_counts=True)
    others, weights_b = np.unique(b, return_counts=True)
    _, at_a, at_b = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = np.minimum(weights_a[at_a], weights_b[at_b]).sum()
    return float(shared / (len(a) + len(b) - shared))


class ItemsOfSize:
    """Benchmark items with the same number of shingles, and which of them hold each shingle."""

    def __init__(self, members: list[tuple[int, np.ndarray]]):
        self.ids = [i for i, _ in members]
        self.shingles = [s for _, s in members]
        distinct = [np.unique(s) for s in self.shingles]
        held = np.concatenate(distinct)
        order = np.argsort(held, kind="stable")
        self.holders = np.repeat(np.arange(len(members), dtype=np.int32), [len(s) for s in distinct])[order]
        self.values, first = np.unique(held[order], return_index=True)
        self.edges = np.append(first, len(held))
        self.index = HammingIndex(fingerprints(np.stack(self.shingles)))

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Where each shingle stands in `values`; -1 for those that no item holds."""
        place = np.minimum(np.searchsorted(self.values, shingles), len(self.values) - 1)
        return np.where(self.values[place] == shingles, place, -1)

    def holding_rarest(self, places: np.ndarray, count: int) -> np.ndarray:
        """Items that hold one of the `count` shingles that the fewest items hold."""
        rarest = places[np.argsort(self.edges[places + 1] - self.edges[places], kind="stable")[:count]]
        return np.unique(np.concatenate([self.holders[self.edges[p] : self.edges[p + 1]] for p in rarest]))


class BenchmarkIndex:
    """Benchmark items by their number of shingles."""

    def __init__(self, items: list[tuple[int, str | None]], similarity: float, lossless: bool = False):
        self.similarity, self.lossless = similarity, lossless
        by_size = defaultdict(list)
        for item_id, text in items:
            if len(shingles := _shingles(text)):
                by_size[len(shingles)].append((item_id, shingles))
        self.sizes = {size: ItemsOfSize(members) for size, members in by_size.items()}
        self.known = np.unique(np.concatenate([g.values for g in self.sizes.values()] or [np.zeros(0, np.uint64)]))
        self.filter = np.zeros(2**_FILTER_BITS, bool)
        self.filter[self.known >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, text: str | None) -> dict[int, tuple[float, int, int]]:
        """Best (similarity, first word, shingles) of each item that the text holds."""
        shingles = _shingles(text)
        found: dict[int, tuple[float, int, int]] = {}
        maybe = np.flatnonzero(self.filter[shingles >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        maybe = maybe[self.known[place] == shingles[maybe]]
        for size, items in self.sizes.items():
            length = min(size, len(shingles))
            least = math.ceil(self.similarity * (length + size) / (1 + self.similarity) - 1e-9)
            if len(maybe) < least:
                continue
            places = items.places(shingles[maybe])
            at, places = maybe[places >= 0], places[places >= 0]
            if len(at) < least:
                continue
            known = np.zeros(len(shingles) + 1, np.int64)
            known[at + 1] = 1
            known = known.cumsum()
            starts = np.flatnonzero(known[length:] - known[:-length] >= least)
            if self.lossless:
                pairs = (
                    (start, i) for start in starts.tolist()
                    for inside in [places[known[start] : known[start + length]]]
                    for i in items.holding_rarest(inside, len(inside) - least + 1).tolist()
                )
            else:
                pairs = self._near(shingles, starts, length, items.index)
            for start, i in pairs:
                likeness = weighted_similarity(shingles[start : start + length], items.shingles[i])
                if likeness >= self.similarity and likeness > found.get(items.ids[i], (0.0,))[0]:
                    found[items.ids[i]] = (likeness, start, length)
        return found

    @staticmethod
    def _near(shingles: np.ndarray, starts: np.ndarray, length: int, index: HammingIndex) -> Iterator[tuple[int, int]]:
        """(start, item) of the windows whose fingerprints are near an item's."""
        step = max(1, min(_PAIRS // len(index.prints), _PAIRS // (64 * length)))
        for low in range(0, len(starts), step):
            some = starts[low : low + step]
            windows, found = index.near(fingerprints(np.lib.stride_tricks.sliding_window_view(shingles, length)[some]))
            yield from zip(some[windows].tolist(), found.tolist())


def _in_blocks(benchmark: DataFrame, similarity: float, lossless: bool) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark in blocks that tasks can read, and whether it is the only one.

    A block is released when the next one is asked for; what used it must be stored by then.
    """
    numbered = benchmark.select("item_id", "text").where("text is not null").distinct()
    blocks = max(-(-numbered.count() // ITEMS), 1)
    for block in range(blocks):
        # Hash blocks differ in size by chance only, so each stays near ITEMS.
        part = numbered.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = BenchmarkIndex([(r.item_id, r.text) for r in part.collect()], similarity, lossless)
        shared = benchmark.sparkSession.sparkContext.broadcast(index)
        yield shared, blocks == 1
        if blocks > 1:
            shared.unpersist()


def _holds_none(text: Column, index: Broadcast) -> Column:
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.value.find(t) for t in texts], dtype=bool)

    return F.pandas_udf(clean, "boolean")(text)


def drop_documents_with_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, lossless: bool = False
) -> DataFrame:
    """The rows whose own text holds no item, with all their columns."""
    for index, alone in _in_blocks(benchmark, similarity, lossless):
        docs = docs.where(_holds_none(F.col("text"), index))
        docs = docs if alone else docs.checkpoint()
    return docs


def find_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, lossless: bool = False
) -> DataFrame:
    """(doc_id, item_id, similarity, start_word, n_words) for each item that a document holds.

    One row for the most similar window of each document row and item. Clean documents have none.
    """
    schema = "doc_id long, item_id long, similarity double, start_word long, n_words long"
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    found = None
    for index, alone in _in_blocks(benchmark, similarity, lossless):

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = [
                    (doc_id, item_id, likeness, start, length + SHINGLE_WORDS - 1)
                    for doc_id, text in frame.itertuples(index=False)
                    for item_id, (likeness, start, length) in index.value.find(text).items()
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "item_id", "similarity", "start_word", "n_words"])
                yield out.astype({"doc_id": "Int64", "item_id": "Int64"})

        some = texts.mapInPandas(search, schema)
        some = some if alone else some.checkpoint()
        found = some if found is None else found.unionByName(some)
    return found
