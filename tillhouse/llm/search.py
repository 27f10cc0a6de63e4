"""Ranking all documents for each of a set of queries, such as benchmark items.

The search is turned round. The queries become an inverted index, which every task holds, and the
documents stream past it. A task counts a document's terms, adds up its score for each query that
shares one, and keeps the best documents of each query in a heap of fixed size. The heaps are then
merged. Documents are read twice: first to count how many hold each term.

A term is a run of ASCII letters and digits and of characters outside ASCII, with A-Z in lower case.
A term's weight falls with the number of documents that hold it, and its gain levels off as it
recurs in a document, later in long documents. All of this is integer arithmetic, so scores do not
depend on how documents are divided among tasks.

Queries go to the tasks in blocks of about `BLOCK_BYTES` of text; each block reads the documents
twice. Null texts have no terms, and queries without terms find nothing. Of documents with equal
scores the smaller doc_id is first, a null one last. Rows that repeat a doc_id are ranked each.
Queries that repeat an item_id with another text are searched each; repeated rows count once.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 10
BLOCK_BYTES = 16_000_000
_LAST = 2**63 - 1
_KEPT = (string.ascii_letters + string.digits).encode()
_TERMS = bytes(b if b >= 128 or b in _KEPT else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TERMS).split()


class QueryIndex:
    """Which queries hold each term, and how often."""

    def __init__(self, texts: list[str | None]):
        self.size = len(texts)
        self.numbers: dict[bytes, int] = {}
        held = [
            (self.numbers.setdefault(term, len(self.numbers)), query, repeats)
            for query, text in enumerate(texts)
            for term, repeats in Counter(terms(text)).items()
        ]
        table = np.array(sorted(held), np.int64).reshape(-1, 3)
        self.queries, self.repeats = table[:, 1], table[:, 2]
        self.edges = np.searchsorted(table[:, 0], np.arange(len(self.numbers) + 1))

    def known(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the index's terms among those counted, and their counts."""
        found = counts.keys() & self.numbers.keys()
        return (
            np.fromiter((self.numbers[t] for t in found), np.int64, len(found)),
            np.fromiter((counts[t] for t in found), np.int64, len(found)),
        )

    def scores(self, at: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Each query's sum of the gains of its terms, repeats included."""
        starts, lengths = self.edges[at], self.edges[at + 1] - self.edges[at]
        places = np.arange(lengths.sum()) + np.repeat(starts - lengths.cumsum() + lengths, lengths)
        out = np.zeros(self.size, np.int64)
        np.add.at(out, self.queries[places], np.repeat(gains, lengths) * self.repeats[places])
        return out


def _statistics(docs: DataFrame, shared) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each term of the index."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        holders, filled, total = np.zeros(len(index.numbers), np.int64), 0, 0
        for frame in frames:
            for text in frame["text"]:
                found = terms(text)
                filled, total = filled + bool(found), total + len(found)
                holders[index.known(Counter(found))[0]] += 1
        yield pd.DataFrame({"term": np.arange(-2, len(holders)), "n": np.concatenate([[filled, total], holders])})

    sums = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    by_term = dict(map(tuple, sums))
    return by_term.get(-2, 0), by_term.get(-1, 0), np.array([by_term.get(t, 0) for t in range(len(shared.value.numbers))])


def _best(docs: DataFrame, items: list, best: int) -> DataFrame:
    """(query, doc, score): each task's best documents of each query."""
    shared = docs.sparkSession.sparkContext.broadcast(QueryIndex([r.text for r in items]))
    filled, total, holders = _statistics(docs, shared)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.size)]
        least = np.ones(index.size, np.int64)  # what a document must score to enter the heap
        for frame in frames:
            for doc, text in zip(frame["doc"].tolist(), frame["text"]):
                found = terms(text)
                at, counts = index.known(Counter(found))
                if not len(at):
                    continue
                length = 25 + 75 * len(found) * filled // total
                scores = index.scores(at, weights[at] * (1_000_000_000 * counts // (1000 * counts + 8 * length)))
                for query in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[query], (int(scores[query]), -doc)
                    if len(heap) < best:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == best:
                        least[query] = heap[0][0]
        rows = [(query, -doc, score) for query, heap in enumerate(heaps) for score, doc in heap]
        yield pd.DataFrame(rows, columns=["query", "doc", "score"]).astype("int64")

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc"), "text").mapInPandas(
        search, "query long, doc long, score long"
    )


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the `best` documents of each item, those with a score above 0."""
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    ranked = None
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(held)], "query long, item_id long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        some = (
            _best(docs, held, best).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .join(F.broadcast(names), "query")
            .select("item_id", "rank", F.nullif("doc", F.lit(_LAST)).alias("doc_id"), "score")
        )
        ranked = some if ranked is None else ranked.unionByName(some)
    return ranked
