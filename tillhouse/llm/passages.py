"""Removing passages that repeat earlier text, wherever in the corpus that is.

A window is `WINDOW` consecutive words of one document. Every word in a window whose words also
start earlier (in a document of smaller doc_id, or before in the same one) is removed, so the first
copy of a passage stays. Windows are judged on the texts as given.

Nearly all windows occur once. A count-min sketch sets these aside before anything is shuffled.
It counts each window by the least hash of the `GRAM`-word runs inside it, which neighbouring
windows mostly share, so that one counter serves about six of them. Equal windows have equal runs:
the count is never too low, and no repeated window is lost. Each task sketches its documents, and
the sketches are added up. In a second pass, windows whose count is two or more are compared
exactly, by 96 bits of hash. The sketch has a fixed size. The larger the corpus, the more windows
pass it by chance; the exact step takes any number of them.

A task sends each distinct window once, however often it occurs there, so the copies of a very
common passage never gather in one place. Windows travel as arrays, sorted into parts by hash.

Null text has no words. A null doc_id comes after all others. Rows that repeat a doc_id are told
apart by their text, and count as one document where that is equal too. Other columns stay as they
are, whatever their names; n_words and n_removed are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import mix, shingle_hashes, word_hashes

WINDOW = 20
GRAM = 10
ROW_BITS = 28  # each of the sketch's two rows has 2 ** 28 counters, kept as "two or more": 64 MB in all
PART_BITS = 20
BATCH_WORDS = 1_000_000
HELD_WINDOWS = 2_000_000  # repeated windows that a task sorts at a time
PART_WINDOWS = 4_000_000
_LAST = 2**63 - 1

_SEEN = np.dtype([("doc", "<i8"), ("version", "<i8"), ("start", "<u4"), ("check", "<u4"), ("hash", "<u8")])
_RUN = np.dtype([("doc", "<i8"), ("version", "<i8"), ("start", "<u4"), ("length", "<u4")])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every `width` neighbouring values stands, the first of equal ones."""
    at, low, have = np.arange(len(values)), values, 1
    while have < width:
        step = min(have, width - have)
        left, right = low[:-step], low[step:]
        lower = right < left
        at, low = np.where(lower, at[step:], at[:-step]), np.where(lower, right, left)
        have += step
    return at


class _Batch:
    """The words of some documents in one row, their windows, and the run that stands for each."""

    def __init__(self, docs: pd.DataFrame, hashes: list[np.ndarray]):
        self.docs, self.hashes = docs, np.concatenate(hashes)
        lengths = np.array([len(h) for h in hashes])
        ends = lengths.cumsum()
        self.owner = np.repeat(np.arange(len(hashes)), lengths)
        self.first = np.repeat(ends - lengths, lengths)
        self.grams = shingle_hashes(self.hashes, GRAM)
        self.windows = np.zeros(0, int)
        if len(self.hashes) >= WINDOW:
            inside = np.repeat(ends, lengths)[: 1 - WINDOW] - np.arange(len(self.hashes) - WINDOW + 1) >= WINDOW
            self.windows = np.flatnonzero(inside)
            self.chosen = _least(self.grams, WINDOW - GRAM + 1)[self.windows]

    def chosen_grams(self) -> np.ndarray:
        """Each run that stands for a window, once for each place in the text."""
        if not len(self.windows):
            return np.zeros(0, np.uint64)
        return self.grams[self.chosen[np.diff(self.chosen, prepend=-1) != 0]]

    def seen(self, sketch: np.ndarray) -> np.ndarray:
        """The windows that the sketch has counted twice or more."""
        if not len(self.windows):
            return np.zeros(0, _SEEN)
        at = self.windows[_counted_twice(self.grams[self.chosen], sketch)]
        out = np.zeros(len(at), _SEEN)
        if len(at):
            owner = self.owner[at]
            out["doc"], out["version"] = self.docs["_doc"].to_numpy()[owner], self.docs["_version"].to_numpy()[owner]
            out["start"] = at - self.first[at]
            out["hash"] = shingle_hashes(self.hashes, WINDOW)[at]
            out["check"] = shingle_hashes(mix(self.hashes), WINDOW)[at] >> np.uint64(32)
        return out


def _batches(frames: Iterator[pd.DataFrame]) -> Iterator[_Batch]:
    for frame in frames:
        hashes, size, start = [], 0, 0
        for i, text in enumerate(frame["_text"]):
            hashes.append(word_hashes(text, None))
            size += len(hashes[-1])
            if size >= BATCH_WORDS or i == len(frame) - 1:
                yield _Batch(frame.iloc[start : i + 1], hashes)
                hashes, size, start = [], 0, i + 1


def _cells(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each run in either row of the sketch."""
    mask = np.uint64(2**ROW_BITS - 1)
    return grams & mask, (grams >> np.uint64(32) & mask) + np.uint64(2**ROW_BITS)


def _counted_twice(grams: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    one, two = (sketch[c >> np.uint64(3)] >> (c & np.uint64(7)).astype(np.uint8) & 1 for c in _cells(grams))
    return (one & two).astype(bool)


def _split(rows: np.ndarray, parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows by part, in their order."""
    order = np.argsort(parts, kind="stable")
    rows, parts = rows[order], parts[order]
    cuts = np.flatnonzero(np.diff(parts)) + 1
    if len(rows):
        yield from zip(parts[np.append(0, cuts)].tolist(), np.split(rows, cuts))


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's sketch in parts: its counters above 0, and those above 1 twice."""
    held: list[np.ndarray] = []

    def parts() -> pd.DataFrame:
        cells = np.sort(np.concatenate([c for grams in held for c in _cells(grams)]))
        cells = cells[np.append([True, True], cells[2:] != cells[:-2])[: len(cells)]]
        inside = (cells & np.uint64(2**PART_BITS - 1)).astype("<u4")
        split = _split(inside, (cells >> np.uint64(PART_BITS)).astype(int))
        return pd.DataFrame([(part, c.tobytes()) for part, c in split], columns=["part", "cells"])

    for batch in _batches(frames):
        held.append(batch.chosen_grams())
        if sum(map(len, held)) >= HELD_WINDOWS:
            yield parts()
            held = []
    if held:
        yield parts()


def _add(parts: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros(2**PART_BITS, np.int64)
    for cells in parts["cells"]:
        counts += np.bincount(np.frombuffer(cells, "<u4"), minlength=2**PART_BITS)
    bits = np.packbits(counts > 1, bitorder="little").tobytes()
    return pd.DataFrame({"part": parts["part"].iloc[:1], "bits": [bits], "total": [counts.sum()]})


def repeat_sketch(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Which counters of the merged sketch reach two, and how many runs were counted."""
    cells = texts.mapInPandas(_sketch, "part long, cells binary")
    merged = cells.groupBy("part").applyInPandas(_add, "part long, bits binary, total long")
    sketch, total = np.zeros(2 ** (ROW_BITS - 2), np.uint8), 0
    size = 2 ** (PART_BITS - 3)
    for part, bits, count in merged.collect():
        sketch[part * size : (part + 1) * size] = np.frombuffer(bits, np.uint8)
        total += count
    return sketch, total // 2


def _runs(rows: np.ndarray) -> np.ndarray:
    """Windows, sorted by place, as runs of neighbouring ones."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["version"][1:] != rows["version"][:-1])
    new[1:] |= rows["start"][1:] != rows["start"][:-1] + 1
    first = np.flatnonzero(new)
    out = np.zeros(len(first), _RUN)
    for name in ("doc", "version", "start"):
        out[name] = rows[name][first]
    out["length"] = np.diff(first, append=len(rows))
    return out


def _divide(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first occurrence of each window, and runs of all the others."""
    rows = rows[np.lexsort([rows[name] for name in ("start", "version", "doc", "check", "hash")])]
    same = (rows["hash"][1:] == rows["hash"][:-1]) & (rows["check"][1:] == rows["check"][:-1])
    # The same place twice is one row of documents given twice.
    here = same & (rows["doc"][1:] == rows["doc"][:-1]) & (rows["version"][1:] == rows["version"][:-1])
    here &= rows["start"][1:] == rows["start"][:-1]
    rows, same = rows[np.append(True, ~here)[: len(rows)]], np.append(False, same[~here])[: len(rows)]
    later = rows[same]
    return rows[~same], _runs(later[np.lexsort([later[name] for name in ("start", "version", "doc")])])


def _parcels(firsts: np.ndarray | None, runs: np.ndarray, parts: int) -> pd.DataFrame:
    """Windows by their hash and runs by their document, each as one array a part."""
    rows = []
    if firsts is not None:
        firsts = np.sort(firsts, order=["doc", "start"])
        split = _split(firsts, (firsts["hash"] % np.uint64(parts)).astype(int))
        rows += [(part, some.tobytes(), None) for part, some in split]
    split = _split(runs, (mix(runs["doc"].astype(np.uint64)) % np.uint64(parts)).astype(int))
    rows += [(part, None, some.tobytes()) for part, some in split]
    return pd.DataFrame(rows, columns=["part", "windows", "runs"]).astype({"part": "int64"})


def _joined(arrays: pd.Series, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(a, kind) for a in arrays.dropna()] or [np.zeros(0, kind)])


def _covered(rows: pd.DataFrame) -> pd.DataFrame:
    """(_doc, _version, cut): the words of each document that runs of windows cover, as start and end."""
    runs = _joined(rows["runs"], _RUN)
    runs = runs[np.lexsort([runs[name] for name in ("start", "version", "doc")])]
    new_doc = np.append(True, (runs["doc"][1:] != runs["doc"][:-1]) | (runs["version"][1:] != runs["version"][:-1]))
    # Documents one behind the other on one line, so that one pass joins what overlaps.
    shift = (new_doc[: len(runs)].cumsum() - 1) << 33
    start = runs["start"].astype(np.int64) + shift
    end = np.maximum.accumulate(start + runs["length"] + (WINDOW - 1))
    new = np.append(True, start[1:] > end[:-1])[: len(runs)]
    first = np.flatnonzero(new)
    spans = np.stack([start[first], end[np.append(first[1:] - 1, len(runs) - 1)[: len(first)]]], axis=1)
    spans = (spans - shift[first][:, None]).astype("<u4")
    heads = np.flatnonzero(new_doc[: len(runs)][first])
    return pd.DataFrame({
        "_doc": runs["doc"][first[heads]], "_version": runs["version"][first[heads]],
        "cut": [s.tobytes() for s in np.split(spans, heads[1:])] if len(heads) else [],
    })


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(_doc, _version, cut) for each text (_doc, _version, _text) that repeats earlier windows."""
    sketch, total = repeat_sketch(texts)
    parts = max(64, total * (WINDOW - GRAM) // PART_WINDOWS)
    shared: Broadcast = texts.sparkSession.sparkContext.broadcast(sketch)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in _batches(frames):
            held.append(batch.seen(shared.value))
            if sum(map(len, held)) >= HELD_WINDOWS:
                yield _parcels(*_divide(np.concatenate(held)), parts)
                held = []
        if held:
            yield _parcels(*_divide(np.concatenate(held)), parts)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        _, later = _divide(_joined(rows["windows"], _SEEN))
        return _parcels(None, np.concatenate([later, _joined(rows["runs"], _RUN)]), parts)

    schema = "part long, windows binary, runs binary"
    runs = texts.mapInPandas(find, schema).groupBy("part").applyInPandas(compare, schema)
    return runs.groupBy("part").applyInPandas(_covered, "_doc long, _version long, cut binary")


def _without(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, cut in zip(texts, cuts):
        words = text.encode("utf-8", "replace").split()
        count = len(words)
        if cut is not None:
            for start, end in np.frombuffer(cut, "<u4").reshape(-1, 2)[::-1].tolist():
                del words[start:end]
        rows.append((b" ".join(words).decode(), count, count - len(words)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with `text` cut to the words that stay, one space apart, and n_words and n_removed."""
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"),
        F.coalesce("text", F.lit("")).alias("_text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("_doc"),
        F.xxhash64("text").alias("_version"),
    )
    cuts = repeated_passages(rows.select("_doc", "_version", "_text"))
    without = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    kept = rows.join(cuts, ["_doc", "_version"], "left").select("_others", without("_text", "cut").alias("_kept"))
    columns = [
        F.col("_kept.text").alias(c) if c == "text" else F.col("_others")[c].alias(c)
        for c in docs.columns if c not in ("n_words", "n_removed")
    ]
    return kept.select(*columns, "_kept.n_words", "_kept.n_removed")
