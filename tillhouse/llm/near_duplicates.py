"""Near-duplicate documents by SimHash: groups linked by a small Hamming distance.

`simhash` reduces the word shingles of a text to 64 bits. Fingerprints within `radius` bits of
one another agree on at least two of radius + 2 blocks of bits. So each distinct fingerprint
goes to one bucket for each pair of blocks, and pairs are looked for inside buckets only. There,
fingerprints are stored as bit planes: word operations compare 64 of them at once and count the
differing bits with carries, and a block is abandoned once all its pairs exceed the radius.

A bucket of more than `BUCKET` fingerprints is divided again, by the same rule, on the bits that
its members need not share. As fingerprints in it are distinct, this ends: few free bits leave
few members. Buckets give links that hold their groups together, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.words import words
from tillhouse.operators.components import component_roots

BUCKET = 8192
FREE_BITS = 16  # a bucket whose members differ in so many bits at most is not divided
_ALL = 2**64 - 1


def simhash_value(text: str, shingle_words: int) -> int:
    """Unsigned fingerprint: a bit is 1 if it is set in over half the shingles' XXH64 (seed 42)."""
    found = words(text)
    if not found:
        return 0
    length = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(length))))
    count = len(found) - length + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    votes = np.zeros(64, np.int64)
    for start in range(0, count, 255):
        votes += bits[start : start + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """SimHash of a text column as bigint. Null and empty texts have fingerprint 0."""

    def values(texts: pd.Series) -> pd.Series:
        found = np.fromiter((simhash_value(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return F.pandas_udf(values, "long")(F.coalesce(text, F.lit("")))


def _signed(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def shared_masks(free: int, radius: int) -> list[int]:
    """Masks of `free`'s bits: two values that differ in `radius` of them agree on one mask."""
    bits = [i for i in range(64) if free >> i & 1]
    blocks = [sum(1 << i for i in bits[k :: radius + 2]) for k in range(radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """Bit planes moved down by `by` lanes."""
    words_, bits = divmod(by, 64)
    out = np.zeros_like(planes)
    part = planes[:, words_:]
    out[:, : part.shape[1]] = part >> np.uint64(bits)
    if bits and part.shape[1] > 1:
        out[:, : part.shape[1] - 1] |= part[:, 1:] << np.uint64(64 - bits)
    return out


def _lanes(flags: np.ndarray) -> np.ndarray:
    """Booleans packed to 64 lanes a word along the last axis."""
    pad = -flags.shape[-1] % 64
    flags = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, pad)])
    return np.ascontiguousarray(np.packbits(flags, axis=-1, bitorder="little")).view(np.uint64)


def within(planes: np.ndarray, others: np.ndarray, candidates: np.ndarray, radius: int) -> np.ndarray:
    """Which candidate lanes differ in at most `radius` planes, as packed lanes."""
    counter = [np.zeros_like(candidates) for _ in range((radius + 1).bit_length())]
    alive = candidates.copy()
    for plane, other in zip(planes, others):
        carry = (plane ^ other) & alive
        for k, digit in enumerate(counter):
            counter[k], carry = digit ^ carry, digit & carry
        over = np.full_like(alive, _ALL)
        for k, digit in enumerate(counter):  # lanes whose count has just become radius + 1
            over &= digit if (radius + 1) >> k & 1 else ~digit
        alive &= ~over
        if not alive.any():
            break
    return alive


def bucket_links(buckets: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the index of one that stands for its linked group within its bucket.

    buckets: the bucket of each row, equal ones adjacent.
    """
    group = np.arange(len(prints))
    rows = np.arange(len(prints))
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
    sizes = np.diff(starts, append=len(buckets))
    sizes = np.repeat(sizes, sizes)
    step = 1
    while len(rows := rows[sizes[rows] > step]):
        own, held = buckets[rows], prints[rows]
        planes = _lanes(np.unpackbits(held.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T.astype(bool))
        # The bit planes serve until half of their rows are in buckets that are done.
        until = max(step, int(np.median(sizes[rows])) - 1)
        for by in range(step, until + 1):
            same = np.zeros(len(rows), bool)
            same[:-by] = own[by:] == own[:-by]
            near = within(planes, _shifted(planes, by), _lanes(same), radius)
            if near.any():
                at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
                _unite(group, rows[at], rows[at + by])
        step = until + 1
    return _settled(group)


def _settled(group: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := group[group], group):
        group = up
    return group


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    group[:] = _settled(group)
    apart = group[a] != group[b]
    for x, y in zip(a[apart].tolist(), b[apart].tolist()):
        while group[x] != x:
            x = group[x]
        while group[y] != y:
            y = group[y]
        group[max(x, y)] = min(x, y)


def _compare(frames: Iterator[pd.DataFrame], radius: int, limit: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) from rows sorted by bucket; members of too large buckets come back with b null."""
    held: list[pd.DataFrame] = []
    size = 0
    streaming = None  # the oversize bucket that passes by

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy()
        own = np.cumsum((rows["mask"].diff().ne(0) | rows["bits"].diff().ne(0)).to_numpy())
        group = bucket_links(own, prints.view(np.uint64), radius)
        moved = np.flatnonzero(group != np.arange(len(group)))
        return pd.DataFrame({"mask": 0, "a": prints[moved], "b": prints[group[moved]], "linked": True})

    def returned(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"mask": rows["mask"], "a": rows["print"], "b": 0, "linked": False})

    for frame in frames:
        if not len(frame):
            continue
        if streaming is not None:
            passing = (frame["mask"] == streaming[0]) & (frame["bits"] == streaming[1])
            if passing.any():
                yield returned(frame[passing])
                frame = frame[~passing]
            if not len(frame):
                continue
            streaming = None
        rows = pd.concat([*held, frame], ignore_index=True) if held else frame.reset_index(drop=True)
        mask, bits = rows["mask"].to_numpy(), rows["bits"].to_numpy()
        ends = np.flatnonzero((np.diff(mask) != 0) | (np.diff(bits) != 0)) + 1
        sizes = np.diff(np.concatenate([[0], ends, [len(rows)]]))
        free = 64 - np.bitwise_count(mask.view(np.uint64)).astype(int)
        large = np.repeat(sizes > limit, sizes) & (free > FREE_BITS)
        last = len(rows) - sizes[-1]
        done = rows[:last]
        if large[:last].any():
            yield returned(done[large[:last]])
            done = done[~large[:last]]
        if len(done):
            yield linked(done.reset_index(drop=True))
        rest = rows[last:]
        held = []
        if large[-1]:
            yield returned(rest)
            streaming = (mask[-1], bits[-1])
        else:
            held = [rest]
    if held:
        yield linked(held[0].reset_index(drop=True))


def print_links(prints: DataFrame, radius: int, limit: int = BUCKET) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints `print` within `radius` bits, chains included."""
    masks = {_signed(_ALL): [_signed(m) for m in shared_masks(_ALL, radius)]}
    todo = prints.select("print", F.lit(_signed(_ALL)).alias("mask"))
    links = None
    while True:
        choice = F.create_map(*[F.lit(x) for k, v in masks.items() for x in (k, v)])
        found = (
            todo.select("print", F.explode(choice[F.col("mask")]).alias("mask"))
            .withColumn("bits", F.col("print").bitwiseAND(F.col("mask")))
            .repartition("mask", "bits")
            .sortWithinPartitions("mask", "bits")
            .mapInPandas(lambda frames: _compare(frames, radius, limit), "mask long, a long, b long, linked boolean")
            .checkpoint()
        )
        new = found.where("linked").select("a", "b")
        links = new if links is None else links.union(new)
        todo = found.where(~F.col("linked")).select(F.col("a").alias("print"), "mask")
        left = [r.mask for r in todo.select("mask").distinct().collect()]
        if not left:
            return links
        masks = {m: [_signed(m % 2**64 | x) for x in shared_masks(_ALL ^ m % 2**64, radius)] for m in left}


def near_duplicate_groups(docs: DataFrame, shingle_words: int, radius: int, limit: int = BUCKET) -> DataFrame:
    """(doc_id, print, component_id): the smallest doc_id reachable over links of `radius` bits.

    One row for each input row. doc_id can be of any type that has an order. A null doc_id takes part, but a group of only such has a null
    component_id. Texts without words have fingerprint 0 and link like any other.
    """
    rows = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("doc_id").alias("low"))
    roots = component_roots(print_links(prints.select("print"), radius, limit))
    named = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "low", F.coalesce("root", "print").alias("root")
    )
    lowest = named.groupBy("root").agg(F.min("low").alias("component_id"))
    return rows.join(named.join(lowest, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id"
    )
