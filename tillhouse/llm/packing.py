"""Packing tokenised documents into sequences of a fixed length, by best-two-fit.

The plan depends only on how many pieces there are of each length, so it is made from a table of
at most `capacity` counts. A sequence is filled greedily, each time with the longest piece that
fits. Then its smallest piece is exchanged for two others if these fill the gap more tightly.
Equal sequences are planned once, with their number. Pieces then find their place by their
length and their rank among pieces of that length, in a join with the plan.

Null text counts as empty: such a document is one piece that holds the end-of-document id alone.
Repeated rows are packed each for itself. Pieces of one length take their places by doc_id and piece,
and it does not matter which of two equal ones comes first.
"""

from __future__ import annotations

import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.numbering import number_within

CACHED = 400_000


class WordTokens(dict):
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    Made for byte-level BPE tokenizers that lower the case, drop white space and split the rest by
    SPLIT. The dictionary holds the ids of parts between spaces and line ends. A part that it
    lacks is put together from its words, which are remembered as well. CACHED bounds either
    memory: a full one takes no more parts, and forgets its words.

    Texts go whole to a tokenizer whose settings are others.
    """

    # Characters that Unicode normalisation leaves alone, and whose lower case is one character.
    PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")
    # The tokenizer's split pattern, for lower-case text of such characters.
    SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
    SPECIAL = "<|"  # how special tokens start
    # The settings that all this holds for.
    NORMALIZERS = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ]
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    SPLITTERS = [
        {"type": "Split", "pattern": {"Regex": WORDS}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.by_word = self._works_by_word(json.loads(tokenizer_json))

    @classmethod
    def _works_by_word(cls, settings: dict) -> bool:
        return (
            (settings["normalizer"] or {}).get("normalizers") == cls.NORMALIZERS
            and (settings["pre_tokenizer"] or {}).get("pretokenizers") == cls.SPLITTERS
            and not (settings["truncation"] or settings["padding"] or settings["model"].get("dropout"))
            and all(t["content"].startswith(cls.SPECIAL) for t in settings["added_tokens"])
        )

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, part: str) -> bytes:
        if self.PLAIN.fullmatch(part) and self.SPECIAL not in part:
            found = b"".join([self.words.get(w) or self._word(w) for w in self.SPLIT.findall(part.lower())])
        else:
            found = self._bytes(self.tokenizer.encode(part, add_special_tokens=False).ids)
        if len(self) < CACHED:
            self[part] = found
        return found

    def _word(self, word: str) -> bytes:
        if len(self.words) >= CACHED:
            self.words.clear()
        symbols = word if word.isascii() else self.byte_level.pre_tokenize_str(word)[0][0]
        found = self.words[word] = self._bytes([t.id for t in self.model.tokenize(symbols)])
        return found

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()


@cache
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One for each Python worker, which keeps what it knows from task to task."""
    return WordTokens(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's token ids and end_id, cut at `capacity`.

    ids is binary, little-endian unsigned 32-bit. start counts the document's ids before the piece.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = end_id.to_bytes(4, "little")
    width = 4 * capacity

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(tokenizer_json)
        for frame in frames:
            for low in range(0, len(frame), 500):
                rows = [
                    (doc_id, at // width, at // 4, len(ids[at : at + width]) // 4, ids[at : at + width])
                    for doc_id, text in frame[low : low + 500].itertuples(index=False)
                    for ids in [tokens.encode(text) + end]
                    for at in range(0, len(ids), width)
                ]
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first_rank, end_rank, first_sequence, offset) for the pieces counted by length."""
    sizes = np.arange(capacity + 1)
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros_like(left)
    plan = []
    sequence = 0
    while left.any():
        longest = np.maximum.accumulate(np.where(left > 0, sizes, 0))
        chosen: Counter[int] = Counter()

        def best(most: int) -> int:
            """The longest piece up to `most` that is left besides those chosen."""
            length = int(longest[most])
            while length and chosen[length] >= left[length]:
                length = int(longest[length - 1])
            return length

        gap = capacity
        smallest = 0
        while gap and (length := best(gap)):
            chosen[length] += 1
            gap -= length
            smallest = length
        if gap and chosen.total() > 1:
            chosen[smallest] -= 1
            room = gap + smallest
            first = sizes[1:room][left[1:room] > 0]
            second = longest[np.minimum(first, room - first)]
            for i in np.argsort(-(first + second), kind="stable"):
                a, b = int(first[i]), int(second[i])
                if a + b <= smallest:
                    chosen[smallest] += 1
                    break
                if b and chosen[a] + 1 + (a == b) <= left[a] and chosen[b] + 1 <= left[b]:
                    chosen.update([a, b])
                    break
            else:
                chosen[smallest] += 1
        chosen = +chosen
        times = min(int(left[length]) // n for length, n in chosen.items())
        offset = 0
        for length in sorted(chosen.elements(), reverse=True):
            first_rank = int(used[length])
            plan.append((length, first_rank, first_rank + times, sequence, offset))
            used[length] += times
            left[length] -= times
            offset += length
        sequence += times
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces, which have doc_id, piece and a length up to `capacity`.

    Read `pieces` from a checkpoint or a table: they are passed over three times.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "_rank").alias("p")
    # The plan has a few rows for each length at most, however many pieces there are.
    placed = ranked.join(
        F.broadcast(plan.alias("plan")),
        F.expr("p.length = plan.length and p._rank >= plan.first_rank and p._rank < plan.end_rank"),
    )
    sequence = F.col("plan.first_sequence") + F.col("p._rank") - F.col("plan.first_rank")
    return placed.select(*[f"p.{c}" for c in pieces.columns], sequence.alias("sequence_id"), "plan.offset")
