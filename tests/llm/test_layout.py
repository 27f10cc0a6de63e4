"""Packing, sharding, numbering and chat formatting: exact round trips and balance."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillhouse.llm import queries
from tillhouse.llm.chat import escape, format_branches, read_spans, read_turns, unescape
from tillhouse.llm.packing import WordTokens, pack, packing_plan, token_pieces
from tillhouse.llm.shards import shard_by_metadata


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_remembered_words_give_the_tokenizers_ids(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    pick = random.Random(1)
    texts = ["don't it's 12 <|endoftext|> x", "É́a ﬁ ²3 ½ İI ΑΣ ß ẞ ÿ÷×", "a\x1cb c\x85d\x0be\x00", "", " \n"]
    texts += ["".join(pick.choice("aZ'sé Éß\n1<|>.,!ñ́\t·~") for _ in range(40)) for _ in range(500)]
    for text in texts:
        ids = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids


def test_other_tokenizers_get_texts_whole():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    for text in ("Two  Words,\nÉ", "", " a", "x" * 5000):
        ids = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == ids


def test_packing_keeps_every_token_and_wastes_little(spark, tokenizer_file):
    pick = random.Random(2)
    texts = [" ".join(pick.choice("abcdefgh") for _ in range(pick.randint(0, 90))) for _ in range(300)] + [None, "", "a " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = pack(token_pieces(docs, tokenizer_file, 64).withColumn("rank", F.lit(1)).checkpoint(), 64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packed:
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = WordTokens(file.read())
    for doc_id, text in enumerate(texts):
        assert b"".join(ids for _, ids in sorted(by_doc[doc_id])) == tokens.encode(text or "") + bytes(4)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.03 * sum(r.length for r in packed) / 64 + 1


def test_two_pieces_replace_the_smallest_where_they_fit_better():
    plan = packing_plan({6: 1, 3: 1, 2: 2}, 10)
    first = sorted(length for length, _, _, sequence, _ in plan if sequence == 0)
    assert first == [2, 2, 6]


def test_shards_are_near_equal_in_bytes_despite_ties(spark):
    pick = random.Random(3)
    rows = [(i if i % 50 else None, pick.randint(16, 400), "hot" if i % 3 else str(i)) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, size long, source string")
    frame = frame.withColumns({name: F.lit(name) for name in ("_tie", "_node", "shard")}).checkpoint()
    dimensions = {"source": F.crc32(F.encode("source", "UTF-8")), "same": F.lit(1), "size": F.col("size")}
    sharded = shard_by_metadata(frame, dimensions, "doc_id", 7)
    sizes = [r.b for r in sharded.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert sharded.count() == 4000 and len(sizes) == 7
    assert sharded.columns == frame.columns and sharded.select("_node").distinct().first()[0] == "_node"
    assert max(sizes) - min(sizes) < 0.15 * sum(sizes) / 7
    assert shard_by_metadata(frame.limit(0), dimensions, "doc_id", 7).count() == 0
    assert shard_by_metadata(frame.limit(2).checkpoint(), dimensions, "doc_id", 7).count() == 2


def test_rows_without_or_with_one_key_are_divided_as_well(spark):
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, 100) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, size long").checkpoint()
    sharded = shard_by_metadata(frame, {"doc_id": F.col("doc_id")}, "doc_id", 8)
    sizes = [r.b for r in sharded.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert sum(sizes) == 300_000 and len(sizes) == 8
    assert max(sizes) - min(sizes) < 0.05 * sum(sizes) / 8


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_documents_are_numbered_without_gaps_in_shards_of_near_equal_bytes(spark, data_dir, tables):
    rows = queries.metadata_shards(spark, f"{data_dir}/{tables}").collect()
    texts = spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").select("doc_id", "text").collect()
    own = [(r.doc_id, (r.text or "").encode()) for r in texts]
    expected = sorted((doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in own)
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == expected
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append((r.slot, r["size"]))
    assert set(shards) <= set(range(40))
    assert all(sorted(slot for slot, _ in held) == list(range(len(held))) for held in shards.values())
    sizes = [sum(size for _, size in shards[n]) for n in range(40)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_a_reply_tree_becomes_a_conversation(spark):
    # Made-up chat turns; 4 and 5 reply to each other.
    tricky = "\\### user: </turn>\n\\\\ ok #### <\\/turn>"
    rows = [
        (1, 1, None, "user", "ask", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", tricky, 0.9),
        (1, 6, 3, "us:er", None, 0.5), (1, 4, 5, "user", "lost", 9.0), (1, 5, 4, "user", "lost", 9.0),
        (None, 1, 7, "assistant", "parent unknown", None), (2, 1, None, None, "", None), (2, 1, None, None, "", None),
    ]
    rows += [(3, i, i - 1 if i else None, "assistant", str(i), 1.0) for i in range(100)]
    formatted = format_branches(spark.createDataFrame(rows, MESSAGES)).select(
        "tree_id", read_turns(F.col("formatted")).alias("turns"), read_spans("formatted", "loss_spans").alias("loss")
    )
    found = {r.tree_id: ([tuple(t) for t in r.turns], r.loss) for r in formatted.collect()}
    assert found[1] == ([("user", "ask"), ("assistant", tricky), ("us:er", "")], tricky)
    assert found[None] == ([("assistant", "parent unknown")], "parent unknown")
    assert found[2] == ([("", "")], "")
    assert found[3][1] == "".join(map(str, range(100)))
    both = format_branches(spark.createDataFrame(rows, MESSAGES), per_tree=5)
    assert both.where("tree_id = 1").count() == 2
    assert format_branches(spark.createDataFrame([], MESSAGES)).count() == 0


def test_very_long_and_many_turns_are_formatted_whole(spark):
    # Made-up chat turns.
    long = "### </turn>\n\\" * 100_000
    rows = [(1, 1, None, "user", long, 1.0), (1, 2, 1, "assistant", long, 1.0)]
    formatted = format_branches(spark.createDataFrame(rows, MESSAGES))
    found = formatted.select(read_turns(F.col("formatted")).alias("t"), read_spans("formatted", "loss_spans").alias("l")).first()
    assert [tuple(t) for t in found.t] == [("user", long), ("assistant", long)] and found.l == long


def test_escaping_is_reversible(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choice(["\\", "#", "###", "</turn>", "<", "/", "\n", ":", "a"]) for _ in range(12)) for _ in range(300)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", escape(F.col("text")).alias("safe"))
    for r in rows.withColumn("back", unescape(F.col("safe"))).collect():
        assert r.back == r.text and "</turn>" not in r.safe
