"""Text-preparation jobs: each takes a SparkSession and a folder of tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import format_branches, read_spans, read_turns
from tillhouse.llm.decontamination import find_passages
from tillhouse.llm.language import detect_language, fit_languages
from tillhouse.llm.lines import drop_repeated_lines
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.numbering import number_within
from tillhouse.llm.packing import pack, token_pieces
from tillhouse.llm.passages import drop_repeated_passages
from tillhouse.llm.quality import ACCEPTED, fit_quality, quality_score
from tillhouse.llm.search import rank_documents
from tillhouse.llm.secret_scan import secrets
from tillhouse.llm.shards import shard_by_metadata

SEQUENCE_TOKENS = 2048


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _held_out() -> F.Column:
    """Every fourth document by the CRC-32 of its id, which no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _sha256(text: str) -> F.Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def _category(name: str) -> F.Column:
    """A text column as a number to split by; null for null."""
    return F.when(F.col(name).isNotNull(), F.crc32(F.encode(name, "UTF-8")))


def _count(kind: str) -> F.Column:
    """How many of the spans `found` are of a kind."""
    return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")


def _listed(spans: F.Column | str) -> F.Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """One row per conversation: counts and digests of what its formatted text reads back as."""
    formatted = format_branches(messages).withColumns({
        "turns": read_turns(F.col("formatted")),
        "loss": read_spans("formatted", "loss_spans"),
    })
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return formatted.withColumn("told", told).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        _sha256("told").alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        _sha256("loss").alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many lines it has and loses, and a digest of the text that stays."""
    kept = drop_repeated_lines(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash of three-word shingles links within two bits."""
    groups = near_duplicate_groups(_read(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 2,048: where each piece lies, and its checksum.

    Reads word_bpe_49k.json from the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack_documents(_read(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces.checkpoint(), SEQUENCE_TOKENS)


def metadata_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards of near-equal bytes, numbered without gaps inside each."""
    rows = _read(spark, tables_dir, "documents").select(
        "doc_id", "source", "lang",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
    ).checkpoint()
    dimensions = {
        "doc_id": F.col("doc_id"), "size": F.col("size"), "source": _category("source"), "lang": _category("lang")
    }
    sharded = shard_by_metadata(rows, dimensions, "doc_id", shards).select("doc_id", "size", "text_crc32", "shard")
    return number_within(sharded, "shard", ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans, and a digest of the unchecked kinds."""
    found = _read(spark, tables_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    counts = [_count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("found", lambda s: s.kind != "checked")
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed("found").alias("spans")
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and where it starts."""
    return find_passages(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that are not held out."""
    docs = _read(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = fit_languages(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", detect_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels of those that are not held out."""
    docs = _read(spark, tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").where(~_held_out())
    model = fit_quality(docs, labels)
    return docs.select("doc_id", _held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score")).select(
        "*", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words it has and loses as repeats, and a digest of the text that stays."""
    kept = drop_repeated_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by the terms that they share."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
