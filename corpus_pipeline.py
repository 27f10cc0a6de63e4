"""Preparing a document corpus for training, stage by stage.

Each stage takes what the one before it kept, as written to a table, and applies its decisions:
documents of low quality go, repeated lines go, one document of each group of near duplicates
stays, documents that hold benchmark passages go, and the rest is packed into sequences.

Near duplicates and benchmark passages are decided row by row, also where a doc_id is null or
repeated; a null one comes after all others. Null texts count as empty; an empty table gives an
empty result. Columns besides those of documents stay, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_documents_with_passages
from tillhouse.llm.lines import drop_repeated_lines
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.quality import ACCEPTED, fit_quality, quality_score
from tillhouse.llm.queries import pack_documents
from tillhouse.session import scratch_path

_LAST = 2**63 - 1  # orders a null doc_id after all others


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= ACCEPTED)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that a document of smaller doc_id has too."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    kept = drop_repeated_lines(docs.select("doc_id", "text", others))
    return kept.select(*[changed[c].alias(c) if c in changed else F.col("others")[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the first of smallest doc_id, and those in none."""
    path = scratch_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    place = F.struct(F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_LAST)).alias("id"), "key")
    groups = near_duplicate_groups(rows.select(place.alias("doc_id"), "row.text"), shingle_words=3, radius=2)
    copies = groups.where("doc_id > component_id").select("doc_id.key")
    return rows.join(copies, "key", "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_documents_with_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of fixed length."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; returns what the last one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
