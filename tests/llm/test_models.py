"""Classifiers by their accuracy on held-out documents, and the corpus stages in order."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillhouse.llm import queries
from tillhouse.llm.language import detect_language, fit_languages
from tillhouse.llm.quality import QualityModel, fit_quality, quality_score


def test_languages_of_held_out_documents(spark, data_dir):
    found = queries.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang").where("lang is not null")
    rows = found.join(truth, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows) > 100


def test_language_of_odd_texts(spark):
    # Made-up words.
    docs = spark.createDataFrame([("uno dos tres", "es"), ("one two three", "en"), (None, "en"), ("x", None)], "text string, lang string")
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("three",)], "text string")
    model = fit_languages(docs)
    assert [r.f.lang for r in odd.select(detect_language(F.col("text"), model).alias("f")).collect()] == ["und"] * 3 + ["en"]
    nothing = fit_languages(docs.limit(0))
    assert {r.f.lang for r in odd.select(detect_language(F.col("text"), nothing).alias("f")).collect()} == {"und"}


def test_the_same_documents_give_the_same_language_model(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    one, other = (fit_languages(docs.repartition(n), 200) for n in (1, 7))
    assert np.array_equal(one.weights, other.weights) and one.temperature == other.temperature
    assert np.count_nonzero(one.weights)


def test_very_long_texts_are_judged_whole(spark):
    # Made-up words.
    docs = spark.createDataFrame([(1, "uno dos tres", "es"), (2, "one two three", "en")], "doc_id long, text string, lang string")
    long = spark.createDataFrame([("one two " + "uno dos tres " * 300_000,)], "text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    found = long.select(
        detect_language(F.col("text"), fit_languages(docs)).alias("f"), quality_score(F.col("text"), fit_quality(docs, labels)).alias("q")
    ).first()
    assert found.f.lang == "es" and found.q > 0.5


def test_quality_of_held_out_documents(spark, data_dir):
    found = queries.document_quality(spark, f"{data_dir}/sf0.01").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").where("quality is not null").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows) > 50


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "some words")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.s for r in docs.select(quality_score(F.col("text"), model).alias("s")).collect()} == {0.5}


def test_pairs_of_features_count_once_each():
    pick = np.random.default_rng(1)
    model = QualityModel(0.5, pick.normal(size=6), pick.normal(size=(6, 3)))
    at, x = np.arange(6), pick.normal(size=6)
    pairs = sum(model.vectors[i] @ model.vectors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert np.isclose(model.logit(at, x), 0.5 + model.weights @ x + pairs)


def test_stages_keep_the_columns_of_documents(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    before = docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        result = stage(spark, docs, f"{data_dir}/odd")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
    assert 0.7 * before < docs.select("doc_id").distinct().count() < before


def test_stages_take_odd_columns_and_empty_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["_text", "_doc", "_others", "_score", "row", "id", "n_lines", "print", "component_id", "ids"]
    crowded = docs.withColumns({name: F.lit(name) for name in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, crowded, folder)
        assert result.columns == crowded.columns
        assert [tuple(r) for r in result.select(names).distinct().collect()] == [tuple(names)], name
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, crowded.limit(0), folder).count() == 0
    assert corpus_pipeline.pack_sequences(spark, crowded, folder).count() >= docs.count()
