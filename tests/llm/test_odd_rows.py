"""Columns with clashing or unusual names, missing and repeated ids, and texts that are costly to read. All rows are made up."""

import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import embeddings, extraction, fingerprints, language, mixing, toxicity


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_of_any_name(spark, folder):
    rows = [(i, f"text number {i} has some words of its own {i * 7}", "a", i, i, "x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score long, __score long, `a.b` string").drop("__score")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert all(r.score == r.doc_id and r["a.b"] == "x" for r in kept.collect())


def test_every_vector_comes_back_once(spark):
    near, far = [1.0, 0.0, 0.0, 0.1], [0.0, 1.0, 0.5, 0.0]
    rows = [(None, near), (7, near), (7, near), (3, far), (9, None), (9, None), (9, near), (None, None)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((tuple(r) for r in found), key=repr) == sorted(
        [(None, 3, 7, False), (7, 3, 7, True), (7, 3, 7, True), (9, 3, 7, False), (3, 0, 3, True), (9, 0, 9, True), (9, 0, 9, True), (None, 0, None, False)], key=repr)


def test_an_empty_text_is_only_like_another():
    some = fingerprints.digests("some text")
    assert (fingerprints.contained({}, some), fingerprints.contained(some, {}), fingerprints.contained({}, {})) == (0, 0, 1)


def test_the_middle_of_a_long_word_counts(spark):
    rows = [(i, f"{'abcde' if i % 2 else 'uvxyz'} " * 9, "one" if i % 2 else "two") for i in range(80)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long = lambda middle: "mnmnmnmnmnmnmn" + middle * 400 + "mnmnmnmn"
    texts = spark.createDataFrame([(1, long("abcde")), (2, long("uvxyz"))], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(texts, model, ["doc_id"]).collect()} == {1: "one", 2: "two"}


def test_broken_pages_and_long_numbers_take_little_time():
    start = time.perf_counter()
    for page in ("<a " * 20_000, "<div>" * 8000 + "<article>x</article>" * 8000, "<b>" * 8000 + "x</i>" * 8000, "<b>" * 8000 + "<p>x" * 8000):
        extraction.main_text(page)
    toxicity.fold("a" + "1" * 200_000)
    assert time.perf_counter() - start < 5


def test_the_mix_takes_what_each_source_shall_give(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 10 // 4]) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 7
