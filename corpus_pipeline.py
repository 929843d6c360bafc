"""Turn a raw document collection into a tokenised training corpus.

``STAGES`` are applied in order. Each takes the documents that the stage before
it left, stored as Parquet, and returns those that stay; the last returns their
tokens. ``run`` applies all of them to the stored table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import mixing, quality, simhash, tokens, toxicity
from shoplake.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon, learned from the stored labels, does not reject."""
    lexicon = toxicity.fit(docs, table(spark, sf_dir, "labels"))
    return toxicity.score(docs, lexicon, docs.columns, "__score").where("__score < 0.7").drop("__score")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the stored labels, does not reject."""
    model = quality.fit(docs, table(spark, sf_dir, "labels"))
    return quality.score(docs, model, docs.columns, "__score").where("__score >= 0.3").drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: one with the smallest id, or any if none has an id.

    Ids may repeat or be missing, so rows are told apart by numbers of their own.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows, ["__row", "doc_id"], "__row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))
    chosen = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    return rows.join(chosen, "__row", "left_semi").drop("__row")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, from not at all to three times."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    return tokens.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the whole stored table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
