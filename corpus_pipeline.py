"""From raw documents to a tokenised training corpus, in stages.

Each stage takes what the one before kept and writes it to the shared folder:
poor documents go, then those whose language is not clear, then near duplicates;
the rest is mixed to the target weights of its sources and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachline.llm import language, mixing, quality, queries, simhash, tokens
from reachline.llm.common import stored, use_small_batches

#: Texts whose language scores lower are rejected.
LEAST_SURE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality field, learned from the labels, finds good."""
    use_small_batches(spark)
    field = quality.learn_quality(queries.labelled(spark, sf_dir, "quality"))
    return docs.where(quality.quality_score(F.col("text"), field) >= queries.GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the model knows and recognises; their ``lang``
    becomes the recognised one."""
    use_small_batches(spark)
    model = queries.learn_document_languages(spark, sf_dir)
    found = docs.select(*[c for c in docs.columns if c != "lang"],
                        language.identify_language(F.col("text"), model).alias("_found"))
    return found.where((F.col("_found.lang_pred") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_SURE)).select(
        *[F.col("_found.lang_pred").alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_small_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=3, distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's weight asks, at least once, in the
    order of the mixture: passes follow each other, and sources are interleaved.

    The files written from this hold one stretch of that order each. Encoding keeps
    the order within a stretch, but may take the stretches in another one."""
    return mixing.mix_sources(docs).orderBy("mix_pass", "mix_order", "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text with the source bytes of each piece."""
    use_small_batches(spark)
    return tokens.encode(docs, keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
