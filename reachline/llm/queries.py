"""The corpus operators applied to a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachline.llm import (
    hard_negatives, language, lexical_search, licenses, line_rules, mixing, norm_search, quality, simhash, tokens, toxicity,
    vectors,
)
from reachline.llm import weighted_sampling as sampling

#: A document is judged good from this quality on, toxic from this toxicity on.
GOOD, TOXIC = 0.3, 0.5


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def labelled(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    """Training rows (``doc_id``, ``text``, ``label``): four of five folds."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return docs.join(table(spark, sf_dir, "labels").select("doc_id", F.col(label).alias("label")), "doc_id").where(
        fold(5) != 0)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every text with the piece model and decode it again."""
    return tokens.round_trip(table(spark, sf_dir, "documents"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every text and group those within two bits of each other."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), shingle=3, distance=2)


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from four folds of the labels."""
    field = quality.learn_quality(labelled(spark, sf_dir, "quality"))
    return table(spark, sf_dir, "documents").select(
        "doc_id", (fold(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), field).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def apply_line_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    return line_rules.judge_documents(table(spark, sf_dir, "documents")).drop("clean_text")


def learn_document_languages(spark: SparkSession, sf_dir: str) -> language.LanguageModel | None:
    return language.learn_languages(table(spark, sf_dir, "documents").where(fold(4) != 2).select("doc_id", "text", "lang"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    model = learn_document_languages(spark, sf_dir)
    return table(spark, sf_dir, "documents").select(
        "doc_id", (fold(4) == 2).alias("held_out"), language.identify_language(F.col("text"), model).alias("p")
    ).select("doc_id", "held_out", "p.*")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four folds of the labels."""
    model = toxicity.learn_toxicity(labelled(spark, sf_dir, "toxic"))
    return table(spark, sf_dir, "documents").select(
        "doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The draws of a mixture in which no source is read over 1.5 times as often as
    another and every document at least once."""
    return mixing.mix_sources(table(spark, sf_dir, "documents").select("doc_id", "source", "text")).drop("text")


def scan_document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents"))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, whose second half is
    replaced by the beginning of the next document; and how like the document is
    to both, by its fingerprint alone."""
    rows = sampling.with_next(table(spark, sf_dir, "documents"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    both = rows.select("bucket", "place", "guest", "doc_id", n.cast("long").alias("n_chars"), F.posexplode(F.when(
        F.col("guest") == 0, F.array("text", edited)).otherwise(F.array("text"))).alias("form", "body"))
    keys = ["bucket", "place", "guest", "doc_id", "n_chars", "form", "edited_sha256"]
    both = both.withColumn("edited_sha256", F.when(F.col("form") == 1, F.sha2("body", 256)))
    found = sampling.signatures(sampling.word_weights(both, keys, "body"), keys)
    form = lambda k: F.max(F.when(F.col("form") == k, F.col("signature")))
    paired = found.groupBy("bucket", "place", "guest", "doc_id", "n_chars").agg(
        form(0).alias("own"), form(1).alias("edited"), F.max("edited_sha256").alias("edited_sha256"))
    after = F.lead("own").over(Window.partitionBy("bucket").orderBy("place"))
    return paired.withColumn("after", after).where("guest = 0").select(
        "doc_id", "n_chars", "edited_sha256", F.array_join("own", "").alias("fingerprint"),
        F.array_join("edited", "").alias("edited_fingerprint"),
        sampling.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        sampling.likeness(F.col("own"), F.col("after")).alias("near_next"))


def rank_documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best by the terms they share."""
    as_texts = lambda df, key: df.select(F.col(key).alias("id"), "text")
    return lexical_search.rank_documents(as_texts(table(spark, sf_dir, "documents"), "doc_id"),
                                         as_texts(table(spark, sf_dir, "benchmark"), "item_id"), k=20)


#: One in fifty vectors is searched for.
QUERIED = "id % 50 = 0"


def mine_vector_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for one in fifty vectors. One label in seven is moved on by one, as
    labelling errors would."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), vectors.whole_numbers(F.col("embedding")).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, QUERIED)


def find_largest_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for one in fifty vectors."""
    rows = table(spark, sf_dir, "embeddings").select(
        F.col("vec_id").alias("id"), vectors.whole_numbers(F.col("embedding")).alias("vector"))
    return norm_search.largest_products(rows, QUERIED).withColumnRenamed("id", "vec_id")
