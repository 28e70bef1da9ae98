"""Preparation of a document corpus for training, stage by stage.

Each stage takes every document its predecessor kept, as a table with the
columns of ``documents``, and the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestone.llm import language, mixing, packing, repeats, simhash
from lodestone.session import fresh_location
from lodestone.sources.landed import read_landed


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without any text in a known language go."""
    found = language.identify(docs, language.learn_profiles(docs), pred="_pred", score="_score")
    # A score of 0 means that no n-gram is in any profile.
    return found.where("_score > 0").withColumn("lang", F.col("_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that occur elsewhere too out of every text; characters cut in half go whole."""
    whole, halved = (F.expr(f"{check}(cast(kept as string))") for check in ("try_validate_utf8", "make_valid_utf8"))
    text = F.when(F.col("text").isNotNull(), F.coalesce(whole, F.regexp_replace(halved, "\ufffd", "")))
    return (repeats.remove_repeats(docs).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that clean, poor and toxic text meet their target weights."""
    labels = mixing.label_domains(read_landed(spark, sf_dir, "labels"))
    return mixing.repeat_by_rate(docs, mixing.mix(docs, labels))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the landed documents, each written as Parquet and read again."""
    docs = read_landed(spark, sf_dir, "documents")
    folder = fresh_location(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
