"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and returns
documents; the last returns the packed pieces.  Results are written as tables in
between, so that a stage can be looked at and a lost executor costs little."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import jaccard_join, language_id, packing, suffix_dedup, toxicity
from adtrail.scratch import stored


def text_key() -> Column:
    """Tells texts apart: what is decided by the text alone holds for all rows with that text."""
    return F.concat_ws("-", F.xxhash64("text").cast("string"), F.octet_length("text").cast("string"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the texts whose key is a `doc_id` of `rejected`."""
    keys = stored(rejected.select(F.col("doc_id").alias("rejected_text_")).distinct())
    return docs.join(keys, text_key() == F.col("rejected_text_"), "left_anti")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own for each row as `row_key_`, in the order of the ids:
    the id itself, unless ids are missing or shared."""
    shared = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if shared.isEmpty():
        return docs.withColumn("row_key_", F.col("doc_id"))
    return stored(docs.orderBy(F.col("doc_id").asc_nulls_last()).withColumn("row_key_", F.monotonically_increasing_id()))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out texts without letters and texts in none of the labelled languages.

    Without any labelled text nothing is known about languages, and all rows stay."""
    if docs.where("text is not null and lang is not null").isEmpty():
        return docs
    found = language_id.learn_and_identify(docs.select(text_key().alias("doc_id"), "text", "lang"))
    return without(docs, found.where("not accepted"))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out toxic texts, as the labels of the folder mark them."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(docs, toxicity.rate(docs.select(text_key().alias("doc_id"), "text"), model).where("predicted = 1"))


def one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each class of near-duplicates, also where ids are missing or shared."""
    keyed = with_row_keys(docs)
    classes = jaccard_join.near_duplicates(keyed.select("row_key_", "text"), id_column="row_key_")
    copies = stored(classes.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key_")))
    return keyed.join(copies, "row_key_", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes byte strings that an earlier document already holds, row by row where ids are
    missing or shared.  `n_chars` follows the text."""
    keyed = with_row_keys(docs)
    left = suffix_dedup.remove_repeated_bytes(keyed.select("row_key_", "text"), id_column="row_key_", characters=True)
    left = left.select(F.col("doc_id").alias("row_key_"), F.col("kept").alias("kept_text_"))
    text = {"text": F.col("kept_text_")}
    if "n_chars" in docs.columns:
        text["n_chars"] = F.char_length("kept_text_").cast(docs.schema["n_chars"].dataType)
    return keyed.drop("text").join(left, "row_key_").withColumns(text).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the tokenized documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each_class),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
