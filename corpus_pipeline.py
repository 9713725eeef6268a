"""From raw documents to packed training sequences.

Stages, each over all that the one before kept:

1. drop documents that a quality classifier rejects
2. keep one document of each group of near copies
3. replace personal values by pseudonyms
4. mix the sources to target weights; a document may be dropped or repeated
5. pack the token ids into sequences
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import mixing, near_copies, packing, pseudonyms, quality
from reelstat.llm.queries import GOOD_SCORE, pseudonym_key, tokenizer_file
from reelstat.llm.text import free_name
from reelstat.session import work_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier takes for good, learnt from the labels table."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    score = free_name("_score", docs)
    return quality.with_quality(docs, model, score_col=score).where(F.col(score) >= GOOD_SCORE).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: a row with its smallest id, any id before null."""
    path = work_dir(spark, "documents")
    # Ids may be null or repeat, so each row gets a key, which is fixed on disk.
    row = free_name("_row", docs)
    docs.withColumn(row, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    keyed = spark.read.parquet(path)
    groups = near_copies.near_copy_groups(keyed, row).select(row, "component_id")
    kept = keyed.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", row)).alias("first")).select(f"first.{row}")
    return keyed.join(kept, row, "left_semi").select(docs.columns)


def replace_personal_values(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with pseudonyms for personal values; n_chars is counted anew."""
    return pseudonyms.replace_personal_values(docs, pseudonym_key(spark)).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences."""
    return packing.pack_with_ids(docs, tokenizer_file(), work_dir(spark, "pieces"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near copies", drop_near_copies),
    ("personal values", replace_personal_values),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents table; each writes its result for the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
