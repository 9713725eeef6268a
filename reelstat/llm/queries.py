"""The corpus operators over whole tables, as functions of ``(spark, root)``.

``root`` is a folder with one Parquet dataset per table: documents,
embeddings, pages, labels and benchmark.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    archive, contamination, filter_audit, language_model, mixing, near_copies, neighbours, packing, pseudonyms, quality,
    resampling,
)
from reelstat.session import work_dir

#: Texts that score at least this much count as good.
GOOD_SCORE = 0.3


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id; fold 0 is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key from the setting ``spark.reelstat.pseudonymKey``.

    Without it a random key is drawn, which nobody knows: values are linked
    within this result, but not with those of other runs.
    """
    return spark.conf.get("spark.reelstat.pseudonymKey", None) or secrets.token_hex(16)


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and the one kept of each."""
    return near_copies.near_copy_groups(_documents(spark, root), words=3, percent=85)


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal values replaced, and how many were."""
    docs = _documents(spark, root).select("doc_id", "text")
    return pseudonyms.replace_personal_values(docs, pseudonym_key(spark), count_col="n_replaced")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learnt from four fifths of them."""
    docs = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = quality.learn_quality(docs, labels, fold_of("doc_id", 5) != 0)
    return quality.with_quality(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(_documents(spark, root), tokenizer_file()))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    mixed = mixing.mix(_documents(spark, root))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages archived as WARC records with each payload stored once, as the archive gives them back."""
    path = work_dir(spark, "archive")
    archive.archive_pages(spark.read.parquet(f"{root}/pages.parquet"), path)
    records = archive.read_archive(spark, path)
    field = lambda name: archive.header_field(F.col("header"), name)
    return records.select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), field("WARC-Type").alias("record_type"),
        F.regexp_extract(field("WARC-Refers-To"), r"(-?\d+)>$", 1).cast("long").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents by a language model learnt from nine tenths of them."""
    scores = language_model.score_texts(_documents(spark, root), fold_of("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in ten-word passages of benchmark items, and of which items."""
    found = contamination.find_passages(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def benchmark_like_sample(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents drawn by their likeness to the benchmark's words, with all documents' scores."""
    return resampling.draw_like_target(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove per source, in each of their orders, and how much each is to blame."""
    docs = _documents(spark, root).select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.with_failures(docs).join(labels, "doc_id", "left")
    return filter_audit.audit(rows, marks={"good": "good_lost", "toxic": "toxic_lost"})
