"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm import alignment, decontamination, exact_dedup, html_extraction, interpolated_lm, language_id, packing, quality, shingle_join, toxicity

# Texts with this probability or more count as toxic.
TOXIC = 0.7


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def fold(parts: int) -> Column:
    """Which of so many parts a document is in, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def interpolated_lm_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a language model of nine tenths of them."""
    scores = interpolated_lm.score_texts(documents(spark, root), fold(10) != 0)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    return exact_dedup.find_copies(documents(spark, root))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat ten words or more of a benchmark item."""
    found = decontamination.find_matches(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return (found.withColumns({"items": items, "n_hit": decontamination.words_hit()})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), "matches"))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document."""
    return alignment.align(documents(spark, root), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024 tokens."""
    return packing.pack(packing.cut(documents(spark, root), tokenizer_path()))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles or more."""
    return shingle_join.link_similar(documents(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from two thirds of the labels."""
    held_out = fold(3) == 1
    scores = toxicity.score_texts(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of them."""
    held_out = fold(4) == 2
    found = language_id.identify(documents(spark, root), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    found = html_extraction.extract_text(spark.read.parquet(f"{root}/pages.parquet"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document from its text and the site it comes from, learned
    from two thirds of the labels."""
    held_out = fold(3) == 1
    found = quality.judge_documents(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "text_score", "prior", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
