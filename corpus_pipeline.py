"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all documents that
the stage before has kept; its result is stored and read back as the next one's
``docs``. The last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwise.llm import decontamination, exact_dedup, packing, shingle_join, toxicity
from haulwise.llm.queries import TOXIC, documents, tokenizer_path
from haulwise.llm.store import stored, without


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are likely toxic."""
    scores = toxicity.score_texts(docs, spark.read.parquet(f"{root}/labels.parquet"), F.lit(True))
    return without(docs, stored(scores.where(F.col("score") >= TOXIC).select("doc_id"), "toxicity"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return shingle_join.drop_similar(docs, words=5, percent=80)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack(packing.cut(docs, tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = documents(spark, root)
    for k, (_, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, root)
        if k < len(STAGES):
            docs = stored(docs, "corpus_pipeline")
    return docs
