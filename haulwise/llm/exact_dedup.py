"""Exact de-duplication by sorting contents.

Spark samples splitters from the normalised texts and deals the texts out by
range, each task sorts its range (spilling to disk if needed), equal texts
then lie side by side, and a pass over neighbours compares them in full and
finds the smallest id of each run. Splitters are a text's first characters
and, among texts that begin alike, its hash, so that samples stay small. Only DataFrame functions are used.

A text with very many copies would make one long run in one task. Texts with
more than ``run_rows`` copies are counted beforehand (with map-side
combination) and their copies are dealt over several runs, whose smallest ids
and sizes are then combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.store import stored, without

# Runs of one text longer than this are cut; also at most this many texts, one
# in a million rows each, can be frequent enough to be cut.
RUN_ROWS = 1000
MAX_FREQUENT = 1_000_000
SPLITTER_CHARS = 40


def normalised(text) -> F.Column:
    """The text with each run of ASCII white space as one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def find_copies(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) the group of equal texts.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256 of the normalised text. Null texts equal empty ones. A row
    repeated with the same id counts in group_size, and each repeat has the
    same ``kept``. Null ids are never the smallest; if a group has no other,
    keep_id is null and the rows are kept. An empty table gives no rows.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("body"))
    limit = max(run_rows, docs.count() // MAX_FREQUENT)
    frequent = (rows.groupBy(F.xxhash64("body").alias("body_hash")).count()
                .where(F.col("count") > limit)
                .select("body_hash", F.ceil(F.col("count") / limit).alias("runs")))
    dealt = (rows.join(F.broadcast(frequent), F.xxhash64("body") == F.col("body_hash"), "left")
             .select("doc_id", "body", F.coalesce("runs", F.lit(1)).alias("runs"))
             .withColumn("run", F.pmod(F.xxhash64("doc_id"), F.col("runs"))))
    dealt = dealt.withColumns({"head": F.substring("body", 1, SPLITTER_CHARS), "tie": F.xxhash64("body")})
    run = Window.partitionBy("head", "tie", "run", "body")
    runs = stored(
        dealt.repartitionByRange("head", "tie", "run").select(
            "doc_id", (F.col("runs") > 1).alias("cut"), F.sha2("body", 256).alias("text_sha256"),
            F.min("doc_id").over(run).alias("run_id"), F.count(F.lit(1)).over(run).alias("run_size")),
        "exact_dedup")
    # One row for each run of a frequent text: at most 2 * MAX_FREQUENT.
    whole = (runs.where("cut").groupBy("text_sha256", "run_id").agg(F.max("run_size").alias("n"))
             .groupBy("text_sha256").agg(F.min("run_id").alias("whole_id"), F.sum("n").alias("whole_size")))
    keep = F.when(F.col("cut"), F.col("whole_id")).otherwise(F.col("run_id"))
    return (runs.join(F.broadcast(whole), "text_sha256", "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("whole_size", "run_size").alias("group_size"),
                    F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row, of the smallest id, of each group of equal texts. If ids are
    repeated or missing, rows are told apart by a key, which takes a stored copy of them."""
    n_rows, n_ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return without(docs, stored(find_copies(docs).where("NOT kept").select("doc_id"), "exact_dedup"))
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "exact_dedup")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    copies = find_copies(rows.select(key.alias("doc_id"), "text")).where("NOT kept")
    return without(rows, stored(copies.select("doc_id._row"), "exact_dedup"), "_row").drop("_row")
