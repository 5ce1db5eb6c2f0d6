"""Intermediate tables and document filters shared by the text operators."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.sources.io import new_run_dir


# Has Spark delete a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back,
    so that later steps start from files that no lost executor takes along. Steps
    that need one value of the column ``by`` only will read just its files.

    Nothing needs the shuffle files behind the table any more. They go at once:
    left to the driver's garbage collection, those of all steps would add up."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path, partitionBy=by)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` but for the rows whose ``key`` is in ``dropped``, which should
    be a stored table. It is broadcast when counting finds it small enough,
    else both sides are shuffled. Rows without a key stay."""
    gone = dropped.select(F.col(key).alias("_gone")).distinct()
    gone = broadcast_within(gone, gone.count())
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")


def size_of(docs: DataFrame, text: str = "text") -> tuple[int, int]:
    """Number of rows and bytes of text, which set how finely work is cut."""
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    return rows, size or 0


def hash_in_order(parts: DataFrame, key: str, order: list[str], text: str, separator: str, with_text: bool = False) -> DataFrame:
    """SHA-256 (``sha256``) of each key's parts, joined by ``separator`` in their order, and,
    if asked for, what was hashed (``joined``). Parts pass by one after another, so
    that a key may have any number of them."""
    columns = f"{key} bigint, sha256 string, joined string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = digest = None
        kept: list[str] = []

        def finish() -> pa.RecordBatch:
            values = at, digest.hexdigest(), separator.join(kept) if with_text else None
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, arrow_schema(columns))], schema=arrow_schema(columns))

        for batch in batches:
            for now, part in zip(batch[key].to_pylist(), batch[text].to_pylist()):
                if digest and now == at:
                    digest.update((separator + part).encode())
                else:
                    if digest:
                        yield finish()
                    at, digest, kept = now, hashlib.sha256(part.encode()), []
                if with_text:
                    kept.append(part)
        if digest:
            yield finish()

    ordered = parts.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    return ordered.mapInArrow(run, columns)


# Bytes of text that a task works on at once.
BATCH_BYTES = 1_000_000


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part has about ``limit`` bytes of ``text`` at
    most; a longer text is a part of its own."""
    for batch in batches:
        part = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
        yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()) if b > a)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "double": pa.float64(),
          "string": pa.string(), "binary": pa.binary()}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of a list like ``"doc_id bigint, words array<string>"``."""
    def kind(name: str) -> pa.DataType:
        return pa.list_(kind(name[6:-1])) if name.startswith("array<") else _ARROW[name]

    return pa.schema([(name, kind(of)) for name, of in (c.split(" ") for c in columns.split(", "))])
