"""Best-fit packing of tokenised documents into sequences of fixed capacity.

The plan is made on the histogram of lengths, not on documents: longest first,
each length's pieces go into the sequences whose free room fits best. As there
are at most ``capacity`` lengths, the plan stays small at any corpus size; it
says which ranks within a length go to which range of sequences. Every piece
then finds its place from its length and its rank, which is counted within
stored partitions and shifted by the counts of the partitions before.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.store import arrow_schema, slices, stored
from haulwise.llm.tokens import Encoder, byte_level

CAPACITY = 1024
END_ID = 2

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"
_encoders: dict[str, Encoder] = {}


def cut(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and cut the long ones.

    Each text's ids are followed by ``end_id``; null texts are empty. Documents
    longer than ``capacity`` are cut into pieces of that many tokens, of which the
    first may be shorter. Returns doc_id, piece, start, length, ids_crc32 (of the
    ids as little-endian 32-bit numbers) and, if asked for, ids. ``tokenizer`` is a
    file that every executor can read.
    """
    columns = _PIECES + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, byte_level(tokenizer))
        schema = arrow_schema(columns)
        for batch in slices(batches):
            ids, first = encoder.encode(batch["text"])
            ids = np.insert(ids, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            sizes = np.diff(first)
            parts = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), parts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
            head = sizes - (parts - 1) * capacity
            start = np.where(piece > 0, head[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[doc])
            begin = first[doc] + start
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
            out = [batch["doc_id"].take(pa.array(doc)), piece, start, length, checks]
            if with_ids:
                out.append(pa.ListArray.from_arrays(np.append(begin, len(ids)).astype(np.int32), ids.astype(np.int32)))
            yield pa.record_batch([pa.array(c).cast(f.type) for c, f in zip(out, schema)], schema=schema)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, columns)


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Best-fit over counts: rows (length, first rank, first sequence, offset).

    Pieces of a length, from a row's first rank up to the next row's, go to
    sequences that follow one another from the row's first one.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges (first sequence, number)
    frees: list[int] = []
    rows, sequences = [], 0

    def put(free: int, first: int, number: int) -> None:
        if free and number:
            if free not in room:
                bisect.insort(frees, free)
            room.setdefault(free, []).append((first, number))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(frees, length)
            if at < len(frees):
                free = frees[at]
                first, number = room[free].pop()
                if not room[free]:
                    del room[free], frees[at]
                taken = min(number, left)
                put(free, first + taken, number - taken)
            else:
                # Each new sequence takes as many pieces of this length as fit.
                free, first, taken = capacity, sequences, -(-left // (capacity // length))
                sequences += taken
            rows.append((length, rank, first, capacity - free))
            put(free - length, first, taken)
            rank, left = rank + taken, left - taken
    return rows


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece of :func:`cut` a ``sequence_id`` and an ``offset`` in it.

    Pieces of a sequence follow one another without gaps from 0. Equal rows are
    packed each; an empty table gives no rows. Other columns stay as they are.
    """
    placed = stored(pieces.withColumn("_part", F.spark_partition_id()), "packing")
    counts = placed.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "packing")
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    rows = np.array(sorted(plan(histogram, capacity)), np.int64).reshape(-1, 4)
    ranked = (placed.withColumn("_rank", F.row_number().over(Window.partitionBy("_part", "length").orderBy("doc_id", "piece")))
              .join(counts.select("_part", "length", "_before"), ["_part", "length"])
              .withColumn("_rank", F.col("_before") + F.col("_rank") - 1))
    out = ranked.select(*pieces.columns, "_rank", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    # Ranges are found by one sorted number of length and rank.
    scale = max(histogram.values(), default=0) + 1
    begins = rows[:, 0] * scale + rows[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy().astype(np.int64) for c in ("length", "_rank"))
            at = np.searchsorted(begins, length * scale + rank, side="right") - 1
            found = {"sequence_id": pa.array(rows[at, 2] + rank - rows[at, 1]), "offset": pa.array(rows[at, 3])}
            yield pa.record_batch([found.get(n, batch[n]) for n in batch.schema.names], names=batch.schema.names)

    return out.mapInArrow(place, out.schema).drop("_rank")


def assemble(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with ids: sequence_id, ids
    and doc_starts (where each document's piece begins). Each has at most
    ``capacity`` tokens."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(parts.alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.offset").alias("doc_starts")))
