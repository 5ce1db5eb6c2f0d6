"""Language-model scores by deleted interpolation.

The probability of a word after its context mixes maximum-likelihood estimates
of every order, from the whole n-gram down to a uniform share for each word:

    P_k(w | context) = weight_k[b] * count(context w) / count(context)
                       + (1 - weight_k[b]) * P_{k-1}(w | shorter context)

where b is the frequency bucket of the context. The weights come from
expectation-maximisation on held-out counts: each block of documents in turn is
deleted from the counts and predicted from all the others.

How it runs: documents are dealt into blocks of bounded size. Each block sends
its distinct n-grams with their counts to the task that owns their key range;
that task adds the counts up and answers each block with the totals, one part of
the key ranges after another. So every n-gram crosses the network once per block, not once per occurrence, and no task
or driver holds the whole model. Counts beside each token are stored once; the
weights and then the scores are read from that table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.store import arrow_schema, size_of, stored
from haulwise.llm.words import find_words, mix

ORDER = 3
# Text in one block. Its n-grams take about twelve times as much memory.
BLOCK_BYTES = 12_000_000
MIN_BLOCKS = 8
# In how many parts, one after another, n-grams are sent and counted.
PARTS = 3
BUCKETS = 48  # contexts are bucketed by the binary logarithm of their frequency
STEPS = 40    # held-out frequencies and shares are counted by their binary logarithm
SMOOTHING = 0.1

_END = np.uint64(0x5851F42D4C957F2D)
_BEGIN = np.uint64(0x14057B7EF767814F)
VOCABULARY = -1  # the block that gets the number of distinct and of all learning tokens
_BLOCK = "block int, bucket int, keys binary, counts binary"
_TOTAL = "block int, bucket int, totals binary"
_SEEN = ("doc_id bigint, learned boolean, n_tokens bigint, counts binary, "
         "cells array<bigint>, weights array<bigint>, vocabulary bigint, train_tokens bigint")
_SCORES = ("doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
           "base_score double, score double")


def pack(counts: np.ndarray) -> bytes:
    """Counts as bytes, no wider than the largest needs; equal places of all
    numbers lie together, which compresses well."""
    width = max(1, (int(counts.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(counts, np.int64).view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + planes.T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :data[0]] = planes.T
    return out.view(np.int64).ravel()


def _bounds(parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of keys begins."""
    return np.array([i * 2**64 // parts for i in range(parts)], np.uint64)


def _ngrams(texts: pa.ChunkedArray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each token, by order, and each text's
    first token (with the end of the last one added). Each text has one end
    token; contexts before its first word are filled with begin marks. The
    lowest bit tells single tokens from longer n-grams."""
    words = find_words(texts)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], _END)
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.keys
    grams, earlier, context = [tokens | np.uint64(1)], tokens, np.zeros_like(tokens)
    for k in range(2, order + 1):
        shifted = np.empty_like(tokens)
        shifted[1:] = earlier[:-1]
        shifted[first[:-1]] = _BEGIN
        earlier = shifted
        context = mix(context + shifted)
        grams.append(mix(context * np.uint64(3) + tokens) & ~np.uint64(1))
    return grams, first


def _taught_ngrams(block: pa.Table, order: int):
    """All n-grams of a block, order after order, whether each teaches, and each
    text's first token."""
    grams, first = _ngrams(block["text"], order)
    teaches = np.repeat(block["learned"].to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
    return np.concatenate(grams), np.tile(teaches, order), first


def _own_counts(grams: np.ndarray, teaches: np.ndarray):
    """Distinct n-grams, how often learning texts have each, and where each n-gram
    stands in that list."""
    keys, place = np.unique(grams, return_inverse=True)
    return keys, np.bincount(place, teaches, len(keys)).astype(np.int64), place


def _contexts(counts: np.ndarray, first: np.ndarray, tokens: int, texts: int) -> np.ndarray:
    """Frequency of each token's context, by order: all tokens, then the n-gram
    that ends just before (at a text's start, the number of texts)."""
    out = np.empty_like(counts)
    out[0] = tokens
    for k in range(1, len(counts)):
        out[k, 1:] = counts[k - 1, :-1]
        out[k, first[:-1]] = texts
    return out


def context_bucket(frequency: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else 1 and up by doublings of its frequency."""
    doublings = np.log2(np.maximum(frequency, 1)).astype(np.int64)
    return np.where(frequency > 0, np.minimum(doublings + 1, BUCKETS - 1), 0)


def held_out_cells(counts: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count held-out tokens by cell. A cell tells, on binary logarithmic scales,
    the frequency of the token itself and, for each longer n-gram, its share
    among the context's followers and the context's bucket; 0 means unseen."""
    step = lambda x: np.minimum(np.round(np.log2(np.maximum(x, 1))).astype(np.int64), STEPS - 2) + 1
    cell = np.where(counts[0] > 0, step(counts[0]), 0)
    for k in range(1, len(counts)):
        share = np.where((counts[k] > 0) & (contexts[k] > 0), step(contexts[k] / np.maximum(counts[k], 1)), 0)
        cell = (cell * STEPS + share) * BUCKETS + context_bucket(contexts[k])
    return np.unique(cell, return_counts=True)


def learn_weights(cells: np.ndarray, weights: np.ndarray, order: int, tokens: int, uniform: float,
                  rounds: int = 60) -> np.ndarray:
    """Mixture weights ``[order, bucket]`` by expectation-maximisation on
    held-out cells, one order after another from single words up. Words without
    context have one bucket; an unseen context gets weight 0."""
    levels, rest = [], cells
    for _ in range(order - 1):
        rest, bucket = np.divmod(rest, BUCKETS)
        rest, step = np.divmod(rest, STEPS)
        levels.append((bucket, np.where(step > 0, 2.0 ** (1.0 - step), 0.0)))
    levels.append((np.ones_like(rest), np.where(rest > 0, 2.0 ** (rest - 1.0) / max(tokens, 1), 0.0)))
    out, lower = np.zeros((order, BUCKETS)), np.full(len(cells), uniform)
    for k, (bucket, share) in enumerate(reversed(levels)):
        total = np.bincount(bucket, weights, BUCKETS)
        w = np.full(BUCKETS, 0.5)
        for _ in range(rounds):
            high = w[bucket] * share
            w = np.bincount(bucket, weights * high / (high + (1 - w[bucket]) * lower), BUCKETS) / np.maximum(total, 1)
        # A bucket without held-out tokens takes the nearest one's weight. No weight
        # reaches 1, so that every word keeps some probability.
        held = np.flatnonzero(total[1:]) + 1
        if len(held):
            w = w[held[np.abs(np.arange(BUCKETS)[:, None] - held).argmin(1)]]
        out[k] = np.minimum(w, 1 - 1e-6)
        out[k, 0] = 0
        lower = out[k][bucket] * share + (1 - out[k][bucket]) * lower
    return out


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a model of those
    for which ``learn`` holds; null texts are empty.

    Tokens are lower-cased words (A-Z only) between ASCII white space and one end
    mark per text. Returns doc_id, learned, n_tokens, n_known (tokens that
    learning texts have), train_tokens, base_score (log10 probability under
    add-0.1 smoothed single words) and score (log10 probability under the model).
    An empty table gives no rows; with nothing to learn from, all words are
    equally likely. Repeated rows are scored, and counted, each time.
    """
    blocks = max(MIN_BLOCKS, -(-size_of(docs)[1] // BLOCK_BYTES))
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    learned_texts = texts.where("learned").count()

    def asker(part: range):
        """Sends the n-grams of the key ranges in ``part``."""
        def ask(block: pa.Table) -> pa.Table:
            grams, teaches, _ = _taught_ngrams(block, order)
            begins = _bounds(blocks)
            inside = grams >= begins[part.start]
            if part.stop < blocks:
                inside &= grams < begins[part.stop]
            keys, counts, _ = _own_counts(grams[inside], teaches[inside])
            ends = np.searchsorted(keys, begins[part.start + 1:part.stop])
            # Sorted keys are sent as steps from one to the next, which are shorter.
            return _table(_BLOCK, [
                {"block": block["block"][0].as_py(), "bucket": i, "keys": pack(np.diff(k, prepend=begins[i]).view(np.int64)),
                 "counts": pack(c)}
                for i, k, c in zip(part, np.split(keys, ends), np.split(counts, ends))])
        return ask

    def answer(asked: pa.Table) -> pa.Table:
        bucket = asked["bucket"][0].as_py()
        begin = _bounds(blocks)[bucket]
        each = [np.cumsum(unpack(k).view(np.uint64), dtype=np.uint64) + begin for k in asked["keys"].to_pylist()]
        keys, place = np.unique(np.concatenate(each), return_inverse=True)
        places = np.split(place, np.cumsum([len(k) for k in each])[:-1])
        total = np.zeros(len(keys), np.int64)
        for at, own in zip(places, asked["counts"].to_pylist()):
            total[at] += unpack(own)
        single = total[(keys & np.uint64(1)) == 1]
        return _table(_TOTAL, [
            {"block": b, "bucket": bucket, "totals": pack(total[at])} for b, at in zip(asked["block"].to_pylist(), places)
        ] + [{"block": VOCABULARY, "bucket": bucket, "totals": pack(np.array([np.count_nonzero(single), single.sum()]))}])

    def align(block: pa.Table, answers: pa.Table) -> pa.Table:
        totals = [unpack(t) for _, t in sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist()))]
        if not block.num_rows:
            distinct, tokens = np.sum(totals, axis=0)
            return _table(_SEEN, [{"vocabulary": int(distinct), "train_tokens": int(tokens)}])
        grams, teaches, first = _taught_ngrams(block, order)
        _, own, place = _own_counts(grams, teaches)
        place, teaches = place.reshape(order, -1), teaches[:first[-1]]
        total = np.concatenate(totals)
        # The block's own learning texts, predicted from those of all others.
        others = np.maximum(total - own, 0)[place]
        texts_elsewhere = learned_texts - int(np.count_nonzero(block["learned"].to_numpy(zero_copy_only=False)))
        contexts = _contexts(others, first, 1, texts_elsewhere)
        cells, weights = held_out_cells(others[:, teaches], contexts[:, teaches])
        counts = total[place]
        return _table(_SEEN, [{"cells": cells, "weights": weights}] + [
            {"doc_id": doc_id, "learned": learned, "n_tokens": int(b - a), "counts": pack(counts[:, a:b].ravel())}
            for doc_id, learned, a, b in zip(block["doc_id"].to_pylist(), block["learned"].to_pylist(), first, first[1:])])

    # One part of the keys after another, so that only its n-grams take disk at a time.
    cuts = [blocks * i // PARTS for i in range(PARTS + 1)]
    totals = reduce(DataFrame.union, [
        stored(texts.groupBy("block").applyInArrow(asker(range(a, b)), _BLOCK).groupBy("bucket").applyInArrow(answer, _TOTAL), "interpolated_lm")
        for a, b in zip(cuts, cuts[1:])])
    seen = stored(texts.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(align, _SEEN), "interpolated_lm")

    distinct, tokens = (int(x or 0) for x in seen.agg(F.sum("vocabulary"), F.sum("train_tokens")).first())
    uniform = 1 / (distinct + 1)
    # At most one row for each cell of a fixed grid.
    held_out = (seen.select(F.explode(F.arrays_zip("cells", "weights")).alias("c"))
                .groupBy("c.cells").agg(F.sum("c.weights")).collect())
    cells, weights = np.array(held_out, np.int64).reshape(-1, 2).T
    mixture = learn_weights(cells, weights, order, tokens, uniform)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            first = np.concatenate([[0], np.cumsum(batch["n_tokens"].to_numpy())])
            counts = np.concatenate([unpack(c).reshape(order, -1) for c in batch["counts"].to_pylist()], axis=1)
            contexts = _contexts(counts, first, tokens, learned_texts)
            p = np.full(counts.shape[1], uniform)
            for k in range(order):
                w = mixture[k][context_bucket(contexts[k]) if k else 1]
                p = w * counts[k] / np.maximum(contexts[k], 1) + (1 - w) * p
            base = (counts[0] + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1))
            by_text = lambda x: pa.array(np.add.reduceat(x, first[:-1]))
            yield pa.record_batch([
                batch["doc_id"], batch["learned"], batch["n_tokens"], by_text((counts[0] > 0).astype(np.int64)),
                pa.array(np.full(batch.num_rows, tokens)), by_text(np.log10(base)), by_text(np.log10(p)),
            ], names=[c.split()[0] for c in _SCORES.split(", ")])

    return (seen.where("n_tokens IS NOT NULL").select("doc_id", "learned", "n_tokens", "counts")
            .mapInArrow(score, _SCORES))


def _table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, arrow_schema(schema))
