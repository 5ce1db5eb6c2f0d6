"""Language identification with a linear-chain conditional random field.

Each word of a text gets a language. A word's evidence comes from its prefixes and
suffixes, its character trigrams and itself as a lexicon entry; learned
transitions say how readily a language follows another, so that words of mixed
texts are labelled in context. Forward-backward gives every word's probabilities.

The field learns from code-switched sequences made up of short runs of words from
texts of known language. Texts are labelled many at a time: they are laid on
parallel lanes, and each step moves all lanes by a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.labelled import draw, in_order
from haulwise.llm.store import arrow_schema
from haulwise.llm.words import find_words, word_list

# Labelled texts of each language that the field learns from, and how it learns.
TRAIN_TEXTS = 600
SEQUENCES = 3000
LENGTH = 40
BINS = 1 << 17
EPOCHS = 4
REMEMBERED = 1_000_000
BATCH_TEXTS = 5000
LANES = 256
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word and bin of all features: lexicon, affixes up to three characters and
    trigrams. Words without letters have none."""
    chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(words)), sizes)
    ends = (first + sizes)[word]
    at = np.arange(len(chars))
    out = []
    gram = chars.copy()
    for n in range(1, 4):
        if n > 1:
            gram = gram[:-1] * 1_000_003 + chars[n - 1:] if len(gram) else gram
        i = at[at + n <= ends]
        inner, start, end = gram[i], i == first[word[i]], i + n == ends[i]
        out += [(word[i][start], inner[start] * 7 + n), (word[i][end], inner[end] * 7 + n + 3)]
    out.append((word[i], inner * 7))
    whole = np.array([hash_text(w) for w in words], np.int64)
    out.append((np.arange(len(words)), whole))
    which, keys = (np.concatenate(x) for x in zip(*out))
    bins = (keys ^ (keys >> 15) ^ (keys >> 31)) % BINS
    lettered = np.array([has_letter(w) for w in words], bool)
    keep = lettered[which]
    return which[keep], bins[keep]


def hash_text(word: str) -> int:
    key = 0
    for c in word:
        key = (key * 1_000_003 + ord(c)) & 0x3FFFFFFFFFFFFFFF
    return key


@dataclass
class Field:
    """Languages, evidence by feature, and transitions."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        which, bins = features(words)
        return np.column_stack([np.bincount(which, self.weights[bins, k], len(words)) for k in range(len(self.languages))])


def marginals(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over lanes: ``evidence[step, lane, language]``, with
    ``starts[step, lane]`` where a text begins. Returns each word's probabilities
    and, if asked for, the expected number of moves between languages."""
    local = np.exp(evidence - evidence.max(2, keepdims=True))
    move = np.exp(moves - moves.max())
    begins = starts[:, :, None]
    ahead, back = np.empty_like(local), np.empty_like(local)
    now = np.ones_like(local[0])
    for t in range(len(local)):
        now = np.where(begins[t], 1.0, now @ move) * local[t]
        now /= now.sum(1, keepdims=True)
        ahead[t] = now
    now = np.ones_like(local[0])
    for t in reversed(range(len(local))):
        back[t] = now
        now = np.where(begins[t], 1.0, (now * local[t]) @ move.T)
        now /= now.sum(1, keepdims=True)
    expected = np.zeros_like(move)
    for t in range(1, len(local) if count_moves else 0):
        pair = ahead[t - 1][:, :, None] * move * (back[t] * local[t])[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True))[~starts[t]].sum(0)
    both = ahead * back
    return both / both.sum(2, keepdims=True), expected


def learn(sample: list[tuple[str, str]], seed: int = 5) -> Field:
    """Fit a field on (text, language) pairs by stochastic gradient steps."""
    languages = sorted({label for _, label in sample})
    rng, count = np.random.default_rng(seed), len(languages)
    words = find_words(pa.array([text for text, _ in sample], pa.string()))
    label = np.array([languages.index(x) for _, x in sample])
    full = np.flatnonzero(np.diff(words.first))
    by = [full[label[full] == k] for k in range(count)]
    field = Field(languages, np.zeros((BINS, count), np.float32), np.zeros((count, count)))
    usable = [k for k in range(count) if len(by[k])]
    if not usable:
        return field
    place, gold = np.zeros((SEQUENCES, LENGTH), np.int64), np.zeros((SEQUENCES, LENGTH), np.int64)
    for row in range(SEQUENCES):
        at = 0
        while at < LENGTH:
            k = usable[rng.integers(len(usable))]
            text = by[k][rng.integers(len(by[k]))]
            a, b = words.first[text], words.first[text + 1]
            begin = rng.integers(a, b)
            n = min(LENGTH - at, b - begin, rng.integers(5, LENGTH + 1))
            place[row, at:at + n], gold[row, at:at + n] = np.arange(begin, begin + n), k
            at += n
    known, place = np.unique(place, return_inverse=True)
    place = place.reshape(gold.shape)
    which, bins = features(word_list(words, known))
    order = np.argsort(which, kind="stable")
    which, bins = which[order], bins[order]
    first = np.searchsorted(which, np.arange(len(known) + 1))
    squares, move_squares = np.full_like(field.weights, 1e-2), np.full_like(field.moves, 1.0)
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(SEQUENCES), SEQUENCES // 100):
            at = place[rows].T.ravel()
            sizes = np.diff(first)[at]
            used = bins[np.repeat(first[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
            word = np.repeat(np.arange(len(at)), sizes)
            evidence = np.column_stack([np.bincount(word, field.weights[used, k], len(at)) for k in range(count)])
            starts = np.zeros((LENGTH, len(rows)), bool)
            starts[0] = True
            p, moved = marginals(evidence.reshape(LENGTH, len(rows), count), starts, field.moves, count_moves=True)
            truth = np.eye(count)[gold[rows].T]
            step = (truth - p).reshape(-1, count)
            touched, back = np.unique(used, return_inverse=True)
            slope = np.column_stack([np.bincount(back, step[word, k], len(touched)) for k in range(count)]) / len(rows)
            squares[touched] += slope**2
            field.weights[touched] += 0.3 * slope / np.sqrt(squares[touched])
            slope = (np.einsum("tbi,tbj->ij", truth[:-1], truth[1:]) - moved) / len(rows)
            move_squares += slope**2
            field.moves += 0.3 * slope / np.sqrt(move_squares)
    return field


def label_texts(evidence: np.ndarray, first: np.ndarray, field: Field) -> np.ndarray:
    """Every word's probabilities for texts that lie one after another; whole
    texts are dealt to lanes, longest first."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    if not len(order):
        return np.zeros_like(evidence)
    length = max(int(sizes.max()), -(-int(sizes.sum()) // LANES))
    lane, step, free = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), [0]
    for text in order.tolist():
        fit = min(range(len(free)), key=free.__getitem__)
        if free[fit] + sizes[text] > length:
            free.append(0)
            fit = len(free) - 1
        lane[text], step[text] = fit, free[fit]
        free[fit] += int(sizes[text])
    of = np.repeat(np.arange(len(sizes)), sizes)
    row, column = step[of] + np.arange(len(of)) - first[of], lane[of]
    laid = np.zeros((length, len(free), evidence.shape[1]), np.float32)
    laid[row, column] = evidence
    starts = np.ones((length, len(free)), bool)
    starts[row, column] = False
    starts[step[order], lane[order]] = True
    return marginals(laid, starts, field.moves)[0][row, column]


def identify(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    The field learns from up to ``TRAIN_TEXTS`` texts of each non-null ``lang`` for
    which ``may_learn`` holds; predictions use texts only. Returns doc_id,
    lang_pred (the language most words have, weighed by probability), score (its
    share) and shares (of all languages, in their order). Texts that are null or have
    no letter, and all texts if there is nothing to learn from, get ``und`` and 0.
    An empty table gives no rows.
    """
    labelled = docs.where(may_learn).where("text IS NOT NULL").select("doc_id", "text", F.col("lang").alias("label"))
    sample = in_order(draw(labelled, TRAIN_TEXTS).collect())
    if not sample:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.array().cast("array<double>").alias("shares"))
    shared = docs.sparkSession.sparkContext.broadcast(learn(sample))
    columns = "doc_id bigint, lang_pred string, score double, shares array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        keys, known = np.zeros(0, np.uint64), np.zeros((0, len(field.languages)))
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            words = find_words(batch["text"])
            own, one, place = np.unique(words.keys, return_index=True, return_inverse=True)
            if len(keys) > REMEMBERED:
                keys, known = keys[:0], known[:0]
            new = ~np.isin(own, keys, assume_unique=True)
            if new.any():
                keys, known = np.concatenate([keys, own[new]]), np.concatenate([known, field.evidence(word_list(words, one[new]))])
                order = np.argsort(keys)
                keys, known = keys[order], known[order]
            evidence = known[np.searchsorted(keys, own)][place]
            p = label_texts(evidence, words.first, field)
            p[~evidence.any(1)] = 0
            sizes, total = np.diff(words.first), np.zeros((batch.num_rows, p.shape[1]))
            full = np.flatnonzero(sizes)
            if len(full):
                total[full] = np.add.reduceat(p, words.first[full])
            lettered = np.array([has_letter(t) for t in batch["text"].to_pylist()], bool)
            total[lettered & (total.sum(1) == 0)] = 1
            share = total / np.maximum(total.sum(1, keepdims=True), 1e-9)
            best = share.argmax(1)
            names = [field.languages[k] if ok else UNKNOWN for k, ok in zip(best.tolist(), lettered.tolist())]
            yield pa.record_batch([batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(lettered, share.max(1), 0.0)),
                                   pa.array(share.tolist(), pa.list_(pa.float64()))], schema=arrow_schema(columns))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, columns)
