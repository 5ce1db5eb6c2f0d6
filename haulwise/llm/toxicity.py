"""Toxicity scores with a subsequence string kernel.

The kernel of two words counts the character triples they share, also with
other characters in between (each one costs a factor ``DECAY``), so an insult is
recognised with inserted characters or other endings. A support vector machine
learns on words, in the space of Nyström landmarks. As its decision is linear in
the kernel, the landmarks fold into one weight for each triple, and scoring a
word takes a few lookups.

Labels belong to whole texts. Words that toxic texts have clearly more often
than others are its positive examples. A logistic function of a text's length,
highest word score and number of insults then gives the text's probability; it is
fitted on texts whose labels the word model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.labelled import draw_texts, in_order
from haulwise.llm.store import arrow_schema
from haulwise.llm.words import find_words, word_list

# Labelled texts of each label that the model is fitted on.
TRAIN_TEXTS = 2500
LANDMARKS = 200
BINS = 1 << 16
SPAN = 5
DECAY = 0.7
PENALTY = 1000.0
# Word scores at which a text's suspicious words are counted.
LEVELS = (0.2, 0.5, 0.8, 1.1)
REMEMBERED = 2_000_000
# A word has about a hundred triples, so words are scored in parts.
WORDS_AT_ONCE = 5000
BATCH_TEXTS = 2000


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gapped triples of every word: word, bin and weight. Words begin with a
    mark of their own; weights make every word's vector about one long."""
    chars = np.frombuffer("".join(f"^{w}" for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    word = np.repeat(np.arange(len(words)), sizes)
    ends = np.cumsum(sizes)[word] if len(words) else word
    at, out = np.arange(len(chars)), []
    for far in range(2, SPAN + 1):
        i = at[at + far < ends]
        for near in range(1, far):
            key = (chars[i] * 1_000_003 + chars[i + near]) * 998_244_353 + chars[i + far]
            out.append((word[i], (key ^ (key >> 19)) % BINS, np.full(len(i), DECAY ** (far - 2))))
    which, bins, weights = (np.concatenate(x) for x in zip(*out))
    norm = np.sqrt(np.bincount(which, weights**2, len(words)))
    return which, bins, weights / norm[which]


def fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by accelerated
    gradient steps; the last column of ``x`` should be constant."""
    w = ahead = np.zeros(x.shape[1])
    step = 1 / (2 * np.linalg.norm((x * cost[:, None]).T @ x, 2) + 1)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead - 2 * x.T @ (cost * y * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


@dataclass
class WordModel:
    """A weight for each triple and the bias of the word machine."""

    weights: np.ndarray
    bias: float

    def score(self, words: list[str]) -> np.ndarray:
        out = [np.zeros(0)]
        for part in (words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)):
            which, bins, weights = triples(part)
            out.append(np.bincount(which, self.weights[bins] * weights, len(part)) + self.bias)
        return np.concatenate(out)


def learn_words(words: list[str], bad: np.ndarray, good: np.ndarray, toxic: int, others: int) -> WordModel:
    """Fit the word machine on words, the numbers of toxic and of other texts that
    have them, and the numbers of those texts."""
    chance = max(1, toxic) / max(1, toxic + others)
    # How much likelier a word's texts are toxic ones than by chance.
    gain = bad * np.log(np.maximum(bad, 1) / (np.maximum(bad + good, 1) * chance)) + good * np.log(1 - chance)
    odds = chance / (1 - chance) if others else 1.0
    insult = (bad > 1) & (gain > 2 + 0.5 * np.log(max(2, np.count_nonzero(bad)))) & (bad > 4 * odds * good)
    insults = np.flatnonzero(insult)[np.argsort(-gain[insult], kind="stable")][:3000]
    harmless = np.flatnonzero((good > 0) & ~insult)
    harmless = harmless[np.argsort(-good[harmless], kind="stable")]
    harmless = np.concatenate([harmless[:3000], harmless[3000::max(1, len(harmless) // 6000)]])
    if not len(insults) or not len(harmless):
        return WordModel(np.zeros(BINS), -1.0)
    # Words count by the texts they are in, harmless ones less steeply: rare ones
    # make up most of a vocabulary.
    cost = np.concatenate([bad[insults].astype(float), np.sqrt(good[harmless])])
    insults, harmless = [words[k] for k in insults], [words[k] for k in harmless]
    marks = insults[:LANDMARKS // 2] + harmless[:LANDMARKS - LANDMARKS // 2]
    which, bins, weights = triples(marks)
    table = np.zeros((BINS, len(marks)), np.float32)
    np.add.at(table, (bins, which), weights)

    def kernel(words: list[str]) -> np.ndarray:
        which, bins, weights = triples(words)
        out = np.zeros((len(words), len(marks)))
        order = np.argsort(which, kind="stable")
        which, bins, weights = which[order], bins[order], weights[order]
        begin = np.flatnonzero(np.diff(which, prepend=-1))
        out[which[begin]] = np.add.reduceat(table[bins] * weights[:, None].astype(np.float32), begin)
        return out

    values, vectors = np.linalg.eigh(kernel(marks))
    half = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    both = insults + harmless
    space = np.concatenate([kernel(both[i:i + 500]) for i in range(0, len(both), 500)]) @ half
    y = np.where(np.arange(len(both)) < len(insults), 1.0, -1.0)
    cost *= PENALTY / np.where(y > 0, cost[y > 0].sum(), cost[y < 0].sum() / 5)
    w = fit_svm(np.column_stack([space, np.ones(len(both))]), y, cost)
    return WordModel(table @ (half @ w[:-1]), float(w[-1]))


def text_features(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text: 1, its highest word score, the logarithm of its number of
    words, and those of its words above each of ``LEVELS``."""
    sizes = np.diff(first)
    full = np.flatnonzero(sizes)
    top, above = np.full(len(sizes), -2.0), np.zeros((len(sizes), len(LEVELS)))
    if len(full):
        top[full] = np.maximum.reduceat(scores, first[full])
        for k, level in enumerate(LEVELS):
            above[full, k] = np.add.reduceat((scores > level).astype(float), first[full])
    return np.column_stack([np.ones(len(sizes)), np.clip(top, -2, 2), np.log1p(sizes) / 5, np.log1p(above)])


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression with a small penalty, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - y) + 0.1 * w)
    return w


def learn(sample: list[tuple[str, object]]) -> tuple[WordModel, np.ndarray]:
    """Fit both steps on (text, label) pairs; halves take turns as the texts that
    the word machine hasn't seen."""
    toxic = np.array([bool(label) for _, label in sample])
    words = find_words(pa.array([t for t, _ in sample], pa.string()))
    _, one, place = np.unique(words.keys, return_index=True, return_inverse=True)
    known = word_list(words, one)
    text = np.repeat(np.arange(len(sample)), np.diff(words.first))
    owner, which = np.divmod(np.unique(text * len(known) + place), len(known)) if known else (text, place)

    def fit(seen: np.ndarray) -> WordModel:
        count = lambda texts: np.bincount(which[texts[owner]], minlength=len(known))
        return learn_words(known, count(seen & toxic), count(seen & ~toxic), int((seen & toxic).sum()), int((seen & ~toxic).sum()))

    half, x = np.arange(len(sample)) % 2 == 0, np.zeros((len(sample), 3 + len(LEVELS)))
    for seen in (half, ~half):
        model = fit(seen)
        x[~seen] = text_features(model.score(known)[place], words.first)[~seen]
    return fit(np.ones(len(sample), bool)), fit_logistic(x, toxic)


_MODEL = "triple_weights binary, bias double, text_weights binary"


def _learn_in_task(drawn: pa.Table) -> pa.Table:
    """The model as one row, or none without texts of both labels."""
    sample, rows = in_order(list(zip(*(drawn[c].to_pylist() for c in ("doc_id", "text", "label"))))), []
    if len({bool(label) for _, label in sample}) > 1:
        words, weights = learn(sample)
        rows = [{"triple_weights": words.weights.astype(float).tobytes(), "bias": words.bias, "text_weights": weights.tobytes()}]
    return pa.Table.from_pylist(rows, arrow_schema(_MODEL))


def score_texts(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``): doc_id and score, the
    probability of ``labels.toxic``.

    Fitted on up to ``TRAIN_TEXTS`` texts of each label for which ``may_learn``
    holds; only texts are used as input. Null texts are empty. Without labels of
    both kinds all scores are 0. An empty table gives no rows.
    """
    drawn = draw_texts(docs, labels.where(may_learn), F.col("toxic"), TRAIN_TEXTS)
    # Learning takes some hundred MB, so a task does it and not the driver.
    learned = drawn.groupBy().applyInArrow(_learn_in_task, _MODEL).first()
    if not learned:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    word_model = WordModel(np.frombuffer(learned.triple_weights), learned.bias)
    model = docs.sparkSession.sparkContext.broadcast((word_model, np.frombuffer(learned.text_weights)))
    columns = "doc_id bigint, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, weights = model.value
        keys, scores = np.zeros(0, np.uint64), np.zeros(0)
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            words = find_words(batch["text"])
            own, one, place = np.unique(words.keys, return_index=True, return_inverse=True)
            if len(keys) > REMEMBERED:
                keys, scores = keys[:0], scores[:0]
            new = ~np.isin(own, keys, assume_unique=True)
            keys, scores = np.concatenate([keys, own[new]]), np.concatenate([scores, machine.score(word_list(words, one[new]))])
            order = np.argsort(keys)
            keys, scores = keys[order], scores[order]
            x = text_features(scores[np.searchsorted(keys, own)][place], words.first)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.record_batch([batch["doc_id"], pa.array(p)], schema=arrow_schema(columns))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, columns)
