"""Document quality by hierarchical empirical Bayes.

A classifier judges each document by its text. Sites and their sections have a
quality of their own, which the documents around tell: grouped sums of the
classifier's evidence give each group's mean, shrunk towards its parent's by a
strength that is estimated from how much groups differ. So a site with few
documents stays near the global mean. A document's own evidence is left out of
the group means that it is judged with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.llm.labelled import draw_texts, in_order
from haulwise.llm.store import arrow_schema, stored
from haulwise.llm.toxicity import fit_logistic
from haulwise.llm.words import SPACE, text_bytes, find_words

# Labelled texts of each label that the classifier is fitted on.
TRAIN_TEXTS = 3000
BATCH_TEXTS = 2000

_CHARACTERS = np.array([[chr(b).islower() and b < 128, chr(b).isupper() and b < 128, chr(b).isdigit() and b < 128,
                         SPACE[b], b == 10, b in b".,;:!?", b in b"|{}<>=/\\_#$%&*@", b >= 128] for b in range(256)], np.float64)


def text_features(texts: pa.Array) -> np.ndarray:
    """Of each text: 1, shares of eight kinds of bytes, how long it is and its
    words are, and how many of its words and of their neighbours are distinct."""
    raw, at = text_bytes(texts)
    words = find_words(texts)
    shares = np.column_stack([np.diff(np.concatenate([[0], np.cumsum(_CHARACTERS[:, k][raw])])[at]) for k in range(_CHARACTERS.shape[1])])
    size, count = np.maximum(np.diff(at), 1), np.diff(words.first)
    distinct = np.array([len(np.unique(words.keys[a:b])) for a, b in zip(words.first, words.first[1:])])
    x = [np.ones(len(size)), *(np.sqrt(shares / size[:, None]).T), np.log(size) / 10, np.log1p(count) / 10,
         size / np.maximum(count, 1) / 10, distinct / np.maximum(count, 1)]
    x = np.minimum(np.column_stack(x), 3)
    return np.hstack([x, x[:, 1:] ** 2])


def judge_documents(docs: DataFrame, labels: DataFrame, may_learn: Column, levels: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text`` and ``levels``).

    ``levels`` names columns from site to section; each level's groups are parts of
    the one before. The classifier is fitted on up to ``TRAIN_TEXTS`` texts of each
    ``labels.quality`` for which ``may_learn`` holds. Returns doc_id, text_score (the
    classifier's probability), prior (of the document's innermost group) and score.
    Null texts are empty and null levels form groups. Without labels of both kinds
    every text_score is 0.5. An empty table gives no rows.
    """
    sample = in_order(draw_texts(docs, labels.where(may_learn), F.col("quality"), TRAIN_TEXTS).collect())
    weights = None
    if len({label for _, label in sample}) == 2:
        weights = fit_logistic(text_features(pa.array([t for t, _ in sample], pa.string())), np.array([float(label) for _, label in sample]))
    groups = [f"level_{k}" for k in range(len(levels))]
    columns = ", ".join(["doc_id bigint", *(f"{g} string" for g in groups), "text_score double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS)):
            p = np.full(batch.num_rows, 0.5) if weights is None else 1 / (1 + np.exp(-np.clip(text_features(batch["text"]) @ weights, -12, 12)))
            yield pa.record_batch([batch["doc_id"], *(batch[g] for g in groups), pa.array(p)], schema=arrow_schema(columns))

    judged = docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(g) for c, g in zip(levels, groups)),
                         F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, columns)
    judged = stored(judged, "quality")
    overall = judged.agg(F.avg("text_score")).first()[0]
    mean = min(max(overall if overall is not None else 0.5, 1e-3), 1 - 1e-3)

    out, prior = judged, F.lit(mean)
    for k in range(1, len(groups) + 1):
        keys, n, total = groups[:k], f"n_{k}", f"sum_{k}"
        sums = stored(judged.groupBy(*keys).agg(F.count(F.lit(1)).alias(n), F.sum("text_score").alias(total)), "quality")
        strength = _strength(sums, n, total, mean)
        out = out.join(broadcast_within(sums, sums.count()), keys)
        prior = (F.col(total) - F.col("text_score") + F.lit(strength) * prior) / (F.col(n) - 1 + F.lit(strength))
    logit = lambda p: F.log(p / (1 - p))
    bounded = F.least(F.greatest(prior, F.lit(1e-4)), F.lit(1 - 1e-4))
    return (out.withColumn("prior", bounded)
            .select("doc_id", "text_score", "prior", (1 / (1 + F.exp(-(logit(F.col("text_score")) + logit(F.col("prior")) - logit(F.lit(mean)))))).alias("score")))


def _strength(sums: DataFrame, n: str, total: str, mean: float) -> float:
    """How many documents a parent's mean counts for, by the method of moments: the
    less groups differ beyond chance, the more."""
    spread = sums.agg(F.sum(F.col(n) * F.pow(F.col(total) / F.col(n) - mean, 2)), F.count(F.lit(1)), F.sum(n)).first()
    if not spread[2]:
        return 1.0
    chance = mean * (1 - mean)
    between = max((spread[0] - chance * spread[1]) / spread[2], 1e-4 * chance)
    return float(min(max(chance / between - 1, 1.0), 10_000.0))
