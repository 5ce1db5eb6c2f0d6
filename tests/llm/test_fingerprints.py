"""Winnowing against a plain loop over windows. All texts are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from haulwise.llm import fingerprints


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["a", "b", "ab", "été", "\U0001f69b", "extraordinarily-long-word", "中文没有空格的句子也要能比较"]
    out = ["".join(rng.choice(words) + rng.choice([" ", "\n", "  "]) for _ in range(n)) for n in (0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 30, 300) for _ in range(4)]
    return [None, "", " \n", "same " * 50, *out, out[-1]]


def expected(text, gram, window):
    """Every window's smallest run, the rightmost of equal ones: {position}."""
    words = re.findall(fingerprints.WORD, text or "")
    runs = [tuple(words[i:i + gram]) for i in range(max(len(words) - gram + 1, min(len(words), 1)))]
    windows = [range(i, min(i + window, len(runs))) for i in range(max(len(runs) - window + 1, min(len(runs), 1)))]
    return runs, windows


@pytest.mark.parametrize("part_chars", [1 << 16, 40])
@pytest.mark.parametrize("gram, window", [(5, 4), (1, 2), (2, 7)])
def test_every_window_keeps_its_smallest_hash(spark, texts, gram, window, part_chars, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART_CHARS", part_chars)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    kept = fingerprints.winnow(F.col("text"), gram, window)
    got = docs.select("doc_id", kept.alias("kept")).select("doc_id", "kept", fingerprints.positions(F.col("kept")).alias("at")).collect()
    runs = sorted({r for t in texts for r in expected(t, gram, window)[0]})
    word = [F.get("words", F.lit(k)) for k in range(gram)]
    hashed = F.xxhash64(*[F.when(w.isNotNull(), F.xxhash64(w)) for w in word]).bitwiseAND(F.lit(2**31 - 1))
    rows = spark.createDataFrame([(i, [*r]) for i, r in enumerate(runs)], "i int, words array<string>").select("i", hashed.alias("h")).collect()
    number = {runs[r.i]: r.h for r in rows}
    for r in got:
        found, windows = expected(texts[r.doc_id], gram, window)
        want = sorted({min(w, key=lambda i: (number[found[i]], -i)) for w in windows})
        assert sorted(r["at"]) == want, texts[r.doc_id]
        assert [k >> 32 for k in r.kept] == [number[found[i]] for i in r["at"]]


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefg", k=6))
    rows = []
    for i in range(50):
        passage = " ".join(word() for _ in range(fingerprints.GRAM + fingerprints.WINDOW - 1))
        rows.append((i, *(" ".join([*(word() for _ in range(rng.randint(0, 30))), passage, *(word() for _ in range(20))]) for _ in "ab")))
    kept = [fingerprints.hashes(fingerprints.winnow(F.col(c))).alias(c) for c in "ab"]
    got = spark.createDataFrame(rows, "i int, a string, b string").select(*kept).select(fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).collect()
    assert all(0 < r.x < 0.5 for r in got)


def test_likeness_of_equal_and_empty_texts(spark):
    rows = [("a b c", "a b c", 1.0), (None, "", 1.0), ("a", "", 0.0), ("a", "b", 0.0)]
    a, b = (fingerprints.hashes(fingerprints.winnow(F.col(c))) for c in "ab")
    got = spark.createDataFrame(rows, "a string, b string, want double").select(a.alias("a"), b.alias("b"), "want")
    assert all(r.x == r.want for r in got.select("want", fingerprints.likeness(F.col("a"), F.col("b")).alias("x")).collect())
