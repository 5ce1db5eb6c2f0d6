"""Benchmark decontamination with suffix arrays of the training texts.

Every task sorts the word suffixes of its shard of documents and looks up each
benchmark suffix by binary search. Suffixes that agree in ``WINDOW`` words or
more are joined to the longest verbatim matches, with their places in both
texts. Suffixes that begin with words no benchmark has can't match and are left
out of the array.

Documents stay where they are. The benchmark goes to every task, in blocks of
at most ``BLOCK_BYTES``, so a large benchmark means more steps, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.llm.store import size_of, stored, without
from haulwise.llm.words import NOT_ALPHANUMERIC, find_words

WINDOW = 10
BLOCK_BYTES = 32_000_000
SHARD_TEXTS = 1000

MATCH = "struct<item_id:string,doc_word:bigint,item_word:bigint,length:bigint>"


class Suffixes:
    """A benchmark's windows, ready for lookup in suffix arrays."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        words = find_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        self.window, self.names = window, [name for name, _ in items]
        self.vocabulary = np.unique(words.keys)
        lengths = np.diff(words.first)
        size = np.minimum(lengths, window)
        windows = np.where(lengths > 0, lengths - size + 1, 0)
        self.item = np.repeat(np.arange(len(items)), windows)
        self.place = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.size = size[self.item]
        self.shortest = int(self.size.min(initial=window))
        ids = np.concatenate([self.number(words.keys), np.zeros(window, np.uint32)])
        rows = ids[(words.first[:-1][self.item] + self.place)[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.size[:, None]
        self.low, self.high = (self.as_text(np.where(beyond, fill, rows)) for fill in (0, 2**32 - 1))

    def number(self, keys: np.ndarray) -> np.ndarray:
        """1 and up for the benchmark's words, 0 for all others."""
        at = np.searchsorted(self.vocabulary, keys)
        known = at < len(self.vocabulary)
        known[known] = self.vocabulary[at[known]] == keys[known]
        return np.where(known, at + 1, 0).astype(np.uint32)

    def as_text(self, rows: np.ndarray) -> np.ndarray:
        """Rows of word numbers as byte strings that sort in the same order."""
        return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * self.window}").ravel()

    def matches(self, ids: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest verbatim matches in a shard of texts (word numbers and where
        each text starts): text, place in it, item, place in it, length."""
        n = first[-1]
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        ends = np.repeat(first[1:], np.diff(first))
        at = np.arange(n)
        last = at + self.shortest
        suffix = at[(last <= ends) & (known[np.minimum(last, n)] - known[at] == self.shortest)]
        steps = suffix[:, None] + np.arange(self.window)
        rows = np.where(steps < ends[suffix][:, None], np.concatenate([ids, np.zeros(self.window, np.uint32)])[steps], 0)
        keys = self.as_text(rows)
        order = np.argsort(keys, kind="stable")
        keys, suffix = keys[order], suffix[order]
        low, high = np.searchsorted(keys, self.low), np.searchsorted(keys, self.high, side="right")
        found = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(found)), found)
        place = suffix[np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + low[which]]
        item, inside = self.item[which], self.place[which]
        text = np.searchsorted(first, place, side="right") - 1
        # Windows that follow one another in both texts are one match.
        order = np.lexsort((place, place - inside, item, text))
        text, place, item, inside, size = text[order], place[order], item[order], inside[order], self.size[which][order]
        fresh = np.ones(len(text), bool)
        fresh[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1)
                     | (inside[1:] != inside[:-1] + 1))
        begin = np.flatnonzero(fresh)
        runs = np.diff(np.append(begin, len(text)))
        return text[begin], place[begin] - first[text[begin]], item[begin], inside[begin], size[begin] + runs - 1


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The longest verbatim matches between documents and benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. Words are lower-cased (A-Z only) runs of ASCII letters, digits and
    non-ASCII characters. Matches have ``window`` words at least; an item with
    fewer counts as one window, and one without words never matches. Returns for
    every row of ``docs``: doc_id, n_words and matches (item_id, doc_word,
    item_word, length). Null texts have no words; items without an id are matched
    under the id ``null``; with empty tables nothing matches.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    items = items.where("text IS NOT NULL").distinct()
    blocks = max(1, -(-size_of(items)[1] // BLOCK_BYTES))
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                      F.lit(0).cast("bigint").alias("n_words"), F.array().cast(f"array<{MATCH}>").alias("matches"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        suffixes = docs.sparkSession.sparkContext.broadcast(Suffixes([tuple(r) for r in rows], window))
        out = out.mapInArrow(_look_up(suffixes), out.schema)
    return out.drop("text")


def _look_up(suffixes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = suffixes.value
        for batch in (b.slice(i, SHARD_TEXTS) for b in batches for i in range(0, b.num_rows, SHARD_TEXTS)):
            words = find_words(batch["text"], NOT_ALPHANUMERIC)
            text, doc_word, item, item_word, length = items.matches(items.number(words.keys), words.first)
            earlier = batch["matches"].to_pylist()
            for t, d, i, w, n in zip(text.tolist(), doc_word.tolist(), item.tolist(), item_word.tolist(), length.tolist()):
                earlier[t].append({"item_id": items.names[i], "doc_word": d, "item_word": w, "length": n})
            yield pa.record_batch(
                [batch["doc_id"], batch["text"], pa.array(np.diff(words.first)), pa.array(earlier, batch["matches"].type)],
                names=batch.schema.names)

    return run


def words_hit(matches: str = "matches") -> Column:
    """How many words of a document any match covers."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["length"]).alias("b"))))
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto"))
    return F.aggregate(spans, none, lambda sofar, s: F.struct(
        (sofar["n"] + F.greatest(F.lit(0), s["b"] - F.greatest(s["a"], sofar["upto"]))).cast("bigint").alias("n"),
        F.greatest(s["b"], sofar["upto"]).alias("upto")))["n"]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without those that share ``window`` consecutive words with a
    benchmark item (all words of a shorter item)."""
    hit = find_matches(docs, benchmark, window).where(F.size("matches") > 0).select("doc_id")
    return without(docs, stored(hit, "decontamination"))
