"""Alignment of two tokenizers over the same texts.

Where a token of A and a token of B end at the same byte, a group of tokens
closes and the two tokens are linked. Texts are aligned in byte ranges. A range
yields a fragment: tokens before its first common end (open prefix), whole groups,
and tokens after its last common end (open suffix). Fragments compose: a suffix and
the next prefix make a group. As this is associative, the fragments of a very long
document, which are made in different tasks, are reduced as a tree. Only open parts
move up the tree; whole groups stay where they were found.

Each range is encoded together with the words that its ends cut through, so that
its tokens are those of the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.llm.store import arrow_schema, hash_in_order, slices, stored, without
from haulwise.llm.tokens import Encoder, byte_level, sentence_pieces

RANGE_BYTES = 1 << 16
# Neighbouring fragments composed in one step of the tree.
FAN = 8
# No token of either kind spans a blank after a printable ASCII character.
WORD_END = re.compile(rb"[!-~] ")

_RANGES = "row bigint, doc_id bigint, place bigint, whole boolean, low bigint, high bigint, text string"
_FRAGMENTS = ("row bigint, doc_id bigint, place bigint, whole boolean, exact boolean, n_a bigint, n_b bigint, n_groups bigint, "
              "pairs array<bigint>, times array<bigint>, closed boolean, groups string, groups_sha256 string, "
              "head_a string, head_b string, tail_a string, tail_b string")
_OPEN = "row bigint, place bigint, closes bigint, closed boolean, head_a string, head_b string, tail_a string, tail_b string, groups string"
_encoders: dict[tuple[str, str], tuple[Encoder, Encoder, np.ndarray, np.ndarray]] = {}


def cut_ranges(data: bytes, size: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a text that starts with a blank: (low, high, begin, end) of each range
    ``low:high`` and of the whole words around it. A range is longer than ``size``
    where a word is."""
    low = begin = 0
    while low < len(data):
        high = min(low + size, len(data))
        found = WORD_END.search(data, high - 1)
        end = found.start() + 1 if found and high < len(data) else len(data)
        if end - high > size:
            high = end
        yield low, high, begin, end
        low, at = high, high
        while at > begin and not WORD_END.match(data, at - 1):
            at = data.rfind(b" ", begin, at)
        begin = max(at, begin)


def _long_ranges(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for row, doc, text in zip(*(batch[c].to_pylist() for c in ("row", "doc_id", "text"))):
                data = text.encode()
                for k, (low, high, begin, end) in enumerate(cut_ranges(data, size)):
                    values = row, doc, k, False, low - begin, high - begin, data[begin:end].decode()
                    yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, arrow_schema(_RANGES))], schema=arrow_schema(_RANGES))
    return run


def _common(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in A and in B of tokens that end together."""
    at = np.searchsorted(ends_b, ends_a)
    same = at < len(ends_b)
    same[same] = ends_b[at[same]] == ends_a[same]
    return np.flatnonzero(same), at[same]


def _load(path_a: str, path_b: str) -> tuple[Encoder, Encoder, np.ndarray, np.ndarray]:
    """Both encoders, the byte lengths of their tokens, and the ids as text, each
    followed by a comma, a bar and a semicolon."""
    if (path_a, path_b) not in _encoders:
        a, b = byte_level(path_a), sentence_pieces(path_b)
        lengths = [np.array([len(x) for x in e.spell], np.int64) for e in (a, b)]
        names = np.array([f"{i}{mark}".encode() for i in range(max(map(len, lengths))) for mark in ",|;"], object)
        _encoders[path_a, path_b] = a, b, lengths, names
    return _encoders[path_a, path_b]


def align_ranges(batch: pa.RecordBatch, path_a: str, path_b: str) -> list:
    """The columns of the fragments of a batch of ranges."""
    a, b, sizes, names = _load(path_a, path_b)
    low, high, whole = (batch[c].to_numpy(zero_copy_only=False) for c in ("low", "high", "whole"))
    encoded = [e.encode_exactly(batch["text"]) for e in (a, b)]
    exact = encoded[0][2] & encoded[1][2] & ~(whole & (high == 1))
    # All ranges lie on one line, so that each token end is one number.
    room = high.max(initial=0) + 2
    ids, ends, owner = [], [], []
    for (token, first, _), size in zip(encoded, sizes):
        of = np.repeat(np.arange(len(low)), np.diff(first))
        total = np.concatenate([[0], np.cumsum(size[token])])
        end = total[1:] - total[first[:-1]][of]
        chosen = exact[of] & (end > low[of]) & (end <= high[of])
        ids.append(token[chosen].astype(np.int64))
        owner.append(of[chosen])
        ends.append(end[chosen] + of[chosen] * room)
    at_a, at_b = _common(*ends)
    shared = ends[0][at_a]
    closing = np.union1d(shared, np.arange(len(low)) * room + high)
    group = [np.searchsorted(closing, e) for e in ends]
    tokens = [np.bincount(g, minlength=len(closing)) for g in group]
    upto = [np.concatenate([[0], np.cumsum(t)]) for t in tokens]
    is_common = np.isin(closing, shared)
    first_group = np.searchsorted(closing, np.arange(len(low) + 1) * room)
    # Ids as text, the groups' A tokens before their B tokens.
    text = np.empty(len(ids[0]) + len(ids[1]), object)
    last_a, last_b = np.arange(len(ids[0])) == upto[0][group[0] + 1] - 1, np.arange(len(ids[1])) == upto[1][group[1] + 1] - 1
    text[np.arange(len(ids[0])) + upto[1][group[0]]] = names[ids[0] * 3 + last_a]
    text[np.arange(len(ids[1])) + upto[0][group[1] + 1]] = names[ids[1] * 3 + 2 * last_b]
    both = upto[0] + upto[1]

    # The links of each range with how often they occur.
    links = (ids[1][at_b] << 32) | ids[0][at_a]
    order = np.lexsort((links, owner[0][at_a]))
    links, of = links[order], owner[0][at_a][order]
    new = np.ones(len(links), bool)
    new[1:] = (links[1:] != links[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    offsets = np.searchsorted(of[starts], np.arange(len(low) + 1)).astype(np.int32)
    times = np.diff(np.append(starts, len(links)))

    groups, digests, opened = [], [], []
    for k in range(len(low)):
        g0, g1 = first_group[k], first_group[k + 1]
        parts = [""] * 4
        if whole[k]:
            found = b"".join(text[both[g0]:both[g1]].tolist())[:-1] if exact[k] else b""
            digests.append(hashlib.sha256(found).hexdigest() if exact[k] else "")
            groups.append(found.decode())
        else:
            say = lambda g: [b"".join(text[p:q].tolist())[:-1].decode() for p, q in (
                (both[g], both[g] + tokens[0][g]), (both[g] + tokens[0][g], both[g + 1]))]
            parts[:2] = say(g0)
            tail = g1 - 1 if not is_common[g1 - 1] else g1
            if g1 - 1 > g0 and tail < g1:
                parts[2:] = say(tail)
            groups.append(b"".join(text[both[g0 + 1]:both[max(tail, g0 + 1)]].tolist())[:-1].decode())
            digests.append(None)
        opened.append(parts)
    count = lambda which: np.bincount(which, minlength=len(low))
    n = count(owner[0][at_a])
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int64))) for x in (links[starts], times)]
    return [*(batch[c] for c in ("row", "doc_id", "place", "whole")), exact, count(owner[0]), count(owner[1]), n, *lists,
            n > 0, groups, digests, *map(list, zip(*opened))]


def make_fragments(docs: DataFrame, path_a: str, path_b: str, range_bytes: int = RANGE_BYTES, with_groups: bool = False) -> DataFrame:
    """The stored fragments of all documents. Short ones are one fragment, made
    where they are read; the ranges of longer ones are dealt over all tasks."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))
    long = F.octet_length("text") > range_bytes
    short = rows.where(~long).select("row", "doc_id", F.lit(0).cast("bigint").alias("place"), F.lit(True).alias("whole"), F.lit(0).cast("bigint").alias("low"),
                                     F.octet_length("text").cast("bigint").alias("high"), "text")
    ranges = short.unionByName(rows.where(long).mapInArrow(_long_ranges(range_bytes), _RANGES).repartition("row", "place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(_FRAGMENTS)
        for batch in slices(batches):
            made = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(align_ranges(batch, path_a, path_b), schema)]
            if not with_groups:
                made[11] = pa.array([None if w else g for w, g in zip(batch["whole"].to_pylist(), made[11].to_pylist())], pa.string())
            yield pa.record_batch(made, schema=schema)

    return stored(ranges.mapInArrow(run, _FRAGMENTS), "alignment")


def _join(*ids: str) -> str:
    return ",".join(filter(None, ids))


def compose(parts: list[dict]) -> tuple[dict, list[dict]]:
    """Compose neighbouring fragments, given in order, into one; also returns the groups that
    this closes, each placed before the whole groups of the range where it ends."""
    done, *rest = parts
    done, made = dict(done), []
    for part in rest:
        side = "tail" if done["closed"] else "head"
        ids = [_join(done[f"{side}_{t}"], part[f"head_{t}"]) for t in "ab"]
        if part["closed"] and done["closed"]:
            made.append({"row": part["row"], "place": part["closes"], "groups": "|".join(ids)})
            done |= {"tail_a": part["tail_a"], "tail_b": part["tail_b"]}
        else:
            done |= {f"{side}_a": ids[0], f"{side}_b": ids[1]}
            if part["closed"]:
                done |= {"closed": True, "closes": part["closes"], "tail_a": part["tail_a"], "tail_b": part["tail_b"]}
    return done, made


def reduce_fragments(fragments: DataFrame, fan: int = FAN) -> DataFrame:
    """The groups that lie across ranges (row, place, groups), from a tree reduction
    of the open parts of each document's fragments."""
    names = [c.split(" ")[0] for c in _OPEN.split(", ")]

    def step(group: pd.DataFrame) -> pd.DataFrame:
        done, made = compose(group.sort_values("place").to_dict("records"))
        return pd.DataFrame([done | {"place": done["place"] // fan, "groups": None}, *made]).reindex(columns=names).astype({"closed": "boolean", "closes": "Int64"})

    level = fragments.withColumns({"closes": F.col("place"), "groups": F.lit(None).cast("string")}).select(*names)
    left, found = fragments.agg(F.max("place")).first()[0] or 0, []
    while left:
        level = stored(level.groupBy("row", F.expr(f"place DIV {fan}").alias("_up")).applyInPandas(step, _OPEN), "alignment")
        found.append(level.where("groups IS NOT NULL").select("row", "place", "groups"))
        level, left = level.where("groups IS NULL"), left // fan
    # What is left of a document starts at its begin, so its prefix is a group as well.
    out = level.select("row", F.col("closes").alias("place"), F.concat_ws("|", "head_a", "head_b").alias("groups"))
    for more in found:
        out = out.unionByName(more)
    return out


def count_links(fragments: DataFrame) -> DataFrame:
    """How often each token of A (``a``) and of B (``b``) are linked in all documents: pair, a, b, n,
    and ``best`` if no other token of A is linked more often with ``b``."""
    n = (fragments.select(F.explode(F.arrays_zip("pairs", "times")).alias("link"))
         .groupBy(F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("n")))
    n = stored(n.select("pair", F.col("pair").bitwiseAND(F.lit(2**32 - 1)).alias("a"), F.shiftright("pair", 32).alias("b"), "n"), "alignment")
    return n.join(n.groupBy("b").agg(F.max("n").alias("most")), "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def align(docs: DataFrame, path_a: str, path_b: str, range_bytes: int = RANGE_BYTES, with_groups: bool = False) -> DataFrame:
    """Align a byte-level tokenizer A with a sentencepiece model B over ``docs`` (``doc_id``, ``text``).

    A encodes a blank and the text, as B sets that blank itself. Returns for each
    row doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose number
    in all documents is the highest of their B token, ties included), count_sum (those
    numbers, summed over links), groups_sha256 and, if asked for, ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``. Texts that are null or empty, or that the ids don't
    spell, have no tokens: all numbers are 0 and texts ''. Repeated rows count
    each. An empty table gives no rows. Both files must be readable by every executor.
    """
    made = make_fragments(docs, path_a, path_b, range_bytes, with_groups)
    odd = stored(made.where("NOT whole AND NOT exact").select("row"), "alignment")
    good = without(made, odd, "row")
    links = stored(count_links(good), "alignment")
    rated = (good.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
             .join(broadcast_within(links.select("pair", "n", "best"), links.count()), "pair")
             .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")))
    parts = good.where("NOT whole")
    ordered = (reduce_fragments(parts).withColumn("inner", F.lit(0))
               .unionByName(parts.where("groups <> ''").select("row", "place", "groups", F.lit(1).alias("inner"))))
    long = hash_in_order(ordered, "row", ["place", "inner"], "groups", ";", with_groups).toDF("row", "long_sha256", "long_groups")
    texts = ["groups"] * with_groups
    total = made.groupBy("row", "doc_id").agg(
        F.min("exact").alias("exact"), *[F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups")],
        *[F.max(F.when(F.col("whole"), F.col(c))).alias(c) for c in ("groups_sha256", *texts)])
    number = lambda c: F.when(F.col("exact"), F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint")
    text = lambda c: F.when(F.col("exact"), F.coalesce(c, f"long_{c.removeprefix('groups_')}")).otherwise("").alias(c)
    return total.join(rated, "row", "left").join(long, "row", "left").select(
        "doc_id", *[number(c).alias(c) for c in ("n_a", "n_b", "n_groups")], number("n_groups").alias("n_links"),
        *[number(c).alias(c) for c in ("n_best", "count_sum")], *map(text, ("groups_sha256", *texts)))
