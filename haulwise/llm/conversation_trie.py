"""The prefix trie of conversations, and what sharing its branches would save.

Conversations that begin with the same turns share nodes. Figures of whole
subtrees come from an Euler tour: each node has an arc that enters and one that
leaves it, every arc knows the next one, and what lies in a subtree is the difference
between the sums before its two arcs. The tour is a linked list that no task can
hold; it is ranked by contraction. In each round, arcs that lose a coin toss are merged
into the arc before them, until a short list is left, which one task walks. Then
the merged arcs take their places in reverse order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwise.llm.store import hash_in_order, stored
from haulwise.sources.io import assign_ids

# Arcs that one task walks.
SHORT_LIST = 100_000
# Turns of one conversation whose keys are summed in one task, and the width of the ranges of
# ids whose members are collected in one row.
BLOCK = 4096
MEMBERS = 50_000
WORD = r"[^\x20\x09-\x0D]+"
_KEYS = ["key_a", "key_b"]


def prefixes(turns: DataFrame) -> DataFrame:
    """For every turn its depth in the conversation and 128-bit keys of all turns up to
    it and of those before it: conv_id, depth, last, words, key_a, key_b, up_a, up_b.

    Only hashes are sorted. Keys are combined by exclusive or, after each turn's hash has been
    mixed with its depth, so long conversations are summed in blocks.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *said, F.xxhash64(*said).alias("hash_a"), F.xxhash64(F.lit(1), *said).alias("hash_b"),
        F.size(F.regexp_extract_all(said[1], F.lit(WORD), F.lit(0))).alias("words")).select("conv_id", "turn", "hash_a", "hash_b", "words")
    placed = assign_ids(hashed, "at", ["conv_id", "turn", "hash_a"])
    spans = placed.groupBy("conv_id").agg(F.min("at").alias("begin"), F.count(F.lit(1)).alias("turns"))
    deep = placed.join(spans, "conv_id").withColumn("depth", F.col("at") - F.col("begin") + 1)
    deep = stored(deep.select("conv_id", "depth", "words", (F.col("depth") == F.col("turns")).alias("last"), F.expr(f"depth DIV {BLOCK}").alias("block"),
                              *[F.xxhash64(f"hash_{x}", "depth").alias(f"own_{x}") for x in "ab"]), "conversation_trie")
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = deep.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{x}").alias(f"all_{x}") for x in "ab"])
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(f"all_{x}").over(before), F.lit(0)).alias(f"all_{x}") for x in "ab"])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = deep.join(blocks, ["conv_id", "block"]).select(
        "*", *[F.bit_xor(f"own_{x}").over(upto).bitwiseXOR(F.col(f"all_{x}")).alias(f"key_{x}") for x in "ab"])
    return keyed.select("conv_id", "depth", "last", "words", *_KEYS, *[F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(f"up_{x}") for x in "ab"])


def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sums before each arc of a short list, from its first arc on."""
    arcs = pd.concat([pd.DataFrame(columns=["id", "next", "leaves", "saved"]), *batches])
    following = dict(zip(arcs["id"], arcs["next"].fillna(-1).astype("int64")))
    first = set(following) - set(following.values())
    at, order = first.pop() if first else -1, []
    while at >= 0:
        order.append(at)
        at = following[at]
    sums = arcs.set_index("id").loc[order, ["leaves", "saved"]].astype("int64")
    yield (sums.cumsum() - sums).reset_index()[["id", "leaves", "saved"]].astype("int64")


def rank_list(arcs: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """For every arc (``id``, ``next``, which the last one lacks, and the weights ``leaves`` and
    ``saved``) the sums of both weights over all arcs before it."""
    left, rounds = stored(arcs, "conversation_trie"), []
    while left.count() > short:
        loses = F.pmod(F.xxhash64("id", F.lit(len(rounds))), F.lit(2)) == 1
        stays = left.where(~loses)
        merged = left.where(loses).select(*[F.col(c).alias(f"gone_{c}") for c in left.columns])
        joined = stored(stays.join(merged, F.col("next") == F.col("gone_id"), "full"), "conversation_trie")
        both = F.col("id").isNotNull() & F.col("gone_id").isNotNull()
        rounds.append(joined.where(both).select("gone_id", F.col("id").alias("into"), "leaves", "saved"))
        left = joined.select(F.coalesce("id", "gone_id").alias("id"), F.when(F.col("gone_id").isNull(), F.col("next")).otherwise(F.col("gone_next")).alias("next"),
                             *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"gone_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")])
    sums = stored(left.coalesce(1).mapInPandas(walk, "id bigint, leaves bigint, saved bigint"), "conversation_trie")
    for merged in reversed(rounds):
        before = sums.select(F.col("id").alias("into"), F.col("leaves").alias("l"), F.col("saved").alias("s"))
        found = merged.join(before, "into").select(F.col("gone_id").alias("id"), (F.col("l") + F.col("leaves")).alias("leaves"), (F.col("s") + F.col("saved")).alias("saved"))
        sums = stored(sums.unionByName(found), "conversation_trie")
    return sums


def _ends(members: DataFrame, keys: list[str]) -> DataFrame:
    """Ids (``conv_id``) of each node as text, in parts that cover a range of ids each."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    return members.groupBy(*keys, F.expr(f"conv_id DIV {MEMBERS}").alias("part")).agg(ids.alias("ids"))


def build(turns: DataFrame, conversations: DataFrame, short: int = SHORT_LIST) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists every ``conv_id`` once, also those without turns, which are members of the
    root only. Turns follow their number, null first, equal ones a hash of what is said; null
    roles and texts are empty. Rows without conv_id are left out. Returns per node conv_id
    (its smallest member; with ``depth`` it is unique), parent_conv_id, n_convs (members), n_children,
    n_leaves and saved_tokens of its subtree (words of a node's last text, once for each member but
    one) and ends_sha256 of the ids, joined by commas, of members that end there. An
    empty table gives no rows.
    """
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id")
    found = stored(prefixes(turns), "conversation_trie")
    grouped = found.groupBy("depth", *_KEYS).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *[F.first(c).alias(c) for c in ("words", "up_a", "up_b")])
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("bigint").alias("depth"), *[F.lit(0).cast("bigint").alias(k) for k in _KEYS], "conv_id", "n_convs",
        F.lit(0).alias("words"), *[F.lit(None).cast("bigint").alias(c) for c in ("up_a", "up_b")])
    nodes = stored(grouped.unionByName(root), "conversation_trie")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    related = nodes.join(parents, ["depth", "up_a", "up_b"], "left").select("depth", *_KEYS, "conv_id", "parent_conv_id", "n_convs", "words")
    # Children of a node are numbered one after another.
    numbered = stored(assign_ids(related, "at", ["depth", "parent_conv_id", "conv_id"]), "conversation_trie")
    children = numbered.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.min("at").alias("first_child"), F.max("at").alias("last_child"), F.count(F.lit(1)).alias("n_children"))
    tree = stored(numbered.join(children, ["depth", "conv_id"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation_trie")
    above = tree.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"),
                                                F.col("at").alias("parent_at"), F.col("last_child").alias("last_sibling"))
    sums = rank_list(_tour(tree.join(above, ["depth", "parent_conv_id"], "left")), short)
    leaves = F.when(F.col("id") % 2 == 1, F.col("leaves")).otherwise(-F.col("leaves"))
    saved = F.when(F.col("id") % 2 == 1, F.col("saved")).otherwise(-F.col("saved"))
    inside = sums.groupBy(F.shiftright("id", 1).alias("at")).agg(F.sum(leaves).alias("n_leaves"), F.sum(saved).alias("saved_tokens"))

    ends = _ends(found.where("last"), ["depth", *_KEYS]).join(numbered.select("depth", *_KEYS, "at"), ["depth", *_KEYS]).select("at", "part", "ids")
    silent = _ends(ids.join(found.select("conv_id").distinct(), "conv_id", "left_anti"), []).select(F.lit(1).cast("bigint").alias("at"), "part", "ids")
    digests = hash_in_order(ends.unionByName(silent), "at", ["part"], "ids", ",").select("at", "sha256")
    return tree.join(inside, "at").join(digests, "at", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def _tour(tree: DataFrame) -> DataFrame:
    """The arcs that enter (even numbers) and leave (odd numbers) each node."""
    at, many = F.col("at"), F.col("n_children") > 0

    def arc(number: Column, following: Column, leaves: Column, saved: Column) -> Column:
        return F.struct(*[c.cast("bigint").alias(n) for c, n in ((number, "id"), (following, "next"), (leaves, "leaves"), (saved, "saved"))])

    enter = arc(at * 2, F.when(many, F.col("first_child") * 2).otherwise(at * 2 + 1), (~many).cast("int"), (F.col("n_convs") - 1) * F.col("words"))
    leave = arc(at * 2 + 1, F.when(at < F.col("last_sibling"), at * 2 + 2).otherwise(F.col("parent_at") * 2 + 1), F.lit(0), F.lit(0))
    return tree.select(F.inline(F.array(enter, leave)))
