"""Conversations as training windows of bounded length.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns. Each
window has the system turn, some turns of history and a span of new turns. Only
assistant texts among the new turns are targets, so that repeated ones are learned
once. Only DataFrame functions are used, and rows are grouped by window, not by
conversation.

A turn reads ``### role: text </turn>`` and a line break. The characters ``#``
and ``<`` inside texts, and ``:`` inside roles, are written as a backslash and a
letter, and so are backslashes; :func:`unescape` reverses this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tokens of a window, and of the history in it.
BUDGET = 1024
HISTORY = 200

BEGIN, ROLE_END, END = "### ", ": ", " </turn>\n"
# The backslash comes first when escaping and last when reversing it.
ESCAPES = (("\\", "\\b"), ("#", "\\h"), ("<", "\\l"), (":", "\\c"))


def escape(text: Column, role: bool = False) -> Column:
    for plain, code in ESCAPES if role else ESCAPES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def tokens(text: Column) -> Column:
    """Words and single signs, an estimate of a tokenizer's count."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"))


def format_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns conv_id, span (windows of a conversation in order), text, repeated (how
    many of its first turns earlier windows have) and targets (character start,
    from 0, and length of the texts to learn). A window exceeds ``budget`` only if a
    turn is too long to share one. Null roles and texts are empty; rows with the
    same turn number follow one another by role and text, and repeated rows are
    turns of their own. An empty table gives no rows.
    """
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "role", "text")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = (conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
             .select("conv_id", "turn", "role", "text", F.concat(F.lit(BEGIN), escape(F.col("role"), role=True), F.lit(ROLE_END)).alias("head"),
                     escape(F.col("text")).alias("body"))
             .withColumn("n", (tokens(F.concat("head", "body")) + 4).cast("bigint"))
             .withColumns({"place": F.row_number().over(order),
                           "start": F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")})
             .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system")))
    room = budget - history - F.max("n").over(whole) - F.max(F.when(F.col("system"), F.col("n")).otherwise(0)).over(whole)
    turns = (turns.withColumn("stride", F.greatest(room, F.lit(1)))
             .withColumn("span", F.floor(F.col("start") / F.col("stride")))
             .select("conv_id", "place", "start", "stride", "span", "system", "role", "head", "body"))

    spans = turns.groupBy("conv_id", "span").agg(F.min("start").alias("first"))
    reach = F.floor((F.col("start") + history) / F.col("stride"))
    earlier = (turns.where(~F.col("system") & (reach > F.col("span")))
               .withColumn("span", F.explode(F.sequence(F.col("span") + 1, reach)))
               .join(spans, ["conv_id", "span"]).where(F.col("first") - F.col("start") <= history))
    opening = turns.where("system").drop("span").join(spans, "conv_id").where("span > 0")
    part = lambda rows, again: rows.select("conv_id", "span", F.struct(
        "place", F.lit(again).alias("again"), F.length("head").alias("at"), F.length("body").alias("length"),
        (F.lit(not again) & (F.col("role") == "assistant")).alias("target"), F.concat("head", "body", F.lit(END)).alias("text")).alias("part"))
    parts = part(turns, False).union(part(earlier, True)).union(part(opening, True))
    windows = parts.groupBy("conv_id", "span").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    begins = F.struct(F.lit(0).alias("upto"), F.array().cast("array<struct<start:int,length:int>>").alias("targets"))
    masks = F.aggregate("parts", begins, lambda done, p: F.struct(
        (done["upto"] + F.length(p["text"])).alias("upto"),
        F.when(p["target"], F.concat(done["targets"], F.array(F.struct((done["upto"] + p["at"]).alias("start"), p["length"].alias("length")))))
        .otherwise(done["targets"]).alias("targets")))
    return windows.select("conv_id", "span", F.array_join("parts.text", "").alias("text"),
                          F.size(F.filter("parts", lambda p: p["again"])).alias("repeated"), masks["targets"].alias("targets"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted window: an array of role and text."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescape(F.substring_index(F.substr(t, F.lit(len(BEGIN) + 1)), ROLE_END, 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, ROLE_END) + len(ROLE_END))).alias("text")))


def digests(windows: DataFrame) -> DataFrame:
    """What can be read back from formatted windows, by conversation: number and
    SHA-256 of all turns, number of characters and SHA-256 of the targets, and
    characters of all windows."""
    turns = read_turns(F.col("text"))
    fresh = F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns), F.lit(1)))
    learned = F.transform("targets", lambda t: unescape(F.substr(F.col("text"), t["start"] + 1, t["length"])))
    each = windows.select("conv_id", "span", F.length("text").alias("n"), fresh.alias("turns"), F.array_join(learned, "").alias("loss"))
    each = each.select("conv_id", "n", F.struct(
        "span", F.size("turns").alias("turns"), "loss",
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said")).alias("part"))
    joined = each.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n").alias("formatted_chars"))
    loss = F.array_join("parts.loss", "")
    return joined.select(
        "conv_id", F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + p["turns"]).alias("n_turns"),
        F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
