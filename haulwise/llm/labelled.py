"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.llm.store import stored


def draw(labelled: DataFrame, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each ``label``, or all if there are fewer, chosen
    by a hash of their ``doc_id``. Rows without a label are left out."""
    rows = labelled.where("label IS NOT NULL")
    sizes = dict(rows.groupBy("label").count().collect())
    if not sizes:
        return rows
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000))
    limit = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(1_000_000 * min(1, per_label / n)))])
    return rows.where(place < limit[F.col("label")])


def draw_texts(docs: DataFrame, labels: DataFrame, label: Column, per_label: int) -> DataFrame:
    """The drawn texts (doc_id, text, label) of documents that are labelled in a
    table of their own; null texts are left out. Ids are joined and drawn first, so
    that texts are never shuffled."""
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    rows = texts.select("doc_id").join(labels.select("doc_id", label.alias("label")), "doc_id")
    chosen = stored(draw(rows, per_label).distinct(), "labelled")
    return texts.join(broadcast_within(chosen, chosen.count()), "doc_id")


def in_order(rows: list) -> list[tuple[str, object]]:
    """Drawn (doc_id, text, label) rows as (text, label) pairs in a fixed order."""
    return [(text, label) for _, text, label in sorted(rows, key=lambda r: (r[0], r[1]))]
