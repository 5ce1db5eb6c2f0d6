"""Jaccard similarity join on word shingles by vertical partitioning.

All shingles have one global order, that of their hashes. Cutting this order
into fragments cuts every document's set into the same segments.

*Candidates.* Two sets that are similar enough differ in few shingles. With more
fragments than that, at least one segment is equal in both, so documents that
share no whole segment can't link. The number of fragments follows the size of
the set, by classes. Only equal segments travel, as 64-bit keys.

*Overlaps.* Most candidate pairs aren't similar. Parity sketches tell: two sets
differ in at least as many shingles as their sketches differ in bits. A short sketch
goes along with every segment, one in proportion to the set with every candidate
pair. Only sets of pairs that pass both are sent themselves. The shingles that only
one set has are counted in one fragment after another, until there are too many.

*Groups of copies.* Documents with equal sets are one node. In a large group of
near copies most pairs need no test. Every segment has one of its nodes, chosen
by hash, as its centre; each node is compared with the closest centre only, and
again with other centres. Then only pairs that share a segment but aren't yet
connected are compared, so that no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwise.functions.joins import broadcast_within
from haulwise.llm.store import arrow_schema, size_of, stored, without
from haulwise.llm.words import combine, find_words, mix

WORDS = 4
PERCENT = 85
BUCKET_BYTES = 24_000_000
MIN_BUCKETS = 8
BATCH_TEXTS = 2000
# Fragments in which pairs are compared.
FRAGMENTS = 4
SKETCH_LONGS = 8
# How often each node is compared with the closest of its segments' centres.
CENTRE_ROUNDS = 2


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle keys of every text; a text with fewer words
    has its whole sequence as the only one."""
    found = find_words(texts)
    keys = combine(found.keys, words) if len(found.keys) >= words else found.keys[:0]
    out = []
    for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
        out.append(np.unique(keys[a:b - words + 1]) if b - a >= words else combine(found.keys[a:b], b - a) if b > a else keys[:0])
    return out


def node_of(shingles: np.ndarray) -> int:
    """A key that equal sets share; 0 for an empty set."""
    total = np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))])
    return int(mix(total).view(np.int64)[0]) if len(shingles) else 0


def parity_sketch(shingles: np.ndarray, longs: int = SKETCH_LONGS) -> np.ndarray:
    """A bit for each of so many groups of shingles: whether the set has an odd
    number of them."""
    bits = np.bincount((mix(shingles) >> np.uint64(40)) % np.uint64(64 * longs), minlength=64 * longs) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def fine_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch with two to four bits for each shingle. Its length is a power
    of two, so that the halves of a longer one add up to a shorter one."""
    return parity_sketch(shingles, 1 << (len(shingles) // 32).bit_length())


@cache
def size_class(size: int) -> tuple[int, int]:
    """First and last size of the class of sets that ``size`` belongs to."""
    first, after = 1, 2
    while after <= size:
        first, after = after, max(after + 1, after * 13 // 10)
    return first, after - 1


@cache
def fragments(last: int, percent: int) -> tuple[int, int]:
    """Into how many fragments a class is cut, and how many of them may be empty
    in both sets without leaving a pair unnoticed."""
    differ = (100 - percent) * (last + 100 * last // percent) // (100 + percent)
    spare = 2 + differ // 20 if differ else 0
    return differ + 1 + spare, spare


def segment_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of a set's segments. Two sets whose Jaccard similarity reaches
    ``percent``, but aren't equal, have at least one in common."""
    size, out, short = len(shingles), [], False
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
    # The class of the smaller set of a pair counts: it may be the one below.
    for first, last in {size_class(size), size_class(-(-size * percent // 100))}:
        parts, spare = fragments(last, percent)
        if parts == 1:
            continue
        bounds = np.array([i * 2**64 // parts for i in range(1, parts)], np.uint64)
        ends = np.concatenate([[0], np.searchsorted(shingles, bounds), [size]])
        full = np.flatnonzero(ends[1:] > ends[:-1])
        short |= parts - len(full) > spare
        out.append(mix(total[ends[full + 1]] - total[ends[full]] + mix(np.uint64(first << 32) + full.astype(np.uint64))))
    if short:
        # Too many empty segments to rely on the others: similar sets also share
        # one of their first shingles.
        out.append(mix(shingles[:size - -(-size * percent // 100) + 1] + np.uint64(1)))
    return np.concatenate(out) if out else shingles[:0]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, BATCH_TEXTS) for b in batches for i in range(0, b.num_rows, BATCH_TEXTS))


def _record(columns: str, *values) -> pa.RecordBatch:
    schema = arrow_schema(columns)
    return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)


def _nodes(texts: DataFrame, words: int) -> DataFrame:
    columns = "doc_id bigint, n_shingles bigint, node bigint, sketch array<bigint>, fine array<bigint>"

    def run(batches):
        for batch in _batches(batches):
            sets = shingle_sets(batch["text"], words)
            yield _record(columns, batch["doc_id"], [len(s) for s in sets], [node_of(s) for s in sets],
                          [parity_sketch(s) for s in sets], [fine_sketch(s) for s in sets])

    return texts.mapInArrow(run, columns)


_DEALT = "bucket int, segments binary, places binary, nodes binary"


def deal_segments(texts: pa.Array, words: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The segments of a batch of texts by bucket, each with its place in the list of
    the nodes that have one there. That list holds no others: as both the buckets
    and the batches grow with the corpus, whole lists would grow with its square."""
    sets = {node_of(s): s for s in shingle_sets(texts, words) if len(s)}
    if not sets:
        return
    each = [segment_keys(s, percent) for s in sets.values()]
    keys, nodes = np.concatenate(each), np.array(list(sets), np.int64)
    owner = np.repeat(np.arange(len(each)), [len(k) for k in each])
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(1, buckets))
    own = [np.unique(o, return_inverse=True) for o in np.split(owner[order], ends)]
    yield _record(_DEALT, range(buckets), [k.tobytes() for k in np.split(keys[order], ends)],
                  [p.astype(np.uint16).tobytes() for _, p in own], [nodes[n].tobytes() for n, _ in own])


def _shared_segments(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Nodes by the segments that two or more have: segment, node."""
    buckets = max(MIN_BUCKETS, -(-size_of(texts)[1] // BUCKET_BYTES))

    def cut(batches):
        for batch in _batches(batches):
            yield from deal_segments(batch["text"], words, percent, buckets)

    shared = "segment bigint, node bigint"

    def gather(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in table["segments"].to_pylist()])
        nodes = np.concatenate([np.frombuffer(n, np.int64)[np.frombuffer(p, np.uint16)]
                                for p, n in zip(table["places"].to_pylist(), table["nodes"].to_pylist())])
        order = np.argsort(keys, kind="stable")
        keys, nodes = keys[order], nodes[order]
        again = np.zeros(len(keys) + 1, bool)
        again[1:-1] = keys[1:] == keys[:-1]
        keep = again[1:] | again[:-1]  # segments that occur once are most of all
        keys, nodes = keys[keep], nodes[keep]
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        fresh = np.ones(len(keys), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
        keys, nodes = keys[fresh], nodes[fresh]
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(begin, len(keys)))
        # Segments with the same nodes tell the same; one stays.
        group = np.add.reduceat(mix(nodes.view(np.uint64)), begin) if len(begin) else np.zeros(0, np.uint64)
        _, one = np.unique(group, return_index=True)
        one = one[sizes[one] > 1]
        rows = np.repeat(begin[one] - (np.cumsum(sizes[one]) - sizes[one]), sizes[one]) + np.arange(sizes[one].sum())
        return pa.Table.from_batches([_record(shared, keys[rows].view(np.int64), nodes[rows])])

    return texts.mapInArrow(cut, _DEALT).groupBy("bucket").applyInArrow(gather, shared)


def _segments(texts: DataFrame, words: int) -> DataFrame:
    """Each set's shingles by fragment: node, fragment, shingles."""
    columns = "node bigint, fragment int, shingles array<bigint>"

    def run(batches):
        for batch in _batches(batches):
            for s in shingle_sets(batch["text"], words):
                ends = np.searchsorted(s, np.array([i * 2**64 // FRAGMENTS for i in range(1, FRAGMENTS)], np.uint64))
                yield _record(columns, [node_of(s)] * FRAGMENTS, range(FRAGMENTS), [p.view(np.int64) for p in np.split(s, ends)])

    return texts.mapInArrow(run, columns)


def _side_by_side(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b and others; a stored table) with that column of both sets as
    of_a and of_b. Unless there are too many pairs to broadcast, only sets that are
    in one are sent, and each of them once for a pair at most."""
    n = pairs.count()
    second = broadcast_within(pairs.select(F.col("b").alias("node")).distinct(), n)
    left = sets.select(F.col("node").alias("a"), F.col(column).alias("of_a"))
    right = sets.join(second, "node", "left_semi").select(F.col("node").alias("b"), F.col(column).alias("of_b"))
    return left.join(broadcast_within(pairs, n), "a").join(right, "b")


def _may_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, total size; a stored table) without those whose fine sketches
    differ too much for a link."""
    def fold(sketch: str, other: str) -> F.Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > half, halves).otherwise(F.col(sketch))

    bits = F.zip_with(fold("of_a", "of_b"), fold("of_b", "of_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    # Null if one is more than twice as long, which only a low percentage allows: not ruled out.
    differ = F.coalesce(F.aggregate(bits, F.lit(0), lambda n, more: n + more), F.lit(0))
    return (_side_by_side(pairs, nodes, "fine").where(differ * (100 + percent) <= F.col("total") * (100 - percent))
            .select("a", "b", "total"))


def _links(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, total size; a stored table) that are similar enough.

    Shingles that only one of two sets has are counted in one fragment after another,
    so that only that part of the sets takes disk at a time. Pairs that differ too much
    already go no further."""
    pairs = pairs.withColumn("differ", F.lit(0).cast("bigint"))
    for k in range(FRAGMENTS):
        here = F.size("of_a") + F.size("of_b") - 2 * F.size(F.array_intersect("of_a", "of_b"))
        pairs = stored(_side_by_side(pairs, segments.where(F.col("fragment") == k), "shingles")
                       .select("a", "b", "total", (F.col("differ") + here).alias("differ"))
                       .where(F.col("differ") * (100 + percent) <= F.col("total") * (100 - percent)), "shingle_join")
    return pairs.select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of ``links`` (a, b) is
    connected with. Links are rewired towards smaller nodes, alternately around
    all nodes and around each one's smaller neighbours, until nothing changes."""
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "shingle_join")
    before = None
    while True:
        for everywhere in (True, False):
            around = edges.union(edges.select("b", "a")) if everywhere else edges
            low = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
            wired = around.join(low, "a").select(F.col("b").alias("v"), "a", "low")
            wired = wired.where("v > a") if everywhere else wired.union(low.select("a", "a", "low"))
            edges = wired.where("v <> low").select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        edges = stored(edges, "shingle_join")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.hash("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def link_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by similarity.

    A document's set has the distinct shingles of ``words`` words, lower-cased
    (A-Z only) and parted by ASCII white space; with fewer words, the whole
    sequence is its only shingle. Two documents link when their sets' Jaccard
    similarity is ``percent`` hundredths or more; documents without words link
    with nothing. Returns doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to. Null texts are empty; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    nodes = stored(_nodes(texts, words), "shingle_join")
    shared = stored(_shared_segments(texts, words, percent), "shingle_join")

    sizes = nodes.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"),
                                     F.first("fine").alias("fine"))
    wanted = stored(shared.select("node").distinct().join(sizes, "node"), "shingle_join")
    ids = broadcast_within(wanted.select("doc_id"), wanted.count())
    # Repeated rows would count each overlap again.
    repeated = nodes.join(ids, "doc_id", "left_semi").count() > wanted.count()

    def find_links(pairs: DataFrame) -> DataFrame:
        pairs = stored(_may_link(pairs, wanted, percent), "shingle_join")
        both = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        n = 2 * pairs.count()
        own = wanted.join(broadcast_within(both, n), "node", "left_semi").select("doc_id")
        segments = _segments(texts.join(broadcast_within(own, n), "doc_id", "left_semi").select("text"), words)
        if repeated:
            segments = segments.dropDuplicates(["node", "fragment"])
        return _links(pairs, stored(segments, "shingle_join", by="fragment"), percent)

    # Two sets differ in at least as many shingles as their sketches in bits.
    differ = sum(F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_LONGS))
    total = F.col("x.size") + F.col("y.size")
    may_link = ((F.col("x.root") != F.col("y.root")) & (differ * (100 + percent) <= total * (100 - percent))
                & (F.least("x.size", "y.size") * 100 >= F.greatest("x.size", "y.size") * percent))

    def rooted(roots: DataFrame) -> DataFrame:
        return wanted.join(roots, "node", "left").select("node", "size", "sketch", F.coalesce("root", "node").alias("root"))

    def link_closest(pairs: DataFrame, roots: DataFrame) -> DataFrame:
        known = rooted(roots)
        near = (pairs.join(known.alias("x"), F.col("a") == F.col("x.node"))
                .join(known.alias("y"), (F.col("b") == F.col("y.node")) & may_link)
                .groupBy("a").agg(F.min(F.struct(differ.alias("differ"), "b", total.alias("total"))).alias("near")))
        near = stored(near.select("a", "near.b", "near.total"), "shingle_join")
        return find_links(near)

    links, roots = None, wanted.select("node", F.col("node").alias("root"))
    for turn in range(CENTRE_ROUNDS):
        centres = shared.groupBy("segment").agg(F.min_by("node", F.xxhash64("node", "segment", F.lit(turn))).alias("b"))
        pairs = shared.join(centres, "segment").select(F.col("node").alias("a"), "b").where("a <> b").distinct()
        found = link_closest(pairs, roots)
        links = links.union(found) if links else found
        roots = components(links)

    members = shared.join(rooted(roots), "node")
    open_ = members.groupBy("segment").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    rest = stored(members.join(open_.select("segment"), "segment"), "shingle_join")
    same_segment = (F.col("x.segment") == F.col("y.segment")) & (F.col("x.root") < F.col("y.root"))
    apart = stored(rest.alias("x").join(rest.alias("y"), same_segment & may_link)
                   .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), total.alias("total")).distinct(), "shingle_join")
    roots = components(links.union(find_links(apart)))

    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return (placed.join(smallest, "root", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each group."""
    grouped = link_similar(docs, words, percent)
    return without(docs, stored(grouped.where("doc_id <> component_id").select("doc_id"), "shingle_join"))
