"""What steps leave on disk and send over the network. All texts are made up."""

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from haulwise.llm import exact_dedup, interpolated_lm, shingle_join
from haulwise.llm.store import SHUFFLE_CLEANUP, stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = stored(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count(), "disk_use")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert counts.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting


def test_segments_sent_do_not_grow_with_the_buckets():
    rng = random.Random(5)
    texts = pa.array([" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(500)])

    def sent(buckets):
        return sum(len(x) for batch in shingle_join.deal_segments(texts, 4, 85, buckets)
                   for column in batch.columns[1:] for x in column.to_pylist())

    # At most a node for each segment, however many buckets there are.
    assert sent(5000) < 2 * sent(8)


def test_documents_with_own_ids_are_not_stored_to_drop_copies(spark, monkeypatch):
    columns = []

    def note_columns(df, *args, **kwargs):
        columns.extend(df.columns)
        return stored(df, *args, **kwargs)

    monkeypatch.setattr(exact_dedup, "stored", note_columns)
    texts = [(3, "a b"), (1, "a  b"), (2, "c"), (4, None), (5, "")]
    for rows, kept, copied in ((texts, [1, 2, 4], False), (texts + [(1, "a b"), (None, "d")], [None, 1, 2, 4], True)):
        columns.clear()
        got = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
        assert sorted((r.doc_id for r in got.collect()), key=lambda i: i or 0) == kept
        assert ("text" in columns) == copied


def test_pairs_that_differ_too_much_go_no_further(spark, monkeypatch):
    rng = random.Random(3)
    words = [[str(rng.randrange(10**6)) for _ in range(400)] for _ in range(2)]
    texts = [" ".join(w) for w in (words[0], words[0][:-1] + ["other"], words[1])]
    like, near, other = (shingle_join.node_of(s) for s in shingle_join.shingle_sets(pa.array(texts)))
    segments = shingle_join._segments(spark.createDataFrame([(t,) for t in texts], "text string"), 4)
    rows = []

    def count_stored(df, *args, **kwargs):
        table = stored(df, *args, **kwargs)
        rows.append(table.count())
        return table

    monkeypatch.setattr(shingle_join, "stored", count_stored)
    pairs = spark.createDataFrame([(like, near, 794), (like, other, 794)], "a bigint, b bigint, total bigint")
    assert [tuple(r) for r in shingle_join._links(pairs, segments, 85).collect()] == [(like, near)]
    assert rows == [1] * shingle_join.FRAGMENTS


def test_only_sets_that_may_link_are_stored(spark, monkeypatch):
    rng = random.Random(9)
    words = [str(rng.randrange(10**9)) for _ in range(4500)]
    # The second is a near copy of the first; the third shares many segments with both, but too few shingles.
    texts = words[:3000], words[:2990], words[:2250] + words[3000:3750], words[4000:]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    sets = []

    def count_sets(df, *args, **kwargs):
        table = stored(df, *args, **kwargs)
        if "shingles" in table.columns:
            sets.append(table.select("node").distinct().count())
        return table

    monkeypatch.setattr(shingle_join, "stored", count_sets)
    assert sorted((r.doc_id, r.component_id) for r in shingle_join.link_similar(docs).collect()) == [(0, 0), (1, 0), (2, 2), (3, 3)]
    assert sum(sets) == 2


def test_fine_sketches_rule_out_no_link(spark):
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, 4000).astype(np.uint64)
    # Sizes around those at which sketches double in length, and one that is far longer.
    sets = {n: np.sort(keys[:n]) for n in (30, 31, 32, 33, 500, 511, 512, 530, 4000)} | {0: np.sort(keys[-512:])}
    nodes = spark.createDataFrame([(n, shingle_join.fine_sketch(s).tolist()) for n, s in sets.items()], "node bigint, fine array<bigint>")
    pairs = spark.createDataFrame([(a, b, len(sets[a]) + len(sets[b])) for a in sets for b in sets if a < b], "a bigint, b bigint, total bigint")
    for percent in (5, 80, 90):
        kept = {(r.a, r.b) for r in shingle_join._may_link(pairs, nodes, percent).collect()}
        linked = {(a, b) for a in sets for b in sets if a < b
                  and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))}
        assert linked <= kept
        assert percent == 5 or (0, 512) not in kept


def test_scores_do_not_depend_on_how_ngrams_are_parted(spark, monkeypatch):
    rng = random.Random(7)
    texts = [(i, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(40)))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    found = []
    for parts in (1, 5):
        monkeypatch.setattr(interpolated_lm, "PARTS", parts)
        found.append(sorted(map(tuple, interpolated_lm.score_texts(docs, F.col("doc_id") % 4 != 0).collect())))
    assert found[0] == found[1] and len(found[0]) == 200
