"""Text operators against brute force, round trips and held-out accuracy.

All texts, insults, pages and chat turns here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from haulwise.llm import (chat, decontamination, exact_dedup, html_extraction, interpolated_lm, language_id, packing, quality,
                          shingle_join, toxicity)
from haulwise.llm import tokens
from haulwise.llm.words import find_words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
DOCS = "doc_id bigint, text string, lang string, node string, part string"
ODD = [None, "", " ", "\n\t", "a", "A  b", "a b", "a\nb", "é ü\n  x", "word " * 30_000]


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for base in out[:25]:
        for edits in (0, 1, 3, 12):
            copy = base.split(" ")
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out + ODD + ODD[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as a table with extra columns, some named like inner ones."""
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], DOCS)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_words_have_equal_keys_only_if_equal(texts):
    filled = [t or "" for t in texts]
    found = find_words(pa.array(filled))
    expected = [split(t) for t in filled]
    assert np.diff(found.first).tolist() == [len(w) for w in expected]
    pairs = set(zip(found.keys.tolist(), (w for ws in expected for w in ws)))
    assert len(pairs) == len({k for k, _ in pairs}) == len({w for _, w in pairs})


@pytest.mark.parametrize("run_rows", [1000, 2])
def test_copies(docs, texts, run_rows):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.find_copies(docs, run_rows).collect()} == expected
    assert exact_dedup.drop_copies(docs).count() == len(groups)


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (3, "a"), (None, "a"), (None, "c"), (None, "c")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a"), (3, "b"), (None, "c")]


def test_repeated_rows_link_with_nothing_else(spark):
    words = [f"w{k}" for k in range(8000)]
    # The second text shares three quarters of the first one's shingles.
    rows = [(1, " ".join(words)), (1, " ".join(words)), (2, " ".join([*words[:6000], *(f"x{k}" for k in range(2000))]))]
    found = shingle_join.link_similar(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 2)]


def test_similar_documents(docs, texts):
    sets = []
    for t in texts:
        w = split(t)
        sets.append({tuple(w[k:k + 4]) for k in range(len(w) - 3)} if len(w) >= 4 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    find = lambda x: x if root[x] == x else find(root[x])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    expected = {(i, len(s), find(i)) for i, s in enumerate(sets)}
    assert {tuple(r) for r in shingle_join.link_similar(docs).collect()} == expected


def test_pipeline_drops_near_copies_from_four_fifths_on(spark):
    words = [f"w{k}" for k in range(14)]
    # Alike in 9 of 11 shingles of five words, and in 10 of 12 of four.
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, "something else")]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    assert {r.doc_id for r in kept.collect()} == {1, 3}


@pytest.mark.parametrize("percent", [80, 85])
def test_sets_above_the_threshold_share_a_segment(percent):
    rng = np.random.default_rng(1)
    for size in [*range(2, 60), 100, 300, 1000]:
        a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
        for gone in range(0, size + 1):
            b = np.sort(np.concatenate([a[gone:], rng.integers(0, 2**64, gone // 2, dtype=np.uint64)]))
            shared, union = size - gone, size + gone // 2
            if gone and 100 * shared >= percent * union:
                assert np.intersect1d(shingle_join.segment_keys(a, percent), shingle_join.segment_keys(b, percent)).size


def test_language_model(docs, texts):
    rows = interpolated_lm.score_texts(docs, F.col("doc_id") % 3 > 0).collect()
    counts = collections.Counter(w for i, t in enumerate(texts) if i % 3 for w in [*split(t), "\0"])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        tokens = [*split(texts[r.doc_id]), "\0"]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    held = [r for r in rows if not r.learned]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_knows_two_words_of_context(spark):
    # The last word follows from the two before it together, but from neither alone.
    seen, unseen = ["a x p", "a y q", "b x q", "b y p"], ["a x q", "a y p", "b x p", "b y q"]
    rows = [(i, seen[i % 4]) for i in range(200)] + [(1000 + i, t) for i, t in enumerate(seen + unseen)]
    scored = interpolated_lm.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 1000)
    score = {r.doc_id - 1000: r.score for r in scored.where("NOT learned").collect()}
    assert min(score[i] for i in range(4)) > max(score[i] for i in range(4, 8)) + 0.5


def test_counts_survive_packing():
    for counts in ([], [0], [1, 255, 256, 2**40]):
        assert interpolated_lm.unpack(interpolated_lm.pack(np.array(counts, np.int64))).tolist() == counts


def test_benchmark_matches(spark, docs, texts):
    items = [("a", " ".join(texts[0].split()[:40])), ("b", texts[1]), ("b", texts[1]), ("short", "A!b"), ("none", "!?"), (None, None)]
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    got = decontamination.find_matches(docs, spark.createDataFrame(items, "item_id string, text string"))
    for r in got.withColumn("n_hit", decontamination.words_hit()).collect():
        words, hit, names = word.findall(lower(texts[r.doc_id])), set(), set()
        for name, text in items:
            item = word.findall(lower(text))
            n = min(10, len(item))
            for a in range(len(item) - n + 1 if item else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == item[a:a + n]:
                        hit |= set(range(b, b + n))
                        names.add(name)
        assert (r.n_words, r.n_hit, {m.item_id for m in r.matches}) == (len(words), len(hit), names)


def test_token_ids_are_the_tokenizers():
    odd = [t or "" for t in ODD] + ["  a  b\n\n c \t", "\n", "it's <|endoftext|>  12,3 ", "a\r\n  b"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids, first = tokens.byte_level(TOKENIZER).encode(pa.array(odd))
    for k, text in enumerate(odd):
        assert ids[first[k]:first[k + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing(docs, texts):
    rows = packing.pack(packing.cut(docs, TOKENIZER, capacity=100, with_ids=True), capacity=100)
    sequences = {r.sequence_id: r for r in packing.assemble(rows).collect()}
    rows = rows.collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    assert sum(len(s.ids) for s in sequences.values()) == sum(r.length for r in rows)
    for r in rows:
        assert sequences[r.sequence_id].ids[r.offset:r.offset + r.length] == r.ids and len(sequences[r.sequence_id].ids) <= 100
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 100 + 1


def test_main_text(spark):
    page = ("<title>t</title><nav><a href=x>Menu</a></nav><div class='post-{0}'><h1>A &amp; B</h1><p>One two<br>three <p>four"
            "<div class=ad>Buy</div><script>'</p>'</script></div><div id=comments>No!</div><footer>(c)</footer>")
    rows = [(i, f"https://u:p@Site.example:80/{i}", page.format(i)) for i in range(5)] + [(8, None, None), (9, "odd", "")]
    got = {r.page_id: r.text for r in html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(5), "A & B\n\nOne two three\n\nfour"), 8: "", 9: ""}


@pytest.mark.parametrize("page", [
    "<html class=nav-fixed><body class='home has-sidebar'><p>Text</p><div class=sidebar>No</div>",
    "<main id=menu><article class='post comments-open'><p>Text</p><div class='comments'>No</div></article></main>",
    "<div class='content with-sidebar comments_closed'><p>Text</p><div class='left-sidebar'>No</div></div>"])
def test_names_of_the_whole_page_and_its_states_hide_nothing(page):
    assert [text for _, text, _ in html_extraction.blocks(page)] == ["Text"]


@pytest.mark.parametrize("page, text", [
    ("<p>One <img alt='a > b' src=x> two</p>", ["One two"]),
    ('<p title=it\'s>don\'t</p><p data-x="</p>">b', ["don't", "b"]),
    ("<p>One <svg viewBox='0 0 1 1' /> two</p><p>Three", ["One two", "Three"]),
    ("<p>One <svg><path d=x /></svg> two</p><p>Three", ["One two", "Three"]),
    ("<div class='market-share'><p>One</div><div class=related-work-section><p>Two</div><div class='related-posts'>No</div><div class='x social-share'>No</div>", ["One", "Two"]),
    ("<header><p>Site</header><article><header><h1>Title</h1></header><p>One</article><div class=site-header>No</div>", ["Title", "One"])])
def test_markup_and_names_that_look_like_others(page, text):
    assert [found for _, found, _ in html_extraction.blocks(page)] == text


def test_numbers_and_fractions_are_no_letters():
    assert [language_id.has_letter(t) for t in ("½ ² Ⅷ", "12_3", "", "½ a", "中")] == [False, False, False, True, True]


@pytest.mark.parametrize("page, expected", [
    ("<article><h1>Title {0}</h1><p>Lead {0}<div class=body><p>{1}</div><section><p>End {0}</section></article>", "Title {0}|Lead {0}|{1}|End {0}"),
    ("<div class=text><p>Before {0}<ul><li>{1}<li>{1}</ul><p>After {0}</div>", "Before {0}|{1}|{1}|After {0}"),
    ("<main><p>Before {0}<table><tr><td>{1}</td></tr></table><p>After {0}</main>", "Before {0}|{1}|After {0}")])
def test_main_text_has_what_lies_around_its_largest_part(spark, page, expected):
    around = "<body><div class=top><a href=/>Home</a> <a href=/all>All pages</a></div>{}<div class=legal>All rights reserved</div>"
    rows = [(i, "http://a.example/", around.format(page.format(i, f"long text {i} " * 30))) for i in range(4)]
    got = html_extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(got) == 4
    for r in got:
        assert r.text.split("\n\n") == expected.format(r.page_id, ("long text %d " % r.page_id * 30).strip()).split("|")


@pytest.mark.parametrize("budget", [60, 1024])
def test_chat_round_trip(spark, budget):
    marks = "\\b\\### user: </turn>\n <x> \\"
    rows = [(c, t, r, f"{marks} {t} " * (t % 5)) for c in range(3) for t, r in enumerate(["system", *["user", "assistant"] * 12])]
    rows += [(7, 0, None, None), (7, 0, "a: b", "x"), (7, 0, "a: b", "x"), (8, None, "assistant", "")]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), budget, budget // 5)
    said = collections.defaultdict(list)
    for c, t, r, x in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2] or "", r[3] or "")):
        said[c].append((r or "", x or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat.digests(windows).collect():
        loss = "".join(x for role, x in said[r.conv_id] if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(said[r.conv_id]), digest("".join(f"{a}\n{b}\n" for a, b in said[r.conv_id])))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))
    if budget == 60:
        assert windows.where("conv_id = 0 AND text NOT LIKE '### system%'").isEmpty()


@pytest.fixture(scope="module")
def labelled(spark):
    """Two invented languages, insults with inserted characters, and junk."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        lang = rng.choice(["xa", "yo"])
        words = ["".join(rng.choices("abcmna" if lang == "xa" else "opqruo", k=rng.randint(2, 7))) for _ in range(40)]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            for k in range(3):
                words[k * 9] = rng.choice(["zwick", "zw.ick", "zwi-ck", "zwickle"])
        rows.append((i, (" " if good else " ## ").join(words), lang, "good" if good else "bad", int(toxic), int(good)))
    rows += [(1000, None, None, None, None, None), (1001, "", "xa", None, None, None), (1002, "12 34", "xa", None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, toxic int, quality int").cache()


def test_classifiers_on_held_out_texts(labelled):
    truth = {r.doc_id: r for r in labelled.collect()}
    rule, docs, labels = F.col("doc_id") % 2 == 0, labelled.drop("toxic", "quality"), labelled.select("doc_id", "toxic", "quality")
    share = lambda rows, right: np.mean([right(r, truth[r.doc_id]) for r in rows if r.doc_id % 2 and r.doc_id < 1000])
    assert share(toxicity.score_texts(docs, labels, F.col("doc_id") % 3 != 1).collect(), lambda r, t: (r.score >= 0.7) == t.toxic) > 0.9
    assert share(quality.judge_documents(docs, labels, rule).collect(), lambda r, t: (r.score >= 0.5) == t.quality) > 0.9
    found = language_id.identify(docs, rule).collect()
    assert share(found, lambda r, t: r.lang_pred == t.lang) > 0.95
    assert {r.lang_pred for r in found if r.doc_id >= 1000} == {"und"}


def test_mixed_text_changes_language():
    rng = random.Random(2)
    say = lambda letters: ["".join(rng.choices(letters, k=5)) for _ in range(20)]
    field = language_id.learn([(" ".join(say(letters)), name) for letters, name in (("abcd", "xa"), ("opqr", "yo")) for _ in range(30)])
    words = say("abcd") + say("opqr")
    p = language_id.label_texts(field.evidence(words), np.array([0, len(words)]), field)
    assert (p.argmax(1) == np.repeat([0, 1], 20)).mean() > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    rule = F.lit(True)
    for df in (exact_dedup.find_copies(docs), shingle_join.link_similar(docs), interpolated_lm.score_texts(docs, rule),
               decontamination.find_matches(docs, docs.selectExpr("doc_id item_id", "text")), packing.pack(packing.cut(docs, TOKENIZER)),
               toxicity.score_texts(docs, labels, rule), quality.judge_documents(docs, labels, rule), language_id.identify(docs, rule),
               html_extraction.extract_text(docs.selectExpr("doc_id page_id", "text url", "text html")),
               chat.format_windows(docs.selectExpr("doc_id conv_id", "doc_id turn", "lang role", "text"))):
        assert df.count() == 0
