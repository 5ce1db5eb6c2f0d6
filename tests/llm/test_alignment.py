"""Alignment of two tokenizers against both of them run on whole texts. All texts are made up."""

import collections
import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulwise.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "a", "a ", "  a\n\n b\r\n  c", "▁", "one ▁ two", "<|endoftext|> </s>", "é中文\U0001f600 　x", "x" * 500]


def texts():
    rng = random.Random(7)
    words = ["the", "Transport,", "überfällig", "x=1;", "naïve", "\U0001f69b", "kilometre", "don't", "(2024)", "  ", "\n"]
    words += ["".join(rng.choices("abcdefgh", k=rng.randint(1, 12))) for _ in range(60)]
    return [" ".join(rng.choices(words, k=n)) for n in (3, 10, 40, 200, 200, 900)] * 2 + ODD + [" ".join(words) + " ▁ " + " ".join(words)]


def expected(rows):
    """Groups and links of each text from the byte ends of all its tokens."""
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    spell = {c: bytes([k]) for k, c in alignment_letters().items()}
    groups, links = [], []
    for text in rows:
        found = [(i, b"".join(spell[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        other = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(x for _, x in side) != whole for side in (found, other)):
            groups.append(None)
            links.append([])
            continue
        ends = []
        for side in (found, other):
            at, out = 0, {}
            for i, x in side:
                at += len(x)
                out[at] = i
            ends.append(out)
        cuts = sorted(ends[0].keys() & ends[1].keys())
        links.append([(ends[0][c], ends[1][c]) for c in cuts])
        groups.append([[[i for e, i in side.items() if low < e <= high] for side in ends] for low, high in zip([0, *cuts], cuts)])
    return groups, links


def alignment_letters():
    shown = [c for c in range(256) if chr(c).isprintable() and c not in (0x20, 0xA0, 0xAD)]
    hidden = [c for c in range(256) if c not in shown]
    return {c: chr(c) for c in shown} | {c: chr(256 + k) for k, c in enumerate(hidden)}


@pytest.mark.parametrize("range_bytes", [1 << 16, 100, 7])
def test_alignment_equals_that_of_whole_texts(spark, range_bytes):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(rows)], "doc_id bigint, text string, row string, place string")
    groups, links = expected(rows)
    count = collections.Counter(link for found in links for link in found)
    most = collections.defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    got = {r.doc_id: r for r in alignment.align(docs, BYTES, PIECES, range_bytes, with_groups=True).collect()}
    assert len(got) == len(rows)
    for i, found in enumerate(groups):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in found or [])
        sizes = [sum(len(g[k]) for g in found or []) for k in (0, 1)]
        r = got[i]
        assert r.groups == text, rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (*sizes, len(found or []), len(links[i]))
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links[i]), sum(count[x] for x in links[i]))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")


def test_composition_is_associative():
    part = lambda k, closed: {"row": 1, "place": k, "closes": k, "closed": closed, "head_a": f"{k}1", "head_b": f"{k}2" * (k % 2),
                              "tail_a": f"{k}3" * closed, "tail_b": "", "groups": None}
    parts = [part(k, closed) for k, closed in enumerate([False, True, False, False, True, True, False])]
    whole, made = alignment.compose(parts)
    for cut in range(1, len(parts)):
        (left, a), (right, b) = alignment.compose(parts[:cut]), alignment.compose(parts[cut:])
        both, c = alignment.compose([left, right])
        key = lambda g: g["place"]
        assert both == whole and sorted(a + b + c, key=key) == sorted(made, key=key)


def test_nothing_to_align(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id bigint, text string"), BYTES, PIECES).count() == 0
    rows = [(1, "same text"), (1, "same text"), (None, "same text")]
    got = alignment.align(spark.createDataFrame(rows, "doc_id bigint, text string"), BYTES, PIECES).collect()
    assert sorted((str(r.doc_id), r.n_links, r.n_best, r.count_sum) for r in got) == [("1", 2, 2, 6), ("1", 2, 2, 6), ("None", 2, 2, 6)]
