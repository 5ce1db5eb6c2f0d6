"""Token ids of many texts, each distinct word encoded once per task.

Byte-level tokenizers of the GPT-2 kind split a text at white space before they
merge bytes: a word takes one blank before it along, and what is left of the
white space forms pieces of its own. So the ids of a text are those of its
pieces, and pieces repeat a lot. Texts with other than ASCII white space are
encoded whole. Sentencepiece models are cut before blanks.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulwise.llm.words import AS_IS, SPACE, find_words, span_keys, text_bytes

WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Pieces remembered at once, about 50 bytes each.
REMEMBERED = 400_000
# Pieces looked up, and new pieces encoded, at once.
LOOKED_UP, ENCODED = 200_000, 20_000
# Pieces encoded as lines of one text.
LINES = 50


class Encoder:
    """Encodes texts piece by piece and remembers the pieces it has seen.

    ``split`` finds the pieces of a string column that can be encoded on their
    own, ``encode`` gives the ids of a list of pieces, one after another, and how many
    each has, and ``spell`` the bytes of each id, if it is to be known whether ids spell
    their piece.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], split: Callable, spell: list[bytes] | None = None) -> None:
        self.encode_pieces, self.split, self.spell = encode, split, spell
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.exact = np.zeros(0, bool)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, keys: np.ndarray, found: Iterator[bytes]) -> None:
        """Encode pieces that are new; ``keys`` are sorted."""
        ids, lengths, exact = [self.ids], [np.zeros(0, np.int64)], []
        while some := list(islice(found, ENCODED)):
            new, sizes = self.encode_pieces([x.decode() for x in some])
            ids.append(new)
            lengths.append(sizes)
            flat, ends = new.tolist(), np.cumsum(sizes)
            same = not self.spell or self.spelled(flat) == b"".join(some)
            exact += [same or self.spelled(flat[e - n:e]) == x for e, n, x in zip(ends, sizes, some)]
        lengths = np.concatenate(lengths)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        at = np.searchsorted(self.keys, keys)
        self.ids = np.concatenate(ids)
        for name, new in (("keys", keys), ("starts", starts), ("lengths", lengths), ("exact", np.array(exact, bool))):
            setattr(self, name, np.insert(getattr(self, name), at, new))

    def spelled(self, ids: list[int]) -> bytes:
        return b"".join(map(self.spell.__getitem__, ids))

    def known(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        same = at < len(self.keys)
        same[same] = self.keys[at[same]] == keys[same]
        return same

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column without nulls, one after
        another, and where each text's ids begin (with the end added)."""
        return self.encode_exactly(texts)[:2]

    def encode_exactly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`encode`, and whether each text's ids spell it."""
        data, start, end, first = self.split(texts)
        keys = span_keys(data, start, end)
        ids, lengths, exact = [np.zeros(0, np.uint32)], np.zeros(len(keys), np.int64), np.ones(len(keys), bool)
        for i in range(0, len(keys), LOOKED_UP):
            part = slice(i, i + LOOKED_UP)
            some, one, place = np.unique(keys[part], return_index=True, return_inverse=True)
            new = ~self.known(some)
            if new.any() and len(self.keys) + new.sum() > REMEMBERED:
                self.forget()
                new[:] = True
            if new.any():
                spans = zip((start[part][one[new]]).tolist(), end[part][one[new]].tolist())
                self.learn(some[new], (data[a:b].tobytes() for a, b in spans))
            at = np.searchsorted(self.keys, some)[place]
            lengths[part], exact[part] = self.lengths[at], self.exact[at]
            before = np.cumsum(lengths[part]) - lengths[part]
            ids.append(self.ids[np.repeat(self.starts[at] - before, lengths[part]) + np.arange(lengths[part].sum())])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        wrong = np.concatenate([[0], np.cumsum(~exact)])
        return np.concatenate(ids), ends[first], np.diff(wrong[first]) == 0


def in_lines(encode: Callable[[list[str]], list[list[int]]]) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encode many pieces as lines of one text, which takes much less time than one by one.

    No token spans a line's end. Pieces that end in white space or have lines
    themselves are encoded alone.
    """
    line, = encode(["\nx\ny"])
    mark = next(i for i in line if line.count(i) == 2)

    def run(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        alone = np.array([x[-1:].isspace() or "\n" in x or "\r" in x for x in pieces], bool)
        lines = [x for x, single in zip(pieces, alone) if not single]
        texts = ["\n".join(["", *lines[i:i + LINES], ""]) for i in range(0, len(lines), LINES)]
        found = [np.array(ids, np.uint32) for ids in encode(texts)] + [np.array(ids, np.uint32) for ids in encode([x for x, single in zip(pieces, alone) if single])]
        sizes = [np.diff(np.flatnonzero(ids == mark)) - 1 for ids in found[:len(texts)]] + [np.array([len(ids) for ids in found[len(texts):]], np.int64)]
        flat = np.concatenate([np.zeros(0, np.uint32), *[ids[ids != mark] for ids in found[:len(texts)]], *found[len(texts):]])
        # Back to the order of the pieces.
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        sizes = np.concatenate(sizes).astype(np.int64)
        begins = np.empty_like(sizes)
        begins[order] = np.cumsum(sizes) - sizes
        sizes[order] = sizes.copy()
        return flat[np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())], sizes

    return run


def byte_level(path: str) -> Encoder:
    """The encoder of a byte-level tokenizer file. A text that spells out a control
    token is ordinary text. Tasks have one core each, so no threads are started."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spelled = {c: b for b, c in byte_letters().items()}
    spell = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        spell[i] = bytes(spelled[c] for c in token) if all(c in spelled for c in token) else token.encode()
    return Encoder(in_lines(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), pieces, spell)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    bytes stand for themselves, the others for letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def sentence_pieces(path: str) -> Encoder:
    """The encoder of a sentencepiece model that sets a blank before each text and
    has no piece with a blank after another character. Its texts start with that
    blank themselves."""
    model = SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spell = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(names)]
    blank = [model.piece_to_id("\u2581")]

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The model has no ids for an empty text, which here is a blank at a text's end.
        found = [ids or blank for ids in model.encode([t[1:] for t in texts], num_threads=1)]
        return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64)

    return Encoder(encode, blank_pieces, spell)


def blank_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`pieces`, but cut before each run of blanks only; each text starts with one."""
    data, offsets = text_bytes(texts)
    begins = data == 0x20
    begins[1:] &= data[:-1] != 0x20
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    return data, start, np.append(start, len(data))[1:], np.searchsorted(start, offsets)


def pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of the pieces that can be encoded on their own, in
    text order, and each text's first piece (with the end added)."""
    words = find_words(texts, SPACE, AS_IS)
    data = words.data
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    n, text = len(words.start), np.repeat(np.arange(len(texts)), np.diff(words.first))
    before = np.concatenate([[0], words.end[:-1]])[:n]
    heads = words.first[:-1][np.diff(words.first) > 0]
    before[heads] = offsets[text[heads]]
    gap = words.start - before
    blank = (gap > 0) & (data[words.start - 1] == 0x20) if n else np.zeros(0, bool)
    start = words.start - blank
    # White space before a word: all but its last character, then that one if
    # it isn't the blank that goes with the word.
    many, last = gap > 1, (gap > 0) & ~blank
    rest_end = np.where(words.first[1:] > words.first[:-1], words.end[np.maximum(words.first[1:], 1) - 1] if n else 0, offsets[:-1])
    rest = rest_end < offsets[1:]
    starts = np.concatenate([start, before[many], words.start[last] - 1, rest_end[rest]])
    ends = np.concatenate([words.end, words.start[many] - 1, words.start[last], offsets[1:][rest]])
    odd = np.flatnonzero(pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False))
    if len(odd):
        owner = np.searchsorted(offsets, starts, side="right") - 1
        keep = ~np.isin(owner, odd)
        starts, ends = np.concatenate([starts[keep], offsets[odd]]), np.concatenate([ends[keep], offsets[odd + 1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    return data, starts, ends, np.searchsorted(starts, offsets)
