"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``GRAM`` words is hashed. Of each ``WINDOW`` neighbouring hashes the
smallest is kept with its position, the rightmost of equal ones. So texts share a
hash wherever they share ``GRAM + WINDOW - 1`` words, and positions tell where.
Fingerprints are columns: expressions of SQL functions on a text column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 4
# Characters whose words are taken out at once.
PART_CHARS = 1 << 16
# Runs without white space, as in scripts that have none, count as words of so many characters.
WORD = r"[^\x20\x09-\x0D]{1,12}"
_LOW = 2**32 - 1


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words. Words are taken out of a part of the text at a time,
    so that a long one needs memory for its hashes only."""
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PART_CHARS}}}[^\x20\x09-\x0D]{{0,{PART_CHARS}}}"), F.lit(0))
    return F.flatten(F.transform(parts, lambda part: F.transform(F.regexp_extract_all(part, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))))


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept hashes of a text in text order, as an array of 64-bit numbers: 31 bits of
    hash, then 32 bits that hold ``2**32 - 1`` less the run's first word.

    A text with fewer words than ``gram`` is one run, one with fewer runs than
    ``window`` one window. Null texts and texts without words have an empty
    fingerprint. Equal texts have equal ones.
    """
    def runs(words: Column) -> Column:
        # Positions are reversed, so that the rightmost of equal hashes is the smallest number.
        found = F.transform(words, lambda word, i: F.shiftleft(
            F.xxhash64(word, *[F.get(words, i + k) for k in range(1, gram)]).bitwiseAND(F.lit(2**31 - 1)), 32) + (F.lit(_LOW) - i))
        return _whole(found, gram)

    def smallest(hashed: Column) -> Column:
        return _whole(F.transform(hashed, lambda x, i: F.least(x, *[F.get(hashed, i + k) for k in range(1, window)])), window)

    return F.array_distinct(let(let(word_hashes(F.coalesce(text, F.lit(""))), runs), smallest))


def _whole(values: Column, span: int) -> Column:
    """Without the values at the end whose span reaches beyond it, but for one if there are no others."""
    return let(values, lambda v: F.slice(v, F.lit(1), F.greatest(F.size(v) - (span - 1), F.least(F.size(v), F.lit(1)))))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int")))


def positions(fingerprint: Column) -> Column:
    """The first words of the kept runs, counted from 0."""
    return F.transform(fingerprint, lambda x: F.lit(_LOW) - x.bitwiseAND(F.lit(_LOW)))


def likeness(one: Column, other: Column) -> Column:
    """The share of hashes, of all in two arrays of :func:`hashes`, that are in both; 1 if there are none."""
    shared = F.size(F.array_intersect(one, other))
    return let(shared, lambda n: F.coalesce(n / F.nullif(F.size(one) + F.size(other) - n, F.lit(0)), F.lit(1.0)))


def written(found: Column) -> Column:
    """Hashes as text of eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 8, "0")), "")
