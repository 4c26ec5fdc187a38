"""Tokens and date phrases of a sentence, with code-point offsets.

A token is a run of letters, digits or underscores, or one other non-space
character. Date phrases are found case-insensitively on whole tokens, taking
the leftmost and then longest match (POSIX rules), so "the 18th century" wins
over "18th century". The scan is the text pipeline's only Python step. It works
on Arrow batches and also lists the word runs that may be place names;
everything else (place matching, overlap resolution, pairing) is Spark joins and
array functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.functions.years import MONTHS, ORDINAL_WORDS

_W = r"[\p{L}\p{N}_]"
# One token: a run of letters, digits and underscores, or one other non-space
# character. The same pattern serves Python and Java regular expressions.
TOKEN_PATTERN = rf"{_W}+|[^\s\p{{L}}\p{{N}}_]"
TOKEN_RE = regex.compile(TOKEN_PATTERN)

_NUM = r"(?:\d{1,3}(?:,\d{3})+|\d+)"
_ERA = r"(?:AD|CE|BCE|BC)"
_ORD = rf"(?:\d+(?:st|nd|rd|th)|{'|'.join(sorted(ORDINAL_WORDS, key=len, reverse=True))})"
_MONTH = "|".join(MONTHS)
_FORMS = [
    rf"{_NUM}\s+{_ERA}",
    rf"AD\s+{_NUM}",
    rf"{_ORD}\s+(?:century|millennium)(?:\s+{_ERA})?",
    rf"{_NUM}\s*-\s*{_NUM}(?:\s+{_ERA})?",
    rf"{_NUM}\s+to\s+{_NUM}(?:\s+{_ERA})?",
    rf"{_NUM}\s+years\s+(?:ago|old)",
    rf"(?:\d{{1,2}}\s+)?(?:{_MONTH})\s+\d{{4}}",
    r"[+-]?\d{4,}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)?",
    r"\d{3,4}",
    r"today",
    r"modern\s+day",
]
DATE_RE = regex.compile(
    rf"(?<!{_W})(?:(?:the|about|circa)\s+|c\.\s*)?(?:{'|'.join(_FORMS)})(?!{_W})",
    regex.IGNORECASE | regex.POSIX,
)
# Every date phrase has a number or one of these words among its first tokens:
# a number at the latest in "c. May 1850", a word in "c. twenty-first century".
_DATE_WORD_RE = regex.compile(r"today|modern|century|millennium", regex.IGNORECASE)
_NUMBER_LEAD = 3
_WORD_LEAD = max(len(TOKEN_RE.findall(f"c. {word}")) for word in ORDINAL_WORDS)
_DATE_LETTERS = frozenset("+-" + "".join(
    word[0].lower() for word in ("the", "about", "circa", "AD", "today", "modern", *MONTHS, *ORDINAL_WORDS)))

#: Kinds of scanned items.
DATE, RUN = 0, 1
_ITEMS = "array<struct<kind int, ts int, te int, cs int, ce int>>"

# Characters scanned at once; a longer text is scanned alone.
_CHUNK = 1 << 20
_SLOT_BITS = 24
_BASE, _MIX = 0x5851F42D4C957F2D, 0x9E3779B97F4A7C15


def tokenize(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` code-point offsets of each token."""
    return [m.span() for m in TOKEN_RE.finditer(text)]


@cache
def _char_kinds() -> np.ndarray:
    """Per code point: 0 white space, 1 part of a word, 2 a token of its own, 3 a digit in a word."""
    kinds = np.full(0x110000, 2, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((0, r"\s+"), (1, rf"{_W}+"), (3, r"\d+")):
        for m in regex.finditer(pattern, every):
            kinds[m.start():m.end()] = kind
    return kinds


def _chunks(texts: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """The texts joined, each ended by a NUL, in pieces of bounded size, with the texts' starts and the end.

    No date phrase holds a NUL, so none is found across two texts.
    """
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text or "")
        size += len(held[-1]) + 1
        if size >= _CHUNK:
            yield "\0".join(held) + "\0", np.cumsum([0, *(len(t) + 1 for t in held)])
            held, size = [], 0
    yield "\0".join([*held, ""]), np.cumsum([0, *(len(t) + 1 for t in held)])


def _run_slots(codes: np.ndarray):
    """A function giving a slot below 2**24 for runs ``codes[start:end]``; equal runs share it."""
    def powers(base: int) -> np.ndarray:
        factors = np.full(len(codes) + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers(_BASE)[:-1], dtype=np.uint64)])
    shifts = powers(pow(_BASE, -1, 1 << 64)) * np.uint64(_MIX)
    return lambda start, end: ((sums[end] - sums[start]) * shifts[start]) >> np.uint64(64 - _SLOT_BITS)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _dates(text: str, starts: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
    """Date phrases of ``text``, whose tokens begin at ``starts``; ``numbers`` are the tokens that begin with a digit."""
    words = np.searchsorted(starts, [m.start() for m in _DATE_WORD_RE.finditer(text)])
    near = np.unique(np.concatenate([(at[:, None] - np.arange(lead + 1)).ravel()
                                     for at, lead in ((numbers, _NUMBER_LEAD), (words, _WORD_LEAD))]))
    end = 0
    for start in starts[near[(near >= 0) & (near < len(starts))]].tolist():
        first = text[start].casefold()
        if start >= end and (first in _DATE_LETTERS or first.isdecimal()) and (date := DATE_RE.match(text, start)):
            end = date.end()
            yield start, end


def _scan(text: str, first: np.ndarray, longest: int, slots: np.ndarray | None) -> pa.Array:
    """Dates and possible names of joined texts that start at ``first`` (its last entry: the end)."""
    codes = _codes(text)
    kinds = _char_kinds()[codes]
    kinds[first[1:] - 1] = 0
    word, single = np.concatenate([[False], kinds & 1 == 1, [False]]), kinds == 2
    starts = np.flatnonzero(single | (word[1:-1] & ~word[:-2]))
    ends = np.flatnonzero(single | (word[1:-1] & ~word[2:])) + 1
    owner = np.searchsorted(first, starts, "right")

    spans = np.array([*_dates(text, starts, np.flatnonzero(kinds[starts] == 3))], np.int64).reshape(-1, 2)
    found = [(np.full(len(spans), DATE), np.searchsorted(starts, spans[:, 0]),
              np.searchsorted(ends, spans[:, 1]) + 1, spans[:, 0], spans[:, 1])]
    if slots is not None and len(starts):
        slot_of = _run_slots(codes)
        for n in range(1, min(longest, len(starts)) + 1):
            last = len(starts) - n + 1
            slot = slot_of(starts[:last], ends[n - 1:])
            named = (slots[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1
            at = np.flatnonzero((named == 1) & (owner[:last] == owner[n - 1:]))
            found.append((np.full(len(at), RUN), at, at + n, starts[at], ends[at + n - 1]))

    kind, ts, te, cs, ce = (np.concatenate(x) for x in zip(*found))
    row = np.searchsorted(first, cs, "right") - 1
    order = np.argsort(row, kind="stable")
    row, begin, token = row[order], first[row[order]], np.searchsorted(starts, first)[row[order]]
    fields = {"kind": kind[order], "ts": ts[order] - token, "te": te[order] - token,
              "cs": cs[order] - begin, "ce": ce[order] - begin}
    items = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in fields.values()], [*fields])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(first))).astype(np.int32)), items)


def scan_text(text: Column, longest: int = 0, slots: bytes | None = None) -> Column:
    """Date phrases of ``text`` and its runs of up to ``longest`` tokens that may be names.

    ``slots`` comes from ``name_slots``: no run that is a name is left out, and
    few others are listed. Items have a kind, token offsets ``ts`` and ``te`` and
    character offsets ``cs`` and ``ce``; dates come first, in text order.
    """
    def scan(texts: pa.Array) -> pa.Array:
        table = None if slots is None else np.frombuffer(slots, np.uint8)
        return pa.concat_arrays([_scan(*chunk, longest, table) for chunk in _chunks(texts)])

    return F.arrow_udf(scan, _ITEMS)(text)


def name_slots(names: DataFrame, name: str) -> bytes:
    """A bitmap of 2 MB, whatever the number of names, with the slot of every name set."""
    def slots(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(_run_slots(_codes(text))(first[:-1], first[1:] - 1).astype(np.int64))
                                 for text, first in _chunks(texts)])

    # Spark's bitmaps count from 1.
    slot = names.select((F.arrow_udf(slots, "bigint")(F.col(name)) + 1).alias("slot"))
    parts = slot.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    table = bytearray(1 << (_SLOT_BITS - 3))
    for part in parts:
        start = (part["part"] - 1) * len(part["bits"])
        table[start:start + len(part["bits"])] = part["bits"]
    return bytes(table)
