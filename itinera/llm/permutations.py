"""Keyed one-to-one replacements that keep a value's format.

A value's replaceable characters form a number; a keyed permutation of all
numbers of that size gives another value of the same format. As it is one to
one, different values never share a surrogate, and as it is one single cycle,
no value keeps its own.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Callable
from functools import lru_cache

#: Characters that replace each other: kind by kind, so format and script stay.
ALPHABETS = (
    "0123456789", "aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ",
    "àáâãäåèéêëìíîïòóôõöùúûü", "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "çñßšžčćđłńřśźż",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_PLACE = {c: (letters, i) for letters in ALPHABETS for i, c in enumerate(letters)}
_ROUNDS = 6


@lru_cache(maxsize=1)
def _other_letters() -> dict[str, tuple[str, int]]:
    """The place of every letter outside ``ALPHABETS`` among those of its script and case."""
    groups = defaultdict(list)
    for c in map(chr, range(128, 0x32000)):
        if c.isalpha() and c not in _PLACE:
            # Variants of other letters and those that change with their case stay among themselves.
            usual = unicodedata.normalize("NFKC", c) == c and c in (c.upper().lower(), c.lower().upper())
            groups[unicodedata.name(c, "").split(" ")[0], unicodedata.category(c), c > "\uffff", usual].append(c)
    return {c: (letters, i) for letters in map("".join, groups.values()) for i, c in enumerate(letters)}


def _place(c: str) -> tuple[str, int] | None:
    return _PLACE.get(c) or (_other_letters().get(c) if c > "\x7f" and c.isalpha() else None)


class Permutation:
    """A keyed permutation of the numbers below ``size``, in one cycle."""

    def __init__(self, key: bytes, size: int):
        self._size = size
        self._half = max(1, (size - 1).bit_length() + 1 >> 1)
        self._mask = (1 << self._half) - 1
        self._key = hashlib.blake2b(key + str(size).encode(), digest_size=32).digest()

    def _round(self, turn: int, value: int) -> int:
        data = turn.to_bytes(1, "little") + value.to_bytes(self._half + 7 >> 3, "little")
        out = b""
        while len(out) * 8 < self._half:
            out += hashlib.blake2b(data + bytes([len(out) & 255]), key=self._key).digest()
        return int.from_bytes(out, "little") & self._mask

    def _mix(self, value: int, turns) -> int:
        while True:  # the network may leave the range; it comes back on the same cycle
            left, right = value >> self._half, value & self._mask
            for turn in turns:
                left, right = right, left ^ self._round(turn, right)
            value = right << self._half | left
            if value < self._size:
                return value

    def next(self, value: int) -> int:
        """The number that replaces ``value``."""
        mixed = self._mix(value, range(_ROUNDS))
        return self._mix((mixed + 1) % self._size, range(_ROUNDS - 1, -1, -1))


def replace_value(value: str, key: bytes, same: Callable[[str], object] = lambda _: None) -> str:
    """Another value of the same format for which ``same`` gives the same result.

    Characters that are neither letters nor digits stay. The same key and value always give
    the same surrogate.
    """
    places = [_place(c) for c in value]
    number = 0
    radix = 1
    for place in places:
        if place:
            number += place[1] * radix
            radix *= len(place[0])
    if radix == 1:
        return value
    shape = "".join(place[0][0] if place else c for place, c in zip(places, value))
    order, wanted = Permutation(key + shape.encode(), radix), same(value)
    while True:
        number = order.next(number)
        rest, out = number, []
        for place, c in zip(places, value):
            if place:
                rest, at = divmod(rest, len(place[0]))
                c = place[0][at]
            out.append(c)
        if same(made := "".join(out)) == wanted:
            return made
