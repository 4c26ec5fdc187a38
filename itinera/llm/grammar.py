"""Re-Pair grammar compression of token ids, with access to any range.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again. Each pass replaces many pairs at once; a pair that meets another one in
the middle gives way to the one before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair is replaced when that saves more symbols than its rule takes.
LEAST_USES = 6
PASSES = 12
#: Passes end when one shortens the sequence by less than this share.
LEAST_GAIN = 0.01
_SLOTS_LOG2 = 18


def _alternate(at: np.ndarray) -> np.ndarray:
    """Every other position of each run of consecutive positions."""
    fresh = np.ones(len(at), bool)
    fresh[1:] = np.diff(at) != 1
    start = np.maximum.accumulate(np.where(fresh, at, 0))
    return at[(at - start) % 2 == 0]


@dataclass
class Grammar:
    """A sequence of symbols: ids below ``base``, and rules from ``base`` on."""

    base: int
    rules: np.ndarray  # the two symbols of each rule
    lengths: np.ndarray  # how many ids each rule stands for
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """The grammar of a sequence of unsigned 32-bit ids."""
        symbols = ids.astype(np.uint32)
        base = top = int(symbols.max()) + 1 if len(symbols) else 0
        rules = [np.empty((0, 2), np.uint32)]
        for turn in range(PASSES):
            if len(symbols) < 2 * LEAST_USES:
                break
            left, right = symbols[:-1], symbols[1:]
            slot = left * np.uint32(2654435761 + 2 * turn) + right * np.uint32(2246822519)
            slot = (slot ^ slot >> 15) * np.uint32(3266489917) >> (32 - _SLOTS_LOG2)
            # One pair stands for each slot; others there wait for a later pass.
            first = np.zeros(1 << _SLOTS_LOG2, np.int64)
            first[slot] = np.arange(len(slot))
            own = first[slot]
            at = np.flatnonzero((left[own] == left) & (right[own] == right))
            uses = np.bincount(slot[at], minlength=len(first))
            at = _alternate(at[uses[slot[at]] >= LEAST_USES])
            uses = np.bincount(slot[at], minlength=len(first))
            at = at[uses[slot[at]] >= LEAST_USES]
            if len(at) < LEAST_GAIN * len(symbols):
                break
            chosen = np.flatnonzero(uses >= LEAST_USES)
            number = np.zeros(len(first), np.uint32)
            number[chosen] = np.arange(top, top + len(chosen))
            rules.append(np.stack((left[first[chosen]], right[first[chosen]]), axis=1))
            top += len(chosen)
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            replaced = symbols.copy()
            replaced[at] = number[slot[at]]
            symbols = replaced[kept]
        made = np.concatenate(rules)
        return cls(base, made, cls._rule_lengths(base, rules), symbols)

    @staticmethod
    def _rule_lengths(base: int, rules: list[np.ndarray]) -> np.ndarray:
        lengths = np.empty(0, np.uint32)
        for added in rules:  # a rule uses only rules of earlier passes
            inner = added >= base
            sizes = np.ones(added.shape, np.uint32)
            sizes[inner] = lengths[added[inner] - base]
            lengths = np.concatenate((lengths, sizes.sum(axis=1, dtype=np.uint32)))
        return lengths

    def ends(self) -> np.ndarray:
        """Where each symbol's ids end in the original sequence."""
        sizes = np.ones(len(self.symbols), np.int64)
        inner = self.symbols >= self.base
        sizes[inner] = self.lengths[self.symbols[inner] - self.base]
        return np.cumsum(sizes)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols that touch them are expanded."""
        ends = self.ends()
        stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        skipped = int(ends[first - 1]) if first else 0
        out = self.symbols[first:last + 1]
        while (inner := out >= self.base).any():
            at = np.cumsum(1 + inner) - 1
            wide = np.empty(at[-1] + 1, np.uint32)
            wide[at[~inner]] = out[~inner]
            pairs = self.rules[out[inner] - self.base]
            wide[at[inner] - 1], wide[at[inner]] = pairs[:, 0], pairs[:, 1]
            out = wide
        return out[start - skipped:stop - skipped]
