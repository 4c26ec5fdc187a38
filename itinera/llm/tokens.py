"""Fast exact token ids from a byte-level BPE file of the ``tokenizers`` library.

A byte-level BPE first cuts a text before each space that follows a word and
then works on every cut by itself. Each distinct cut is therefore encoded once
per Python worker and remembered, and a text's ids are the joined ids of its
cuts. The result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: Distinct text cuts a worker remembers before it starts afresh; it bounds
#: memory (about 200 bytes each) and has no effect on results.
MEMO_ENTRIES = 1_000_000

_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_SPACE_RUN = re.compile(r"\s ")
_LINE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
_MARKS = ".,;:!?%&*$#|()[]{}\"-_/\\=+<>@~^`"


def default_tokenizer() -> str:
    """The 50k byte-level BPE in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _Memo(dict):
    """Little-endian 32-bit ids of each cut, encoded on first use."""

    def __init__(self, encode, encode_word, line_starts: dict | None):
        super().__init__()
        self._encode = encode
        self._encode_word = encode_word
        self._line_starts = line_starts

    def __missing__(self, cut: str) -> bytes:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if cut.isalpha():
            packed = self._encode_word(cut)
        elif (word := cut.rstrip(_MARKS)).isalpha():
            # Letters and the marks after them are always separate tokens.
            starts = self if self._line_starts is None else self._line_starts
            return self[word] + starts[cut[len(word):]]
        elif len(lines := _LINE_BREAK.split(cut)) > 1:
            # A single line break between two words is a token of its own.
            starts = self if self._line_starts is None else self._line_starts
            return starts["\n"].join([self[lines[0]], *map(starts.__getitem__, lines[1:])])
        else:
            packed = self._encode(cut)
        if len(cut) <= 64:
            self[cut] = packed
        return packed


class TextEncoder:
    """Turns texts into packed token ids; a special token written in a text gets its own id."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        model, symbols = tokenizer.model, _byte_symbols()

        def pack(ids: list[int]) -> bytes:
            return array("I", ids).tobytes()

        def encode(text: str) -> bytes:
            return pack(tokenizer.encode(text, add_special_tokens=False).ids)

        def encode_word(text: str) -> bytes:
            mapped = "".join(map(symbols.__getitem__, text.encode()))
            return pack([token.id for token in model.tokenize(mapped)])

        self._starts = _Memo(encode, encode_word, None)
        self._after_space = _Memo(lambda cut: encode(" " + cut),
                                  lambda cut: encode_word(" " + cut), self._starts)

    def packed(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; null is empty."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            # White space before a space belongs to the same run.
            return b"".join(map(self._starts.__getitem__, _BEFORE_SPACE.split(text)))
        first, *rest = text.split(" ")
        head = self._starts[first] if first else b""
        return head + b"".join(map(self._after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TextEncoder(path)
