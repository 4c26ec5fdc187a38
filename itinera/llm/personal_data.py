"""Replace personal data by surrogates that keep its type and format.

Detected values (addresses, numbers, secrets, names after a title) get keyed
surrogates: the same value always gets the same one, also in another document,
and different values get different ones. Names keep gender and script, card
numbers their check digit, network addresses their validity.
"""

from __future__ import annotations

import re
import secrets
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from itinera.llm.batches import add_columns
from itinera.llm.permutations import Permutation, replace_value

#: Given names that stand for each other, by gender and script.
GIVEN_NAMES = (
    "Anna Clara Elena Emma Julia Laura Lucia Maria Marie Martha Nina Paula Sarah Sofia Vera".split(),
    "Adam Carlos Daniel David Felix Hans James Jean John Louis Lucas Martin Paul Peter Thomas".split(),
    "Анна Вера Елена Ирина Мария Нина Ольга Татьяна".split(),
    "Алексей Борис Виктор Иван Михаил Николай Олег Сергей".split(),
)

_LISTED = frozenset(name for names in GIVEN_NAMES for name in names)

_NAME = r"[^\W\d_a-zà-öø-ÿа-яё][^\W\d_]+(?:-[^\W\d_]+)?"
#: One group per type; earlier ones win.
PATTERN = re.compile(
    r"""-----BEGIN[ ](?:[A-Z0-9]{1,20}[ ]){0,4}PRIVATE[ ]KEY-----(?P<key_block>(?:[^-]|-(?!----))++)(?=-----END[ ])
    |\b(?i:api[_-]?key|access[_-]?key|auth[_-]?token|token|secret|password|passwd|pwd)["']?\s{0,3}[:=]\s{0,3}["']?(?P<secret>[^\s"']{6,})
    |(?P<access_key>\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_\w{30,}|\bsk-[\w-]{20,}|eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+)
    |(?P<email>[\w.%+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8})
    |(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
    |(?P<account>\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){3,7}(?:[ ]?[A-Z0-9]{1,3})?\b)
    |(?P<card>(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-]))
    |(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
    |(?P<phone>(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\w)|\(\d{3}\)[ ]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-]))
    |\b(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Señora?|Sra?|Господин|Госпожа)\b\.?[ ](?P<name>""" + _NAME.replace("#", r"\#") + r"(?:[ ]" + _NAME + r"){0,2})",
    re.VERBOSE | re.DOTALL)


#: Characters of a long value that get their surrogate together.
_PIECE = 256


def _valid_card(value: str) -> bool:
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str):
        self._key = key.encode()
        self.of = lru_cache(100_000)(self._of)

    def _of(self, kind: str, value: str) -> str:
        key = self._key + kind.encode()
        if kind == "name":
            return re.sub(r"[^\W\d_]+", lambda m: self._name(m[0]), value)
        if kind == "address" and all(int(part) < 256 for part in value.split(".")):
            number = int.from_bytes(bytes(map(int, value.split("."))), "big")
            return ".".join(map(str, Permutation(key, 1 << 32).next(number).to_bytes(4, "big")))
        if kind == "email":  # letter case doesn't tell addresses apart; the last label stays
            head, dot, last = value.lower().rpartition(".")
            made = replace_value(head, key) + dot + last
            return made.upper() if value.isupper() else made
        if kind in ("card", "social", "phone", "account"):
            # Separators don't tell numbers apart: only the bare number is replaced.
            bare = re.sub(r"[^0-9A-Z]", "", value)
            made = iter(replace_value(bare, key, _valid_card if kind == "card" else lambda _: None))
            return re.sub(r"[0-9A-Z]", lambda _: next(made), value)
        # Each piece has a permutation of its own, so different values stay different.
        return "".join(replace_value(value[at:at + _PIECE], key + (b"%d" % at if at else b""))
                       for at in range(0, len(value), _PIECE))

    def _name(self, part: str) -> str:
        if len(part) > 1 and part.isupper():  # a name in capitals is the same name
            return self._name(part.capitalize()).upper()
        for names in GIVEN_NAMES:
            if part in names:
                return names[Permutation(self._key + names[0].encode(), len(names)).next(names.index(part))]
        # The last letter often marks the gender of a name, so it stays in scripts
        # with upper and lower case. Listed names replace each other only, so no
        # other name may become one of them.
        last = part[-1]
        if len(part) == 1 or last.lower() == last.upper():
            return replace_value(part, self._key + b"name")
        return replace_value(part[:-1], self._key + b"name" + last.encode(), lambda head: head + last in _LISTED) + last

    def replace(self, text: str) -> tuple[str, int]:
        """``text`` with surrogates, and how many values were replaced."""
        found = [(m.lastgroup, *m.span(m.lastgroup)) for m in PATTERN.finditer(text)
                 if m.lastgroup != "card" or _valid_card(m["card"])]
        if not found:
            return text, 0
        # Other mentions of a name change too; shorter names could be common words.
        names = {name for kind, a, b in found if kind == "name" for name in re.findall(r"[^\W\d_]{3,}", text[a:b])}
        names |= {name.upper() for name in names} | {name.capitalize() for name in names if name.isupper()}
        again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names))) + r")\b") if names else None

        def between(a: int, b: int) -> str:
            return again.sub(lambda m: self.of("name", m[0]), text[a:b]) if again else text[a:b]

        out, count, at = [], 0, 0
        for kind, a, b in found:
            made = self.of(kind, text[a:b])
            count += made != text[a:b]
            out += between(at, a), made
            at = b
        return "".join([*out, between(at, len(text))]), count


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text``, and ``n_replaced`` values per row.

    Null texts stay null with a count of 0. An input column ``n_replaced`` is
    replaced. Whoever knows ``key`` can link surrogates to values: keep it secret.
    """
    added = T.StructType([T.StructField(text, T.StringType()), T.StructField("n_replaced", T.LongType())])

    def start():
        surrogates = Surrogates(key)

        def work(texts):
            rows = [(None, 0) if t is None else surrogates.replace(t) for t in texts]
            return [list(values) for values in zip(*rows)]
        return work

    return add_columns(docs, text, added, start)


def personal_data_report(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every document's text with its personal data replaced.

    Without a ``key``, one is drawn for this run and forgotten, so that nobody can undo the surrogates.
    """
    return replace_personal_data(docs.select("doc_id", "text"), key or secrets.token_hex(32))
