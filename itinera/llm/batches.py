"""Add columns computed from a text column, batch by batch, in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: ASCII letters to lower case; every other byte stays.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Also turns every ASCII byte that is neither letter nor digit into a space.
_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode().translate(_WORDS).split() if text else []


def spaced_words(text: str | None) -> bytes:
    """Lower-cased words between ASCII white space, joined by single spaces."""
    return b" ".join(text.encode().translate(_LOWER).split()) if text else b""


def lower_ascii(text: str | None) -> str:
    """``text`` with A to Z in lower case, every other character as it is; null is empty."""
    return text.encode().translate(_LOWER).decode() if text else ""


def column(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that don't clash with ``names`` (case aside)."""
    taken = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in taken]


def add_columns(df: DataFrame, text: str, added: T.StructType,
                start: Callable[[], Callable[[list[str | None]], list[list]]]) -> DataFrame:
    """``df`` with the columns ``added``, which replace columns of the same name.

    ``start`` is called once per task and returns a function from a list of
    texts to one list of values per added column. All other columns pass
    through as they are. Rows keep their partition and order.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kept = without(df, added.names)
    sent = kept if text in kept else [*kept, text]
    source, at = df.select(*map(column, sent)), sent.index(text)
    schema = T.StructType([df.schema[name] for name in kept] + added.fields)
    types = [field.type for field in to_arrow_schema(added)]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                made = work(batch.column(at).to_pylist())
                new = [pa.array(values, kind) for values, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + new, names)

    return source.mapInArrow(run, schema)
