"""Formatted conversations with a loss mask, for any chat template.

A template is a function from a list of ``(role, text)`` turns to one string,
of which nothing else is known. Each conversation is rendered turn by turn, and
what a rendering adds to the one before it is the new turn. Where the template
changes what it had written before (some drop earlier reasoning, for example),
the text so far is closed as one example and the new rendering starts another,
in which only the new turn counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import column
from itinera.operators.ordering import with_group_row_number

Template = Callable[[list[tuple[str, str]]], str]

#: Turns rendered together; a longer conversation goes on in further parts.
PART_TURNS = 64

_SPANS = T.ArrayType(T.StructType([T.StructField("begin", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_MARKED = re.compile(r"<\|im_start\|>([^\n]*)\n((?:[^<]|<(?!\|))*+)<\|im_end\|>\n")


def _escape(text: str) -> str:
    """No ``<|`` is left in ``text``: a backslash goes before the bar."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that the marked template wrote as ``text``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_template(turns: list[tuple[str, str]]) -> str:
    """Each turn between ``<|im_start|>`` and ``<|im_end|>``, the role on a line of its own.

    Texts that contain such marks are escaped and can't end their turn.
    """
    line = {"\\": r"\\", "\n": r"\n"}
    return "".join(f"<|im_start|>{_escape(re.sub(r'[\\\n]', lambda m: line[m[0]], role))}\n{_escape(text)}<|im_end|>\n"
                   for role, text in turns)


def read_marked(text: str) -> Iterator[tuple[str, str]]:
    """The turns that the marked template made ``text`` from."""
    at = 0
    while at < len(text):
        turn = _MARKED.match(text, at)
        if not turn:
            raise ValueError(f"no turn of the marked template at character {at}")
        yield re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(turn[1])), unescape(turn[2])
        at = turn.end()


def _text_span(template: Template, turns: list[tuple[str, str]], role: str, before: str, size: int) -> tuple[int, int]:
    """Where the text of a turn after ``turns`` stands in a rendering of ``size`` characters.

    Renderings of two other texts differ exactly there. ``before`` is the
    rendering of ``turns`` alone, which is skipped where it still stands.
    """
    one, other = (template([*turns, (role, text)]) for text in "01")
    kept = len(before) if one.startswith(before) and other.startswith(before) else 0
    begin = kept + len(commonprefix((one[kept:], other[kept:])))
    return begin, size - (len(one) - begin - 1)


def render(template: Template, turns: list[tuple[str, str]], learned: Sequence[str] = ("assistant",),
           known: int = 0) -> Iterator[dict]:
    """Examples ``text, turns, loss, rewritten`` of one conversation.

    ``turns`` and ``loss`` are character spans: of each turn, and of the texts
    to learn, those of the roles ``learned``. The first ``known`` turns are
    context; they have no span, and their text is left out.
    """
    now = template(turns[:known]) if known else ""
    start, made, rewritten = len(now), {"turns": [], "loss": []}, False
    for i in range(known, len(turns)):
        before, now = now, template(turns[:i + 1])
        begin = len(before)
        kept, to_learn = now.startswith(before), turns[i][0] in learned
        text = _text_span(template, turns[:i], turns[i][0], before, len(now)) if to_learn or not kept else None
        if not kept:
            if made["turns"]:
                yield {"text": before[start:], **made, "rewritten": rewritten}
            start, made, rewritten, begin = 0, {"turns": [], "loss": []}, True, text[0]
        made["turns"].append((begin - start, len(now) - start))
        if to_learn:
            made["loss"].append((text[0] - start, text[1] - start))
    if made["turns"]:
        yield {"text": now[start:], **made, "rewritten": rewritten}


def format_conversations(turns: DataFrame, template: Template = marked_template,
                         learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """``conv_id, part, text, turns, loss, rewritten``: training examples in the template's form.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by number, null first, then by role and text. Null roles and texts
    are empty, other columns are ignored. ``conv_id`` may be null and then is
    one conversation.

    Most conversations are one part. A new part starts every ``PART_TURNS``
    turns, with the turn before it as context, so a template may look back one
    turn across parts; joined in order, the parts of a template that keeps its
    history are the whole text. ``rewritten`` tells that the template changed
    what it had written of earlier turns.
    """
    said = turns.select("conv_id", "turn", *[F.coalesce(column(c), F.lit("")).alias(c) for c in ("role", "text")])
    placed = with_group_row_number(said, "conv_id", ["turn", "role", "text"], "place")
    own = F.floor(F.col("place") / PART_TURNS).cast("int")
    parts = F.when(F.col("place") % PART_TURNS == PART_TURNS - 1, F.array(own, own + 1)).otherwise(F.array(own))
    grouped = (placed.select("conv_id", F.explode(parts).alias("part"), F.struct("place", "role", "text").alias("said"))
               .groupBy("conv_id", "part").agg(F.max("said.place").alias("last"), F.sort_array(F.collect_list("said")).alias("said"))
               .filter(F.col("last") >= F.col("part") * PART_TURNS).select("conv_id", "part", "said"))
    schema = T.StructType([
        grouped.schema["conv_id"], T.StructField("part", T.IntegerType()), T.StructField("text", T.StringType()),
        T.StructField("turns", _SPANS), T.StructField("loss", _SPANS), T.StructField("rewritten", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows, made = [], []
            for row, (part, said) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                for number, example in enumerate(render(template, [(x["role"], x["text"]) for x in said], learned, int(part > 0))):
                    rows.append(row)
                    made.append(example | {"part": part * PART_TURNS + number})
            def values(name: str, kind: pa.DataType) -> pa.Array:
                return pa.array([example[name] for example in made], kind)
            def spans(name: str) -> pa.Array:
                return pa.array([[{"begin": a, "end": b} for a, b in example[name]] for example in made], span)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), values("part", pa.int32()), values("text", pa.string()),
                 spans("turns"), spans("loss"), values("rewritten", pa.bool_())], schema.names)

    return grouped.mapInArrow(run, schema)


def formatted_summary(examples: DataFrame) -> DataFrame:
    """What formatted conversations of the marked template hold, read from their text and loss mask alone.

    ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line break
    per turn), ``loss_chars, loss_sha256`` (of the text to learn) and
    ``formatted_chars``. Parts of a conversation are read one after another.
    """
    schema = T.StructType([examples.schema["conv_id"]] + [
        T.StructField(name, T.StringType() if name.endswith("sha256") else T.LongType())
        for name in ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(schema)
        now = None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if now is None or conv != now[0]:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in read_marked(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                for span in loss:
                    learned = unescape(text[span["begin"]:span["end"]])
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(text)
            if done:
                yield batch_of(done, fields)
        if now:
            yield batch_of([now], fields)

    def batch_of(rows: list[list], fields: pa.Schema) -> pa.RecordBatch:
        shown = [[x if isinstance(x, int | str | None) else x.hexdigest() for x in row] for row in rows]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*shown), fields)], schema=fields)

    return (examples.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .select("conv_id", "text", "loss").mapInArrow(run, schema))
