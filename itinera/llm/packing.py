"""Pack token sequences of fixed size by linear grouping and best fit.

All that a packing needs to know is how many pieces there are of each length,
a table as long as a sequence, whatever the corpus. The plan is made on that
table: large lengths are rounded up within groups of equal count, sequences
are filled with few group sizes, actual lengths take the groups' places and
small pieces fill the gaps by best fit. Pieces then look up their place by
length and rank.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.llm.batches import column
from itinera.llm.tokens import default_tokenizer, text_encoder
from itinera.session import checkpoint

SEQUENCE = 1024
#: Groups of equal count that large lengths are rounded up to.
GROUPS = 512
#: Pieces up to this share of a sequence are small and only fill gaps.
SMALL_SHARE = 8

Runs = list[tuple[int, int]]  # (length, count)


def _take(runs: Runs, n: int) -> Runs:
    """Remove the first ``n`` pieces of ``runs`` and return them."""
    taken: Runs = []
    while n:
        length, count = runs.pop(0)
        used = min(n, count)
        taken.append((length, used))
        if count > used:
            runs.insert(0, (length, count - used))
        n -= used
    return taken


def _groups(counts: np.ndarray, small: int, groups: int) -> dict[int, Runs]:
    """Large lengths in groups of equal count, by each group's largest length."""
    runs = [(n, int(counts[n])) for n in range(len(counts) - 1, small, -1) if counts[n]]
    total = sum(count for _, count in runs)
    size, found = max(1, -(-total // groups)), {}
    while total:
        group = _take(runs, min(size, total))
        total -= sum(count for _, count in group)
        found.setdefault(group[0][0], []).extend(group)
    return found


def _best_filling(room: int, demand: dict[int, int]) -> list[int]:
    """Sizes that fill ``room`` best, each used as often as demanded at most."""
    reached = {0: ()}
    for size, left in demand.items():
        for _ in range(min(left, room // size)):
            new = {total + size: (*used, size) for total, used in reached.items()
                   if total + size <= room and total + size not in reached}
            if not new:
                break
            reached |= new
        if room in reached:
            break
    return list(reached[max(reached)])


def plan_sequences(counts: np.ndarray, groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """``(how many sequences, their piece lengths)`` for ``counts[length]`` pieces."""
    room = len(counts) - 1
    small = room // SMALL_SHARE
    stock = _groups(counts, small, groups)
    demand = {size: sum(count for _, count in runs) for size, runs in stock.items()}
    open_: dict[int, list[tuple[int, list[int]]]] = {}  # by the gap that is left

    def put(times: int, lengths: list[int]) -> None:
        open_.setdefault(room - sum(lengths), []).append((times, lengths))

    while demand:
        largest = max(demand)
        others = {s: n - (s == largest) for s, n in demand.items() if n > (s == largest)}
        sizes = [largest, *_best_filling(room - largest, others)]
        times = min(demand[s] // sizes.count(s) for s in sizes)
        slots = [_take(stock[s], times) for s in sizes]
        for s in sizes:
            demand[s] -= times
            if not demand[s]:
                del demand[s]
        while slots[0]:  # runs of equal actual lengths
            same = min(runs[0][1] for runs in slots)
            put(same, [_take(runs, same)[0][0] for runs in slots])
    for length in range(small, 0, -1):
        left = int(counts[length])
        while left:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                fit = room // length
                if left >= fit:
                    put(left // fit, [length] * fit)
                if left % fit:
                    put(1, [length] * (left % fit))
                break
            times, lengths = open_[gap].pop()
            if not open_[gap]:
                del open_[gap]
            used = min(times, left)
            if times > used:
                put(times - used, lengths)
            put(used, [*lengths, length])
            left -= used
    return [pattern for patterns in open_.values() for pattern in patterns]


def _places(plan: list[tuple[int, list[int]]], room: int) -> np.ndarray:
    """Rows of (length, first rank, first sequence, offset), sorted."""
    rank, sequence, rows = np.zeros(room + 1, np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for length in lengths:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, end_id: int,
               room: int) -> DataFrame:
    """Token pieces of every document, ranked by length within each task."""
    fields = ["piece int", "start long", "length long", "ids_crc32 long", "task int", "rank long"]
    source = docs.select(column(doc_id), column(text))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode = text_encoder(tokenizer).packed
        task, seen = TaskContext.get().partitionId(), [0] * (room + 1)
        for batch in batches:
            owner, rows = [], []
            for i, value in enumerate(batch.column(1).to_pylist()):
                ids = encode(value) + end
                total = len(ids) // 4
                stop = total % room or min(total, room)
                start = piece = 0
                while start < total:
                    length = stop - start
                    rows.append((piece, start, length, zlib.crc32(ids[4 * start:4 * stop]), task, seen[length]))
                    owner.append(i)
                    seen[length] += 1
                    start, stop, piece = stop, stop + room, piece + 1
            made = [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *made],
                                                 [doc_id, *(f.split()[0] for f in fields)])
        text_encoder.cache_clear()  # the worker lives on, other steps need its memory

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc_id}` {kind}, " + ", ".join(fields))


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   tokenizer: str | None = None, end_id: int = 2, room: int = SEQUENCE) -> DataFrame:
    """Place every document's tokens in sequences of at most ``room`` tokens.

    Each text (null: empty) is followed by ``end_id``. Longer ones are cut into
    pieces of ``room`` tokens, the first of which may be shorter. One row per
    piece: the id, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Rows that repeat are packed one by one.
    """
    pieces = checkpoint(cut_pieces(docs, doc_id, text, tokenizer or default_tokenizer(), end_id, room))
    tasks = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(room + 1, np.int64)
    for length, n in tasks.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts), room)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(tasks.select("length", "task", before.alias("before")), ["length", "task"])
    kept = [doc_id, "piece", "start", "length", "ids_crc32"]
    source = ranked.select(*map(column, kept), (F.col("rank") + F.col("before")).alias("rank"))

    def run(batches):
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            rank = batch.column(5).to_numpy()
            at = np.searchsorted(keys, batch.column(3).to_numpy() << 48 | rank, "right") - 1
            new = [places[at, 2] + rank - places[at, 1], places[at, 3]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *map(pa.array, new)],
                                             [*kept, "sequence_id", "offset"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:5])
    return source.mapInArrow(run, types + ", sequence_id long, offset long")
