"""Order-dependent operations that stay balanced when one key is huge.

A window partitioned by artifact puts every stop of an artifact in one task;
when a single artifact (say, thousands of "Untitled" namesakes sharing an id)
holds a large share of the rows, that task becomes the whole job. So keys are
first counted (an aggregate with map-side combining): keys up to a row bound
use an ordinary window, whose groups are then bounded, and only the few hot
keys take a global sort. Spark's range partitioning samples the sort key and
cuts even a single hot artifact across many partitions by year and sequence.
Each row then gets its global position from its partition's offset (a table
with one row per partition) and its place within the partition. The previous
row is found by an equi-join on position, whose keys are unique, so no task
ever holds more than its share of rows.

The sort key is made total by appending every remaining column, so the only
rows that can swap places are exact copies, and positions are reproducible
when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera import config

_PID = "_part_id"
_POS = "_part_pos"


def _as_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_row_number(df: DataFrame, order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Add a 0-based global position ``name`` (bigint) in the order ``order``.

    Ties in ``order`` are broken by the remaining columns, so only exact copies
    share a sort key, and copies are interchangeable.
    """
    rest = [c for c in df.columns if c not in order]
    key = _as_cols(list(order) + rest)
    ordered = (
        df.orderBy(*key)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33))
    )
    # One row per partition: its starting offset in the global order.
    sizes = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PID,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_offset") + F.col(_POS))
        .drop(_PID, _POS, "_offset")
    )


# Groups larger than this many rows are "hot": they take the range-sorted path,
# which spreads one group over many tasks. Smaller groups use a window, whose
# single task per group then holds at most this many rows.
HOT_GROUP_ROWS = 1_000_000


def hot_keys(df: DataFrame, key: str, threshold: int = HOT_GROUP_ROWS) -> DataFrame:
    """Keys with more than ``threshold`` rows (a count with map-side combining).

    There are at most ``rows / threshold`` of them, which bounds the table.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > threshold).select(key)


class HotKeys:
    """Keys above a row bound, counted once and reusable by later steps.

    A key that is hot in a table is hot in every superset of its rows, so a
    set counted on a table also serves tables derived from it by filtering
    (the later step then reads its own input only once).
    """

    def __init__(self, df: DataFrame, key: str, threshold: int = HOT_GROUP_ROWS):
        self.key = key
        self.keys = hot_keys(df, key, threshold)
        self.count = self.keys.count()


def _split_hot(df: DataFrame, key: str, threshold: int, hot: HotKeys | None = None):
    hot = hot or HotKeys(df, key, threshold)
    if hot.count == 0:
        return df, None
    keys = F.broadcast(hot.keys) if hot.count <= config.BROADCAST_MAX_ROWS else hot.keys
    return df.join(keys, key, "left_anti"), df.join(keys, key, "left_semi")


def _total_order(df: DataFrame, key: str, order: Sequence[str]) -> list[str]:
    return [*order, *[c for c in df.columns if c not in order and c != key]]


def _previous_by_window(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                        prefix: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*_total_order(df, key, order))
    return df.select(
        *[F.col(c) for c in df.columns],
        *[F.lag(v).over(w).alias(f"{prefix}{v}") for v in values],
        (F.row_number().over(w) > 1).alias(f"{prefix}exists"),
    )


def _previous_by_sort(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                      prefix: str) -> DataFrame:
    numbered = with_row_number(df, [key, *order], name="_row_no")
    prev = numbered.select(
        (F.col("_row_no") + 1).alias("_row_no"),
        F.col(key).alias("_prev_key"),
        *[F.col(v).alias(f"_prev_{v}") for v in values],
    )
    joined = numbered.join(prev, "_row_no", "left")
    same = F.coalesce(F.col("_prev_key") == F.col(key), F.lit(False))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(f"_prev_{v}")).alias(f"{prefix}{v}") for v in values],
        same.alias(f"{prefix}exists"),
    )


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  prefix: str = "prev_", hot_threshold: int = HOT_GROUP_ROWS,
                  hot: HotKeys | None = None) -> DataFrame:
    """Attach the ``values`` of the previous row of the same ``key``.

    Rows of a key are ordered by ``order`` (then by the other columns). The
    first row of each key gets nulls and ``<prefix>exists`` false. Keys with
    more than ``hot_threshold`` rows are ordered by a global range sort and a
    join on position; the rest by a window. Without ``hot`` the input is read
    twice (once to count rows per key), so pass a stored table or hot keys
    counted on a table it was derived from.
    """
    normal, heavy = _split_hot(df, key, hot_threshold, hot)
    out = _previous_by_window(normal, key, order, values, prefix)
    if heavy is not None:
        out = out.unionByName(_previous_by_sort(heavy, key, order, values, prefix))
    return out


def with_group_row_number(df: DataFrame, key: str, order: Sequence[str], name: str = "seq",
                          hot_threshold: int = HOT_GROUP_ROWS, hot: HotKeys | None = None) -> DataFrame:
    """Add a 0-based position ``name`` (int) within each ``key`` group, in ``order``.

    Ordinary groups use ``row_number`` over a window. Groups above
    ``hot_threshold`` rows use the global position minus the group's first
    position: one balanced sort, one aggregate and one join on the key.
    """
    normal, heavy = _split_hot(df, key, hot_threshold, hot)
    w = Window.partitionBy(key).orderBy(*_total_order(normal, key, order))
    out = normal.withColumn(name, (F.row_number().over(w) - 1).cast("int"))
    if heavy is not None:
        numbered = with_row_number(heavy, [key, *order], name="_g_row")
        firsts = numbered.groupBy(key).agg(F.min("_g_row").alias("_g_first"))
        heavy = numbered.join(firsts, key).withColumn(name, (F.col("_g_row") - F.col("_g_first")).cast("int")) \
            .drop("_g_row", "_g_first")
        out = out.unionByName(heavy)
    return out
