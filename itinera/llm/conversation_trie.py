"""Trie of conversations: which turns conversations share from their start.

A conversation may be rebuilt from the opening of another one and its own later
turns. No rebuilt text is ever made: every stored turn has a number, a sequence
of turns has the sum ``turn 1 * R + turn 2 * R**2 + ...`` modulo a prime, and
such sums join. The sum of a rebuilt opening follows from those of the opening
and of the stored conversation. Conversations with equal sums share a node of
the trie. Sums and numbers are then checked: members of a node must agree on
their parent and last turn, and turns of equal number on the stored text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.llm.batches import column
from itinera.session import checkpoint

#: Modulus of both sums: the largest prime whose products fit Spark's decimals.
PRIME = 2**61 - 1
#: Base of each of the two sums.
RADIXES = (1_234_567_890_123_457, 987_654_321_987_654_323)
#: Tasks that compare the texts of one turn, however often it repeats.
_SHARES = 64
#: Conversation ids that are joined to one text before hashing.
_IDS_PER_PIECE = 4096

_SUMS = ["sum0", "sum1"]
_NODE = ["depth", *_SUMS]
_WORD = r"[^\x20\x09-\x0D]+"


def _modulo(value: Column) -> Column:
    return F.pmod(value, F.lit(PRIME))


def _times(value: Column, factor: Column) -> Column:
    """Product modulo the prime of two numbers below it."""
    product = value.cast("decimal(19,0)") * factor.cast("decimal(19,0)")
    return F.when(factor == 1, value).otherwise((product % F.lit(PRIME).cast("decimal(19,0)")).cast("long"))


def _keyed(turns: DataFrame, seed: int) -> DataFrame:
    """``conv_id, turn, said, key0, key1`` of every turn, the keys standing for what was said."""
    said = F.struct(*[F.coalesce(column(name), F.lit("")).alias(name) for name in ("role", "text")])
    stored = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", said.alias("said"))
    return stored.select("*", *[_modulo(F.xxhash64(F.lit(2 * seed + lane), "said")).alias(f"key{lane}") for lane in (0, 1)])


_SCANNED = ("part int, conv_id long, n long, words long, so_far long, key0 long, key1 long, "
            "before0 long, before1 long, sum0 long, sum1 long")


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place, words so far and sums of each turn, from its conversation's first turn in this partition."""
    part, now, n, so_far, sums, powers = TaskContext.get().partitionId(), None, 0, 0, [0, 0], [1, 1]
    names = [field.split()[0] for field in _SCANNED.split(", ")]
    for batch in batches:
        rows = []
        for conv, key0, key1, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "key0", "key1", "words"))):
            if conv != now:
                now, n, so_far, sums, powers = conv, 0, 0, [0, 0], [1, 1]
            before = sums
            powers = [power * radix % PRIME for power, radix in zip(powers, RADIXES)]
            sums = [(total + power * key) % PRIME for total, power, key in zip(before, powers, (key0, key1))]
            n, so_far = n + 1, so_far + words
            rows.append((part, conv, n, words, so_far, key0, key1, *before, *sums))
        if rows:
            kinds = [pa.int32(), *[pa.int64()] * (len(names) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def _stored_sums(turns: DataFrame) -> DataFrame:
    """Every stored turn with its place ``n`` (from 1), words and sums up to it.

    The turns are sorted over all partitions, so a conversation of any length
    is spread out. What a partition continues is added from the partitions
    before it; there is one such row per partition.
    """
    spread = turns.repartitionByRange("conv_id", "turn", "key0", "key1").sortWithinPartitions("conv_id", "turn", "key0", "key1")
    scanned = checkpoint(spread.select("conv_id", "key0", "key1", "words").mapInArrow(_running_sums, _SCANNED))
    edge = F.struct("conv_id", "n", "so_far", *_SUMS)
    edges = scanned.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(edge).alias("last")).orderBy("part").collect()
    carried, state = [], None
    for row in edges:
        last = row["last"]
        if state and state[0] == row["first"]:
            _, n, so_far, *sums = state
            carried.append((row["part"], row["first"], n, so_far, *sums, *(pow(r, n, PRIME) for r in RADIXES)))
            if last["conv_id"] == state[0]:
                last = (last["conv_id"], n + last["n"], so_far + last["so_far"],
                        *((s + pow(r, n, PRIME) * last[name]) % PRIME for s, r, name in zip(sums, RADIXES, _SUMS)))
        state = tuple(last)
    if not carried:
        return scanned.drop("part")
    schema = "part int, conv_id long, n0 long, so_far0 long, add0 long, add1 long, power0 long, power1 long"
    joined = scanned.join(F.broadcast(turns.sparkSession.createDataFrame(carried, schema)), ["part", "conv_id"], "left")
    sums = {f"{name}{lane}": F.when(F.col("n0").isNull(), F.col(f"{name}{lane}")).otherwise(
        _modulo(F.col(f"add{lane}") + _times(F.col(f"{name}{lane}"), F.col(f"power{lane}"))))
        for name in ("before", "sum") for lane in range(2)}
    added = {name: F.col(name) + F.coalesce(f"{name}0", F.lit(0)) for name in ("n", "so_far")}
    return joined.withColumns(sums | added).select(*[c for c in scanned.columns if c != "part"])


def _members(stored: DataFrame, opening: Callable[[Column], tuple[Column, Column]], longest: int) -> DataFrame:
    """A row for each conversation and node it passes: the root, its opening's turns, its own later turns."""
    carried = ["n", "words", "so_far", "key0", "key1", "before0", "before1", *_SUMS]
    heads = checkpoint(stored.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.when(F.col("n") <= longest, F.struct(*carried)))).alias("heads")))
    base, length = opening(F.col("conv_id"))
    wanted = heads.select("conv_id", F.col("heads").alias("own"), base.cast("long").alias("base"),
                          F.least(F.lit(longest), length).cast("int").alias("cut"))
    given = wanted.join(heads.select(F.col("conv_id").alias("base"), "heads"), "base", "left").select(
        "conv_id", "cut", F.when(F.col("cut") > 0, F.get("own", F.col("cut") - 1)).alias("left_out"),
        F.when(F.col("heads").isNull(), F.array()).otherwise(F.slice("heads", 1, F.col("cut"))).alias("given"))
    nothing = [F.lit(0).cast("long").alias(name) for name in carried]
    root = given.select("conv_id", *nothing)
    opened = given.select("conv_id", F.inline("given"))

    # Own turns move from place n to n - cut + size: their sums are divided by the powers between.
    last = F.try_element_at("given", F.lit(-1))
    zero = F.lit(0).cast("long")
    joints = given.select(
        "conv_id", "cut", F.size("given").alias("size"), F.coalesce(last["so_far"], zero).alias("words_given"),
        F.coalesce(F.col("left_out.so_far"), zero).alias("words_left_out"),
        *[F.coalesce(last[name], zero).alias(f"given_{name}") for name in _SUMS],
        *[F.coalesce(F.col(f"left_out.{name}"), zero).alias(f"left_out_{name}") for name in _SUMS])
    moved = stored.join(joints, "conv_id").filter(F.col("n") > F.col("cut"))
    sums = []
    for name, lane in (("before0", 0), ("before1", 1), ("sum0", 0), ("sum1", 1)):
        back = F.array(*[F.lit(pow(RADIXES[lane], -k, PRIME)) for k in range(longest + 1)])
        own = _modulo(F.col(name) - F.col(f"left_out_sum{lane}"))
        sums.append(_modulo(F.col(f"given_sum{lane}") + _times(own, F.get(back, F.col("cut") - F.col("size")))).alias(name))
    later = moved.select("conv_id", (F.col("n") - F.col("cut") + F.col("size")).alias("n"), "words",
                         (F.col("so_far") - F.col("words_left_out") + F.col("words_given")).alias("so_far"),
                         "key0", "key1", *sums)
    return root.unionByName(opened).unionByName(later).withColumnRenamed("n", "depth")


def _turns_differ(keyed: DataFrame, numbered: DataFrame) -> bool:
    """Whether stored turns of equal keys have different roles or texts; reads repeated turns only."""
    keys, share = ["key0", "key1"], F.pmod(F.xxhash64("conv_id", "turn"), F.lit(_SHARES)).alias("share")
    dealt = numbered.groupBy(*keys, share).agg(F.count(F.lit(1)).alias("times"))
    repeated = dealt.groupBy(*keys).agg(F.sum("times").alias("times")).filter("times > 1")
    texts = keyed.select(*keys, share, "said").join(dealt.join(repeated, keys, "left_semi"), [*keys, "share"], "left_semi")
    least = texts.groupBy(*keys, "share").agg(F.min("said").alias("a"), F.max("said").alias("b"))
    return not least.groupBy(*keys).agg(F.min("a").alias("a"), F.max("b").alias("b")).filter("a <> b").isEmpty()


def _ends_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node where conversations end: of their ids in order, comma-joined.

    Ids are joined in pieces of bounded length first; one task then reads a node's pieces one by one.
    """
    piece = F.floor(F.col("conv_id") / _IDS_PER_PIECE).alias("piece")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    pieces = ends.groupBy(*_NODE, piece).agg(ids)
    schema = "depth long, sum0 long, sum1 long, ends_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*_NODE, "ids"))):
                if node != now:
                    if now:
                        done.append((*now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            if done:
                yield _batch_of(done)
        if now:
            yield _batch_of([(*now, digest.hexdigest())])

    def _batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*_NODE, "ends_sha256"])

    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids").mapInArrow(run, schema)


def conversation_trie(turns: DataFrame, opening: Callable[[Column], tuple[Column, Column]] | None = None,
                      longest: int = 0) -> DataFrame:
    """One row per distinct start of a conversation: the trie's nodes, the root included.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, null first, and under equal numbers by a fixed order of
    their contents. Null roles and texts are empty. Rows without ``conv_id``
    take no part, other columns are ignored, and an empty table has no node.

    ``opening`` gives, for a conversation's id, the conversation whose first
    turns it begins with and how many (at most ``longest``); these replace as
    many turns of its own. By default every conversation is taken as stored.

    Each node is ``depth`` turns below the root. ``conv_id`` is its smallest
    member and ``parent_conv_id`` its parent's; ``n_convs``, ``n_children`` and
    ``n_leaves`` count members, children and childless nodes below it or at it.
    ``saved_tokens`` is the number of words that need not be stored again when
    its subtree keeps each shared turn once. ``ends_sha256`` is the digest of
    the ids of the members that end there.
    """
    stay = opening or (lambda conv_id: (conv_id, F.lit(0)))
    for seed in count():
        keyed = _keyed(turns, seed)
        words = F.regexp_count("said.text", F.lit(_WORD)).cast("long").alias("words")
        numbered = checkpoint(keyed.select("conv_id", "turn", "key0", "key1", words))
        members = checkpoint(_members(_stored_sums(numbered), stay, longest))
        agreed = [F.min(c) == F.max(c) for c in ("before0", "before1", "key0", "key1")]
        nodes = checkpoint(members.groupBy(*_NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("before0").alias("before0"),
            F.min("before1").alias("before1"), F.min(F.col("so_far") - F.col("words")).alias("words_before"),
            reduce(Column.__and__, agreed).alias("agreed")))
        if nodes.filter("NOT agreed").isEmpty() and not _turns_differ(keyed, numbered):
            break

    # A conversation is the smallest member of the nodes from some depth on; all turns above are shared.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_depth"), F.min("words_before").alias("shared"))
    ends = checkpoint(members.groupBy("conv_id").agg(
        F.max("depth").alias("length"), F.max("so_far").alias("all_words"),
        *[F.max_by(name, "depth").alias(name) for name in _SUMS]))
    ends_at = ends.withColumnRenamed("length", "depth")
    ended = ends_at.groupBy(*_NODE).agg(F.count(F.lit(1)).alias("n_ends"))
    leaves = nodes.join(ended, _NODE).filter("n_ends = n_convs").select("conv_id", F.lit(1).alias("leaf"))
    each = ends.join(own, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", "length", "own_depth", "leaf", F.coalesce("shared", "all_words").alias("shared"))
    below = F.col("depth") + 1
    totals = members.join(each, "conv_id").groupBy(*_NODE).agg(
        F.count_if(below.between(F.col("own_depth"), F.col("length"))).alias("n_children"), F.count("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("shared") - F.col("so_far") + F.col("words"), F.lit(0))).alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("sum0").alias("before0"),
                           F.col("sum1").alias("before1"), F.col("conv_id").alias("parent_conv_id"))
    nobody = hashlib.sha256().hexdigest()
    return (nodes.join(parents, ["depth", "before0", "before1"], "left").join(totals, _NODE)
            .join(_ends_digests(ends_at), _NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256")))
