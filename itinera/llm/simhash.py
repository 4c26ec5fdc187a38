"""Near-duplicate documents by SimHash fingerprints and pivot distances.

Every text gets a 64-bit fingerprint, the bitwise majority of its shingles'
hashes. Two fingerprints link when they differ in few bits. Linked pairs share
some blocks of bits exactly, so candidates meet by equal blocks; within such a
group a table of Hamming distances to reference fingerprints (pivots) discards
pairs whose distances to any pivot lie too far apart, and only survivors are
compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from itinera.llm.batches import add_columns, column, spaced_words
from itinera.llm.components import component_roots
from itinera.session import checkpoint

#: Fingerprints compared in one go; a larger group is dealt out in pairs of parts.
GROUP_PART = 4096

#: Reference fingerprints: enough that unrelated pairs mostly fail on one.
PIVOTS = np.random.default_rng(17).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Signed 64-bit SimHash of ``text``; zero when it has no words.

    Words stand between ASCII white space, ASCII letters count in lower case.
    A bit is set when more than half of the shingles' XXH64 hashes (seed 42)
    have it; a text of fewer words is one shingle.
    """
    joined = spaced_words(text)
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(spaces) + 2 - shingle)
    starts = [0, *(spaces[:n - 1] + 1).tolist()]
    ends = [*spaces[shingle - 1:].tolist(), len(joined)]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        hashes = np.array([digest(joined[a:b], 42)
                           for a, b in zip(starts[at:at + 65536], ends[at:at + 65536])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (replaced if it exists)."""
    added = T.StructType([T.StructField("fingerprint", T.LongType())])
    return add_columns(docs, text, added,
                       lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def _block_keys(max_bits: int) -> Iterator[int]:
    """Masks of two out of ``max_bits + 2`` bit blocks; linked pairs agree on one mask."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    for one, other in combinations(blocks, 2):
        mask = one | other
        yield mask - (1 << 64) if mask >> 63 else mask


def _candidate_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Arrays of fingerprints that agree on a mask, none above two parts."""
    value = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), value.bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_block_keys(max_bits))])
    keyed = prints.select(value, F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    parts = F.ceil(F.col("n") / GROUP_PART).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = (keyed.join(sizes, ["mask", "bits"])
             .select("fingerprint", "mask", "bits", own.alias("own"), other.alias("other")))
    return (dealt.groupBy("mask", "bits", F.least("own", "other"), F.greatest("own", "other"))
            .agg(F.collect_list("fingerprint").alias("members")).select("members"))


def _near(table: np.ndarray, row: np.ndarray, max_bits: int) -> np.ndarray:
    """Rows whose distance to every pivot differs by at most ``max_bits``."""
    return (np.abs(table - row) <= max_bits).all(axis=1)


def _star_links(prints: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join a group's members exactly as all its close pairs would."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        root, rest = rest[0], rest[1:]
        waiting = [root]
        while waiting and len(rest):
            at = waiting.pop()
            close = np.flatnonzero(_near(table[rest], table[at], max_bits))
            close = close[np.bitwise_count(prints[rest[close]] ^ prints[at]) <= max_bits]
            if len(close):
                found = rest[close]
                rest = np.delete(rest, close)
                waiting.extend(found)
                links.extend((int(prints[i]), int(prints[root])) for i in found)
    return links


def linked_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits``.

    The links span the same components as all close pairs together, without
    listing every pair of a large group.
    """
    def run(batches):
        for batch in batches:
            members = batch.column(0)
            offsets = members.offsets.to_numpy()
            flat = members.values.to_numpy().view(np.uint64)
            table = np.bitwise_count(flat[:, None] ^ PIVOTS).astype(np.int8)
            sizes, first = np.diff(offsets), offsets[:-1]
            a = first[sizes == 2]
            a = a[_near(table[a], table[a + 1], max_bits)]
            a = a[np.bitwise_count(flat[a] ^ flat[a + 1]) <= max_bits]
            links = [np.stack((flat[a], flat[a + 1]), axis=1)]
            for at, n in zip(first[sizes > 2], sizes[sizes > 2]):
                found = _star_links(flat[at:at + n], table[at:at + n], max_bits)
                links.append(np.array(found, np.uint64).reshape(-1, 2))
            both = np.concatenate(links).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return _candidate_groups(prints, max_bits).mapInArrow(run, "a long, b long").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, max_bits: int) -> DataFrame:
    """Id, ``_text`` (a hash), ``fingerprint``, ``component_id`` and group ``root`` of every row."""
    hashed = docs.select(column(doc_id), column(text), F.xxhash64(column(text)).alias("_text"))
    prints = checkpoint(add_fingerprints(hashed, text, shingle).select(doc_id, "_text", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
    roots = component_roots(linked_fingerprints(distinct.select("fingerprint"), max_bits))
    joined = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    named = joined.join(least, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that a document reaches over links of
    at most ``max_bits`` differing bits, itself included. Null and empty texts
    have fingerprint zero and link like any other. Rows without an id take
    part and are returned; a group made of such rows only has a null component.
    """
    return _grouped(docs, doc_id, text, shingle, max_bits).select(doc_id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest id.

    Rows are told apart by id and text, so different texts under one id are
    judged by themselves. A row without an id stays only in a group without any.
    """
    order = F.struct(column(doc_id).isNull().alias("none"), column(doc_id).alias("_kept"), F.col("_text").alias("_hash"))
    kept = (_grouped(docs, doc_id, text, shingle, max_bits)
            .groupBy("root").agg(F.min(order).alias("least")).select("least._kept", "least._hash"))
    return (docs.withColumn("_text", F.xxhash64(column(text)))
            .join(kept, column(doc_id).eqNullSafe(F.col("_kept")) & (F.col("_text") == F.col("_hash")), "left_semi")
            .dropDuplicates([doc_id, "_text"]).drop("_text"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hex and the smallest id of its group."""
    groups = near_duplicate_groups(docs)
    shown = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", shown.alias("fingerprint"), "component_id")
