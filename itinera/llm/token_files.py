"""Write a corpus as compressed token ids and read it back.

A token file is a Parquet folder; every row is a shard of whole documents in
order of their ids. It holds the shard's grammar as little-endian arrays, the
documents' ids and token counts, and its place in the corpus, so that a reader
can decode any range without touching other shards. Parquet's commit protocol
keeps half-written shards of lost executors out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.batches import column
from itinera.llm.grammar import Grammar
from itinera.llm.tokens import default_tokenizer, text_encoder
from itinera.session import new_output_dir

#: Token ids per shard; a longer document has a shard of its own.
SHARD_IDS = 1 << 20

SHARD = ("part int, before long, n_ids long, base long, rules binary, rule_lengths binary, "
         "symbols binary, doc_tokens array<bigint>, doc_ids array<{}>")


def write_token_files(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
                      tokenizer: str | None = None, end_id: int = 0) -> None:
    """Write the ids of all texts, in ascending order of ``doc_id``, to ``path``.

    Each text (null: empty) is followed by ``end_id``. Rows without an id come
    first; rows that repeat an id stand side by side.
    """
    tokenizer = tokenizer or default_tokenizer()
    source = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    kind, end = source.schema["doc_id"].dataType.simpleString(), np.array([end_id], "<u4").tobytes()
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id")

    def shards(batches) -> Iterator[tuple]:
        encode = text_encoder(tokenizer).packed
        held, names, size, before = [], [], 0, 0

        def shard():
            grammar = Grammar.compress(np.frombuffer(b"".join(held), "<u4"))
            arrays = (grammar.rules, grammar.lengths, grammar.symbols)
            return (TaskContext.get().partitionId(), before, size, grammar.base,
                    *(a.astype("<u4").tobytes() for a in arrays), [len(h) // 4 for h in held], names)

        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(value) + end
                if held and size + len(ids) // 4 > SHARD_IDS:
                    yield shard()
                    before += size
                    held, names, size = [], [], 0
                held.append(ids)
                names.append(name)
                size += len(ids) // 4
        if held:
            yield shard()

    def run(batches):
        types = (pa.int32(), *[pa.int64()] * 3, *[pa.binary()] * 3, pa.list_(pa.int64()), None)
        for row in shards(batches):
            kinds = (*types[:-1], pa.list_(id_type))
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], fields)

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(source.schema["doc_id"].dataType)
    schema = SHARD.format(kind)
    fields = [part.split()[0] for part in schema.split(", ")]
    ordered.mapInArrow(run, schema).write.parquet(path)


def _grammar(base: int, rules: bytes, lengths: bytes, symbols: bytes) -> Grammar:
    return Grammar(base, np.frombuffer(rules, "<u4").reshape(-1, 2), np.frombuffer(lengths, "<u4"),
                   np.frombuffer(symbols, "<u4"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``.

    ``token_ids`` holds the ids as packed little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    order = Window.orderBy("part")  # one row per written partition
    firsts = parts.select("part", (F.sum("n").over(order) - F.col("n")).alias("first"))
    placed = files.join(F.broadcast(firsts), "part").withColumn("first", F.col("first") + F.col("before"))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = _grammar(row["base"], row["rules"], row["rule_lengths"], row["symbols"]).expand()
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                packed = ids.astype("<u4").tobytes()
                docs = [packed[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], id_type), pa.array(row["first"] + ends - sizes),
                     pa.array(sizes), pa.array(docs, pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])

    from pyspark.sql.pandas.types import to_arrow_type

    kind = files.schema["doc_ids"].dataType.elementType
    id_type = to_arrow_type(kind)
    return placed.mapInArrow(run, f"doc_id {kind.simpleString()}, start long, n_tokens long, token_ids binary")


def read_token_range(spark: SparkSession, path: str, doc_id, start: int, stop: int) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of one document, expanding only what they touch."""
    row = spark.read.parquet(path).filter(F.array_contains("doc_ids", F.lit(doc_id))).first()
    if row is None:
        raise KeyError(doc_id)
    at = row.doc_ids.index(doc_id)
    first = sum(row.doc_tokens[:at])
    stop = min(stop, row.doc_tokens[at])
    return _grammar(row.base, row.rules, row.rule_lengths, row.symbols).expand(first + start, first + stop)


def token_file_report(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in the shared folder; one row per document read back."""
    spark = docs.sparkSession
    path = new_output_dir(spark, "token-files")
    write_token_files(docs, path)
    crc = F.crc32("token_ids")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", crc.alias("ids_crc32"))
