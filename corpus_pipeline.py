"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it wrote. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.llm.batches import column
from itinera.llm.decontaminate import remove_benchmark_text
from itinera.llm.languages import UNKNOWN, identify_languages, learn_profiles
from itinera.llm.lines import drop_boilerplate
from itinera.llm.packing import pack_documents
from itinera.llm.simhash import drop_near_duplicates
from itinera.session import new_output_dir


#: The columns that stages work on; what else the documents have is carried along.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_OTHERS = "other_columns"


def _carrying(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``stage`` for documents with any further columns, whose names can't clash with its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [name for name in docs.columns if name not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*[name for name in docs.columns if name in COLUMNS],
                             F.struct(*map(column, others)).alias(_OTHERS))
        made = stage(spark, packed, sf_dir)
        return made.select(*[F.col(_OTHERS).getField(name).alias(name) if name in others else name for name in docs.columns])
    return run_stage


@_carrying
def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter go.

    When no document has a known language, nothing can be told apart and all others stay.
    """
    profiles = learn_profiles(docs)
    if not profiles.names:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, profiles)
    return found.filter(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*docs.columns)


@_carrying
def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that repeat over a source's documents."""
    cut = drop_boilerplate(docs, F.col("source"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_carrying
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs).select(*docs.columns)


@_carrying
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove contaminated documents, and benchmark passages from the others."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    clean = remove_benchmark_text(docs, benchmark)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences."""
    return pack_documents(docs.select("doc_id", "text"))


STAGES = [
    ("language identification", identify),
    ("line deduplication", clean_lines),
    ("near-duplicate removal", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
