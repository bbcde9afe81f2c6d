"""From raw documents to packed training sequences.

``run`` takes the ``documents`` table through the stages in order. Each stage works on all that the one
before it kept, and is written as Parquet before the next begins, so a failed run loses one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import exact_copies, quality_outliers, sequence_packing, shingle_join, source_mixing, tables
from touchline.runtime import materialize, new_run_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules and are near the norm of their language and source."""
    return quality_outliers.drop_low_quality(docs)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_copies.drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each component of near copies."""
    return shingle_join.drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces with their places in sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_quality),
    ("exact dedup", keep_one_of_equal),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``documents``, after all stages."""
    folder, docs = new_run_dir(spark, "corpus-pipeline"), tables.documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{folder}/stage-{number}")
    return docs
