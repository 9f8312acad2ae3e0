"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the input directory.
Its result is materialized to Parquet, so losing an executor recomputes at most one stage.

Stages use only ``doc_id`` and ``text``, and never truncate a text. Until packing, all other columns
pass through regardless of name, including nulls; only ``n_chars`` is updated to match the cleaned
text. A null ``doc_id`` sorts last, and ties on ``doc_id`` are broken by a hash of the text. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adloom.llm.corpus import read_table
from adloom.llm.decontamination import drop_contaminated
from adloom.llm.fuzzy_lines import drop_repeated_lines
from adloom.llm.minhash import MinHashScheme
from adloom.llm.near_duplicates import drop_near_duplicates
from adloom.llm.packing import BestFitPacker, pack_documents
from adloom.llm.quality import filter_by_quality
from adloom.sources.scratch import materialize_to_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that lose too much content as a result.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of exact or near-duplicate lines.

    A document is dropped if all its compared lines are removed. Identical rows are deduplicated.
    Null and empty texts are kept as empty strings.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Identical rows are deduplicated. Texts that are null or have no words never match and are kept.
    """
    return drop_near_duplicates(docs, MinHashScheme(shingle_words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``sf_dir``.

    Texts that are null or have no words are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the token IDs into sequences, one row per chunk.

    A null or empty text yields only the end-of-document ID. Duplicate rows are each packed.
    """
    return pack_documents(
        docs, BestFitPacker(SEQUENCE_TOKENS), end_id=END_OF_DOCUMENT_ID
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
