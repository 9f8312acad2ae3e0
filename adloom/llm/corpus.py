"""Document keys and helpers for passing extra columns through corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.sources.files import InputFolder

# Replaces a null ``doc_id`` wherever IDs are sorted or stored as non-nullable integers.
NULL_ID_SENTINEL = 2**63 - 1

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(InputFolder(spark, input_dir).path(name))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies a document and defines its sort order.

    The type exactly matches that of a stored key. Otherwise a join would add an implicit cast and
    reshuffle documents that are already partitioned by the key.
    """
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).cast(KEY_TYPE)


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(NULL_ID_SENTINEL))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and ``text``, replacing null text with an empty string."""
    return docs.select(document_key().alias("key"), text_or_empty().alias("text"))


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct of all input columns, avoiding column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def wrap_deduplicated_rows(docs: DataFrame) -> DataFrame:
    """Apply ``wrap_rows`` and deduplicate by key, combining duplicates before the shuffle."""
    tiebreaker = F.col("row").dropFields("text").cast("string")
    return wrap_rows(docs).groupBy("key").agg(F.min_by("row", tiebreaker).alias("row"))


def unwrap_rows(wrapped_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Restore the original columns. Passing a new ``text`` also updates ``n_chars``, if present."""
    row = F.col("row")
    if text is not None:
        row = row.withField("text", text)
        if "n_chars" in wrapped_df.schema["row"].dataType.names:
            row = row.withField("n_chars", F.length(text).cast("bigint"))
    return wrapped_df.select(row.alias("row")).select("row.*")
