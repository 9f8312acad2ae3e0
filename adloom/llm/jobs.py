"""Jobs that run the corpus operators on a directory of tables with production defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.class_model import ClassModelSettings, fit_class_model
from adloom.llm.corpus import read_table
from adloom.llm.decontamination import find_contamination
from adloom.llm.extraction import extract_main_text
from adloom.llm.fuzzy_lines import dedup_lines
from adloom.llm.minhash import MinHashScheme
from adloom.llm.near_duplicates import find_near_duplicate_groups
from adloom.llm.packing import BestFitPacker, pack_documents
from adloom.llm.passages import dedup_passages
from adloom.llm.quality import assess_quality
from adloom.llm.token_files import read_token_files, write_token_files
from adloom.llm.toxicity import fit_toxicity_model
from adloom.sources.scratch import create_scratch_folder


def token_id_files(
    spark: SparkSession,
    input_dir: str,
    *,
    folder: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write documents to binary token files and read back each document's offset and checksum.

    If ``folder`` is omitted, the files are temporary and last only until the application exits.
    """
    folder = folder or create_scratch_folder(spark)
    docs = read_table(spark, input_dir, "documents")
    write_token_files(docs, folder, end_id=end_id, tokenizer_file=tokenizer_file)
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def class_model_scores(
    spark: SparkSession, input_dir: str, *, classes: int = 64
) -> DataFrame:
    """Train a class-based bigram model on 90% of the documents, then score all documents."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _is_held_out(folds=10, fold=0)
    model = fit_class_model(
        docs.filter(~held_out), ClassModelSettings(n_classes=classes)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def benchmark_contamination(
    spark: SparkSession, input_dir: str, *, window_words: int = 10
) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sequence_packing(
    spark: SparkSession,
    input_dir: str,
    *,
    sequence_tokens: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Pack documents into training sequences and return each chunk with its checksum."""
    docs = read_table(spark, input_dir, "documents")
    packer = BestFitPacker(sequence_tokens)
    chunks_df = pack_documents(
        docs, packer, end_id=end_id, tokenizer_file=tokenizer_file
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.3,
    examples_per_class: int = 10_000,
) -> DataFrame:
    """Train a toxicity model on labels from 75% of the documents, then score all documents."""
    docs, labels = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(folds=4, fold=2)
    model = fit_toxicity_model(docs, labels.filter(~held_out), examples_per_class)
    predicted = (F.col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def line_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean each document line by line and report its quality metrics and filter result."""
    quality_df = assess_quality(read_table(spark, input_dir, "documents"))
    clean_chars = F.length("clean_text").cast("bigint")
    return quality_df.withColumn("clean_chars", clean_chars).drop("clean_text")


def page_main_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    texts_df = extract_main_text(read_table(spark, input_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_blocks", "n_repeated")


def repeated_passages(
    spark: SparkSession, input_dir: str, *, unit: str = "sentence", min_words: int = 20
) -> DataFrame:
    """Deduplicate long passages across the corpus, keeping the first occurrence."""
    return dedup_passages(read_table(spark, input_dir, "documents"), unit, min_words)


def near_duplicate_documents(
    spark: SparkSession,
    input_dir: str,
    *,
    shingle_words: int = 4,
    threshold: float = 0.8,
) -> DataFrame:
    """Group near-duplicate documents by shingle similarity and keep the first of each group."""
    docs = read_table(spark, input_dir, "documents")
    return find_near_duplicate_groups(docs, MinHashScheme(shingle_words, threshold))


def fuzzy_line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate identical and near-identical lines across the corpus, keeping one per group."""
    return dedup_lines(read_table(spark, input_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    """Return whether a row is held out from training. Rows with a null ``doc_id`` always are."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % folds == fold, F.lit(True))
