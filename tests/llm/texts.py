"""Helpers for building small test corpora. All text, including malformed text, is synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adloom.llm.tokenizer import DEFAULT_VOCABULARY
from adloom.session import create_literal_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row words lines count score kept verdict outcome host group a.b".split()
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "One",
    "two WORDS",
    "Just three words",
    "--- *** ... !!! ??? ///",
    "ÉCOLE école İstanbul ΟΔΟΣ. Straße K",
    "Café ́mark no break line\x85next \x1c \x00 nul",
    "\U0001f4fa 日本語の文です。 it's <|endoftext|> </S> </s>",
    "windows\r\nline ends\r\nline ends\r\n",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random pseudo-words, nearly all of them distinct."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def sentence(rng: random.Random, n_words: int = 12) -> str:
    return " ".join(words(rng, n_words)).capitalize() + "."


def generate_prose(
    rng: random.Random, lines: int = 3, sentences_per_line: int = 2
) -> str:
    return "\n".join(
        " ".join(sentence(rng) for _ in range(sentences_per_line)) for _ in range(lines)
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    parts = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(parts)), n_edits), words(rng, n_edits), strict=True
    ):
        parts[index] = word
    return " ".join(parts)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case and long texts, null and extreme ids, and duplicate rows and ids."""
    rng = random.Random(1)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_prose(rng) for _ in range(20))])
    )
    long_rows = [
        (100, generate_prose(rng, lines=900)),
        (101, sentence(rng, 3000)),
        (102, "x" * 20_000),
    ]
    edge_id_rows = [
        (doc_id, generate_prose(rng)) for doc_id in (None, None, -5, 2**62, 20)
    ]
    return [
        *rows,
        *long_rows,
        *edge_id_rows,
        (None, None),
        rows[-1],
        rows[-1],
        (200, rows[-2][1]),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    docs = create_literal_df(spark, rows, "doc_id bigint, text string")
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return docs.withColumns(
        {"n_chars": F.length("text").cast("bigint"), **extra_columns}
    )


def reference_token_ids(
    text: str | None, vocabulary: str = DEFAULT_VOCABULARY
) -> list[int]:
    """Return the token ids from encoding the whole text directly with ``tokenizers``."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(vocabulary))


def vocabulary_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def write_corpus(folder: Path, rows: list[tuple]) -> str:
    """Write the four input tables, derived from ``(doc_id, text)`` rows, as Parquet."""
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    null_strings = pa.nulls(len(rows), pa.string())
    html = [text and f"<article><p>{text}</article>" for _, text in rows]
    urls = [
        (None, "", "no url", "https://example.org/a")[i % 4] for i in range(len(rows))
    ]
    toxic = [(0, 0, 1, None, 7)[i % 5] for i in range(len(rows))]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "n_chars": pa.nulls(len(rows), pa.int64()),
        },
        "benchmark": {"item_id": ids, "text": texts},
        "labels": {
            "doc_id": ids,
            "toxic": pa.array(toxic, pa.int32()),
            "text": null_strings,
        },
        "pages": {
            "page_id": ids,
            "url": pa.array(urls, pa.string()),
            "html": pa.array(html, pa.string()),
            "text": null_strings,
        },
    }
    for name, columns in tables.items():
        table = pa.table(
            columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, null_strings)
        )
        pq.write_table(
            table[:15] if name == "benchmark" else table, folder / f"{name}.parquet"
        )
    return str(folder)


def read_table_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet"), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
