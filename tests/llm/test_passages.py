"""Tests for passage deduplication, using a set-based reference and injected duplicates."""

import random
import re

import pytest
from hypothesis import given, settings, strategies

from adloom.llm.passages import MAX_SENTENCE_WORDS, dedup_passages, iter_unit_spans
from tests.compare import assert_rows_equal
from tests.llm.texts import documents, generate_prose, sentence, words


@settings(deadline=None, database=None)
@given(strategies.text("ab .!\n。", max_size=400))
def test_unit_spans_cover_text_without_gaps(text):
    for unit in ("paragraph", "line", "sentence"):
        parts = [text[start:end] for start, end in iter_unit_spans(text, unit)]
        assert "".join(parts) == text and all(parts)


@settings(deadline=None, database=None)
@given(
    strategies.lists(strategies.text("aBß,\xa0", min_size=1, max_size=3), min_size=20)
)
def test_long_sentences_are_split_at_word_boundaries(parts):
    text = " ".join(parts)
    units = [
        text[start:end].split() for start, end in iter_unit_spans(text, "sentence")
    ]
    assert sum(units, []) == text.split() and max(map(len, units)) <= MAX_SENTENCE_WORDS


@pytest.mark.parametrize(("unit", "ending"), [("line", "\n"), ("paragraph", "\n \n")])
def test_keeps_only_first_occurrence_of_each_unit(spark, unit, ending):
    rng = random.Random(11)
    pool = [f"\U0001f4fa {sentence(rng, 3)}" for _ in range(60)]
    styles = (str, str.upper, lambda text: text.replace(" ", ",  "))
    corpus = [
        [rng.choice(styles)(u) + ending for u in rng.choices(pool, k=5)]
        for _ in range(30)
    ]
    seen, expected = set(), []
    for doc_id, units in enumerate(corpus):
        deduped_text = ""
        for unit_text in units:
            normalised = tuple(re.findall(r"\w+", unit_text.lower()))
            deduped_text += "" if normalised in seen else unit_text
            seen.add(normalised)
        expected.append((doc_id, deduped_text, len("".join(units)) - len(deduped_text)))
    docs = documents(spark, enumerate(map("".join, corpus))).repartition(4)
    assert_rows_equal(
        dedup_passages(docs, unit, min_words=1).drop("removed_spans"), expected
    )


def test_removes_mid_line_duplicates_and_keeps_short_repeats(spark):
    rng = random.Random(12)
    passage = generate_prose(rng, 2, 3)
    unpunctuated = " ".join(words(rng, 150))
    short = sentence(rng)
    rows = [
        (
            doc_id,
            f"é {' '.join(words(rng, 5))} {shared}\n{generate_prose(rng)}\n{short}",
        )
        for doc_id, shared in [
            (1, passage),
            (None, passage),
            (2, unpunctuated),
            (3, unpunctuated),
        ]
    ]
    texts = dict(rows) | {4: "", 5: ""}
    docs = documents(spark, [*rows, rows[0], (4, None), (5, "")])
    actual = {row.doc_id: row for row in dedup_passages(docs).collect()}
    assert all(actual[doc_id].text == texts[doc_id] for doc_id in (1, 2, 4, 5))
    for doc_id, shared in ((None, passage), (3, unpunctuated)):
        ((start, end),) = actual[doc_id].removed_spans
        text = texts[doc_id]
        assert text[start:end] in shared and end - start > 0.75 * len(shared)
        assert actual[doc_id].text == text[:start] + text[end:] and text[end] == "\n"


def test_detects_fifty_word_duplicates_at_any_offset(spark):
    rng = random.Random(21)
    rows = []
    insert_offsets = {}

    def generate_document_words() -> list[str]:
        return " ".join(
            sentence(rng, rng.choice((4, 15, 16, 24, 90))) for _ in range(15)
        ).split()

    for doc_id in range(0, 1000, 2):
        source = generate_document_words()
        target = generate_document_words()
        start = rng.randrange(len(source) - 49)
        offset = rng.randrange(len(target) + 1)
        spliced = target[:offset] + source[start : start + 50] + target[offset:]
        rows += [(doc_id, " ".join(source)), (doc_id + 1, " ".join(spliced))]
        insert_offsets[doc_id + 1] = offset
    texts = dict(rows)
    for row in dedup_passages(documents(spark, rows)).collect():
        assert len(row.removed_spans) == (row.doc_id in insert_offsets)
        for span in row.removed_spans:
            first, last = (
                len(texts[row.doc_id][:pos].split()) - insert_offsets[row.doc_id]
                for pos in span
            )
            assert first <= MAX_SENTENCE_WORDS and last >= 50 - MAX_SENTENCE_WORDS


def test_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="unit must be"):
        dedup_passages(documents(spark, []), "chapter")
