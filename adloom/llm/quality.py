"""Line-first quality rules: remove the lines that are not prose, then judge what was lost.

Everything is an expression over one row, so the rules need no shuffle and no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.llm.corpus import text_or_empty, select_texts, unwrap_rows, wrap_rows
from adloom.llm.expressions import (
    bind,
    evaluate_once,
    split_lines,
    shingle_hashes,
    split_on_whitespace,
    total,
)

# Characters that are common in markup and spam but rare in prose.
_SYMBOL = r"[#*$%&|<>]"
# The end of a sentence: a mark before a space or the line's end, or one that needs no space.
_SENTENCE_END = r"""[.!?…]["')\]»”’]*+(?:\s|$)|[。！？؟।]"""
_REPEATED_MARKS = r"[!?]{2,}"
# What stands between the entries of a menu or a breadcrumb trail.
_MENU_SEPARATOR = r"[|•·›]| [>»/] "

# Lower-case patterns for whole lines that only lead somewhere else.
NAVIGATION_PHRASES = (
    "back to top",
    "click here.*",
    "continue reading",
    "(learn|read|show) more",
    "(log|sign) (in|out|up)",
    "(next|previous) (article|page|post)",
    "share (on \\w+|this( \\w+)?)",
    "skip to (main )?(content|navigation)",
)

# Lower-case patterns that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "(©|copyright) (\\(c\\) )?\\d{4}",
    "(cookie|privacy) policy",
    "(site uses|use of|we use) cookies",
    "enable javascript",
    "javascript (is disabled|is required|must be enabled)",
    "licensed under",
    "lorem ipsum",
    "released under .* licen[cs]e",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms (and conditions|of service|of use)",
)


@dataclass(frozen=True)
class QualityRules:
    """The thresholds. Shares of a line count per character."""

    # A line goes if it has several symbols, runs of "!" or "?", or menu separators, this densely.
    max_symbol_share: float = 0.1
    max_repeated_marks_share: float = 0.02
    max_separator_share: float = 0.025
    # A line of only capitals goes from this length on; phrases are sought up to this length.
    min_shouting_chars: int = 20
    max_notice_chars: int = 160
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A document goes if it loses more than this share of its characters with those lines.
    max_lost_share: float = 0.5
    # It also goes if it is too short, or too many of its words lie in windows that it repeats.
    min_words: int = 10
    repeat_window_words: int = 5
    max_repeat_percent: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Measure, clean and judge every row on its own, repeated rows alike.

    Measures of the original text, whose words are the runs between ASCII white space:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in a window that occurs twice or more), and
    ``base_failed`` if it is too short or too repetitive.

    Outcome of the line rules: ``clean_text``, ``n_lines_removed``, the ``lost_share`` of the
    characters and the ``faults`` found. A document is ``kept`` unless it failed the base or lost
    too much. A null or empty text has no words and is not kept.
    """
    verdict = evaluate_once(_assess_text(F.col("text"), rules)).alias("verdict")
    return select_texts(docs).select("doc_id", verdict).select("doc_id", "verdict.*")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their own columns and the cleaned text."""
    verdict = evaluate_once(_assess_text(text_or_empty("row.text"), rules)).alias(
        "verdict"
    )
    good = wrap_rows(docs).select("row", verdict).filter("verdict.kept")
    return unwrap_rows(good, F.col("verdict.clean_text"))


def first_failed_line_rule(
    line: Column, rules: QualityRules = QualityRules()
) -> Column:
    """The name of the first rule that the line breaks, or null. Blank lines break none."""
    length, lowered = F.length(line), F.lower(line)

    def dense(pattern: str, max_share: float) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            length * max_share, F.lit(1)
        )

    def says(phrases: tuple[str, ...], frame: str) -> Column:
        if not phrases:
            return F.lit(False)
        return (length <= rules.max_notice_chars) & lowered.rlike(
            frame.format("|".join(phrases))
        )

    shouts = (length >= rules.min_shouting_chars) & ~line.rlike(r"[\p{Ll}\p{Lo}]")
    return (
        F.when(~line.rlike(r"\S"), F.lit(None))
        .when(dense(_MENU_SEPARATOR, rules.max_separator_share), "navigation")
        .when(says(rules.navigation_phrases, r"^\P{{L}}*({})\P{{L}}*$"), "navigation")
        .when(says(rules.boilerplate_phrases, "{}"), "boilerplate")
        .when(dense(_SYMBOL, rules.max_symbol_share), "symbols")
        .when(dense(_REPEATED_MARKS, rules.max_repeated_marks_share), "repeated_marks")
        .when(shouts & (line != lowered), "shouting")
        .when(~line.rlike(_SENTENCE_END), "no_sentence")
    )


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def judge(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        base_failed = (words["n_words"] < rules.min_words) | (
            100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
        )
        return F.struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lines["lost_share"] <= rules.max_lost_share)).alias(
                "kept"
            ),
            *(
                lines[n].alias(n)
                for n in ("n_lines_removed", "lost_share", "faults", "clean_text")
            ),
        )

    judged_lines = F.transform(
        split_lines(text),
        lambda line: F.struct(
            line.alias("line"), first_failed_line_rule(line, rules).alias("fault")
        ),
    )
    measures = F.struct(
        bind(
            split_on_whitespace(text), lambda words: _word_metrics(words, rules)
        ).alias("words"),
        bind(judged_lines, _line_metrics).alias("lines"),
    )
    return bind(measures, judge)


def _line_metrics(judged: Column) -> Column:
    def chars(lines: Column) -> Column:
        return total(F.transform(lines, lambda line: F.length(line)))

    failed = F.filter(judged, lambda one: one["fault"].isNotNull())
    passed = F.filter(judged, lambda one: one["fault"].isNull())
    worded = F.filter(judged["line"], lambda line: line.rlike(r"\S"))
    return F.struct(
        (F.size(worded) - F.size(F.array_distinct(worded)))
        .cast("bigint")
        .alias("n_dup_lines"),
        F.size(failed).cast("bigint").alias("n_lines_removed"),
        (chars(failed["line"]) / F.greatest(chars(judged["line"]), F.lit(1))).alias(
            "lost_share"
        ),
        F.sort_array(F.array_distinct(failed["fault"])).alias("faults"),
        F.array_join(passed["line"], "\n").alias("clean_text"),
    )


def _word_metrics(words: Column, rules: QualityRules) -> Column:
    size = rules.repeat_window_words
    repeat_words = bind(
        shingle_hashes(words, size),
        lambda windows: _count_repeated_words(windows, size),
    )
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        repeat_words.cast("bigint").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column, size: int) -> Column:
    """How many words lie in a window whose hash recurs. Sorting puts equal hashes side by side."""

    def covered(ordered: Column) -> Column:
        def recurs(window: Column, at: Column) -> Column:
            neighbours = F.get(ordered, at - 1)["hash"], F.get(ordered, at + 1)["hash"]
            return window["hash"].isin(*neighbours)

        starts = F.filter(ordered, recurs)["start"]
        positions = F.flatten(
            F.transform(starts, lambda at: F.sequence(at, at + size - 1))
        )
        return F.size(F.array_distinct(positions))

    placed = F.transform(
        windows, lambda one, at: F.struct(one.alias("hash"), at.alias("start"))
    )
    all_differ = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_differ, 0).otherwise(bind(F.sort_array(placed), covered))
