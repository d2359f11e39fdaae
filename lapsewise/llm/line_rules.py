"""Line-level quality filtering: remove lines that fail the rules, and reject documents that lose too much text.

All logic uses per-row column expressions, so the job runs in a single pass with no shuffle or Python UDFs.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewise.llm.columns import let, total, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
MENU_SEPARATOR_PATTERN = " [|>»›•·] "
SENTENCE_END_PATTERN = r"""[.!?:;…。！？]["'”’»)\]]*\s*\z"""
REPEATED_PUNCTUATION_PATTERN = "[!?][!?]+"
SPACE_OR_PUNCTUATION_PATTERN = r"[\s\p{P}]*+"


@dataclass(frozen=True)
class LineRules:
    """Phrases and thresholds for rejecting lines and documents.

    A line is navigation if it matches one of ``menu_entries`` or if separators split it into short entries. It is
    boilerplate if it is short and contains one of ``notices``. It fails the punctuation check if it lacks terminal
    punctuation, or has too many symbols or runs of ``!`` and ``?`` per word. Lines with at least ``prose_words`` words
    do not need terminal punctuation.
    """

    menu_entries: tuple[str, ...] = (
        "home",
        "menu",
        "search",
        "next",
        "previous",
        "back to top",
        "skip to content",
        "read more",
        "share this",
        "log in",
        "sign in",
        "sign up",
        "about us",
        "contact us",
    )
    notices: tuple[str, ...] = (
        "all rights reserved",
        "©",
        "licensed under",
        "terms of use",
        "terms of service",
        "privacy policy",
        "cookie policy",
        "uses cookies",
        "use cookies",
        "enable javascript",
        "our newsletter",
        "lorem ipsum",
    )
    max_words_per_menu_entry: int = 4
    max_notice_chars: int = 200
    max_marks_per_word: float = 0.5
    prose_words: int = 20
    max_lost_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``cleaned_text``, the ``kept`` flag and the supporting quality metrics.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line), ``n_repeat_words`` and ``base_failed`` (too few words, or too many repeated words).
    Cleaning metrics: ``line_faults`` (one reason per removed line) and ``lost_share`` (the fraction of characters
    removed, excluding newlines).

    Blank lines are preserved. A null or empty text yields an empty ``cleaned_text`` and zero counts, and is rejected.
    A document exactly at a threshold is kept.
    """
    text = text_or_empty()

    def classify_line(line: Column) -> Column:
        return let(
            split_words(line),
            lambda words: struct(
                line.alias("text"),
                words.alias("words"),
                line_rejection_reason(line, size(words), rules).alias("fault"),
            ),
        )

    def compute_stats(lines: Column) -> Column:
        word_stats = let(
            flatten(lines["words"]),
            lambda words: _word_stats(words, rules.repeat_window),
        )
        return struct(word_stats.alias("words"), _line_stats(lines).alias("lines"))

    stat_fields = {
        "words": ("n_words", "word_chars", "n_repeat_words"),
        "lines": ("n_dup_lines", "cleaned_text", "line_faults", "lost_share"),
    }
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    # Stage the stats struct in the ``kept`` output column, since a temporary column could overwrite an input column.
    return (
        docs.withColumn(
            "kept", let(transform(split(text, "\n"), classify_line), compute_stats)
        )
        .withColumns(
            {
                name: col("kept")[group][name]
                for group, names in stat_fields.items()
                for name in names
            }
        )
        .withColumn("n_symbols", _count_matches(text, SYMBOL_PATTERN))
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~base_failed & (col("lost_share") <= rules.max_lost_share),
            }
        )
    )


def line_rejection_reason(
    line: Column, n_words: Column, rules: LineRules = LineRules()
) -> Column:
    """Return a line's rejection reason ('navigation', 'boilerplate' or 'punctuation'), or null if it passes."""
    is_menu = let(
        _count_matches(line, MENU_SEPARATOR_PATTERN),
        lambda n: (n >= 2) & (n_words - n <= rules.max_words_per_menu_entry * (n + 1)),
    )
    is_short = length(line) <= rules.max_notice_chars
    is_fragment = (n_words < rules.prose_words) & ~line.rlike(SENTENCE_END_PATTERN)
    is_noisy = (
        _count_matches(line, SYMBOL_PATTERN)
        + _count_matches(line, REPEATED_PUNCTUATION_PATTERN)
        > rules.max_marks_per_word * n_words
    )
    is_menu_entry = line.rlike(
        rf"(?i)\A{SPACE_OR_PUNCTUATION_PATTERN}{_build_alternation(rules.menu_entries)}{SPACE_OR_PUNCTUATION_PATTERN}\z"
    )
    return (
        when(n_words == 0, lit(None))
        .when(is_menu | is_menu_entry, "navigation")
        .when(
            is_short & line.rlike(f"(?i){_build_alternation(rules.notices)}"),
            "boilerplate",
        )
        .when(is_fragment | is_noisy, "punctuation")
    )


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _line_stats(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return length(array_join(selected_lines["text"], ""))

    rejected_lines = F.filter(lines, lambda line: line["fault"].isNotNull())
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    return struct(
        (size(non_blank_lines) - size(array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        array_join(
            F.filter(lines, lambda line: line["fault"].isNull())["text"], "\n"
        ).alias("cleaned_text"),
        rejected_lines["fault"].alias("line_faults"),
        (count_chars(rejected_lines) / greatest(count_chars(lines), lit(1))).alias(
            "lost_share"
        ),
    )


def _word_stats(words: Column, width: int) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        let(
            _window_hashes(words, width),
            lambda hashes: _count_words_in_repeated_windows(hashes, width),
        ).alias("n_repeat_words"),
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of each sliding window of ``width`` words by recursively hashing its two halves."""
    if width == 1:
        return transform(words, lambda word: xxhash64(word))
    half_width = (width + 1) // 2

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, width - half_width + 1, size(half_hashes))
        return transform(
            right_hashes,
            lambda right_hash, index: xxhash64(half_hashes[index], right_hash),
        )

    return let(_window_hashes(words, half_width), combine_halves)


def _count_words_in_repeated_windows(hashes: Column, width: int) -> Column:
    """Count the words covered by repeated windows. Sort to group duplicates only if any exist; most texts have none."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, index - 1)["window"],
                get(sorted_windows, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts,
                lambda start, index: least(get(starts, index + 1) - start, lit(width)),
            )
        )

    indexed_windows = transform(
        hashes,
        lambda window_hash, start: struct(
            window_hash.alias("window"), start.alias("start")
        ),
    )
    has_duplicates = size(array_distinct(hashes)) < size(hashes)
    return when(
        has_duplicates,
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
