"""Line-level cleaning: drop non-prose lines, then reject documents that lose too much text.

All logic uses per-row column expressions, so there are no shuffles or Python UDFs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.expressions import let

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
POSITION_MASK = (1 << 31) - 1

# Sentence terminators, punctuation runs that are rare in prose, and menu item separators.
SENTENCE_END_PATTERN = "[.!?…。！？।؟]"
PUNCTUATION_RUN_PATTERN = "[#*$%&<>!?=~^_+@]{2,}+"
MENU_SEPARATOR_PATTERN = "[|•›→]| [>/·] "
# A pattern is dense in a line if it matches at least twice and at least once per this many chars.
CHARS_PER_MARK = 32

# Menu and boilerplate phrases only count in short lines, since prose may also mention them.
SHORT_LINE_CHARS = 200
MENU_ITEMS = (
    "home",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "log in",
    "sign in",
    "sign up",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "we use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)
RULES = ("navigation", "boilerplate", "punctuation")


def clean_documents(
    docs: DataFrame,
    max_lost_percent: int = 30,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Remove lines of ``text`` that violate a rule and flag which documents to keep.

    Returns every row with the following columns added, replacing any with the same name:

    - ``clean_text``: the passing lines, in order; ``lost_chars``: the removed lines' total length.
    - ``navigation_lines``, ``boilerplate_lines``, ``punctuation_lines``: lines removed per rule
      (see ``first_violated_rule``).
    - The ``compute_text_metrics`` fields for the original text, and ``base_failed``: whether it has
      fewer than ``min_words`` words, or over ``max_repeat_percent`` of them in repeated windows.
    - ``kept``: ``base_failed`` is false and at most ``max_lost_percent`` of characters were removed.

    Null text is treated as empty: all counts are 0 and it fails the minimum word count. Long texts
    are not truncated, and limits are inclusive. Rows are evaluated independently, so duplicate rows
    get identical results and empty input produces empty output.
    """
    text = coalesce(F.col("text"), lit(""))
    # Use a generator, since the optimizer would inline a plain column into every downstream use.
    metrics_df = docs.select(
        struct("*").alias("row"),
        inline(
            array(
                struct(
                    compute_text_metrics(text).alias("base"),
                    _clean_text(text).alias("lines"),
                )
            )
        ),
    )
    base, lines = F.col("base"), F.col("lines")
    base_failed = (base.n_words < min_words) | (
        100 * base.n_repeat_words > max_repeat_percent * base.n_words
    )
    new_cols = {
        **{name: base[name] for name in metrics_df.schema["base"].dataType.names},
        **{f"{rule}_lines": lines[rule] for rule in RULES},
        "lost_chars": lines.lost_chars,
        "clean_text": lines.clean_text,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (100 * lines.lost_chars <= max_lost_percent * lines.chars),
    }
    input_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() not in new_cols
    }
    return metrics_df.select(
        *(col.alias(name) for name, col in (input_cols | new_cols).items())
    )


def first_violated_rule(line: Column) -> Column:
    """Return the first rule a line violates, or null if it passes. Blank lines always pass.

    - ``navigation``: the line is dense in menu separators, or is a single menu item.
    - ``boilerplate``: the line is short and contains one of the ``BOILERPLATE_PHRASES``.
    - ``punctuation``: the line has no sentence terminator, or is dense in punctuation runs.
    """

    def is_dense(pattern: str) -> Column:
        min_matches = greatest(lit(2), length(line) / CHARS_PER_MARK)
        return regexp_count(line, lit(pattern)) >= min_matches

    is_short = length(line) <= SHORT_LINE_CHARS
    menu_item_pattern = rf"(?iU)^\W*(?:{'|'.join(MENU_ITEMS)})\W*$"
    return (
        when(~line.rlike(NON_WHITESPACE_PATTERN), None)
        .when(
            is_dense(MENU_SEPARATOR_PATTERN)
            | (is_short & line.rlike(menu_item_pattern)),
            "navigation",
        )
        .when(
            is_short & lower(line).rlike("|".join(BOILERPLATE_PHRASES)), "boilerplate"
        )
        .when(
            ~line.rlike(SENTENCE_END_PATTERN) | is_dense(PUNCTUATION_RUN_PATTERN),
            "punctuation",
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any eight-word window that occurs more than once.
    """

    def build_metrics(words: Column) -> Column:
        lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_window_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    # In Java regexes, this character class matches exactly the ASCII whitespace characters.
    return let(array_remove(split(text, r"\s"), ""), build_metrics)


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_window_words(words: Column) -> Column:
    """Count words in repeated windows, prefiltering by hash so few are built and compared."""

    def build_window(start: Column) -> Column:
        window_text = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(window_text.alias("words"), start.alias("start"))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = transform(_duplicate_hash_positions(hashes), build_window)
        starts = sort_array(
            _keep_duplicates_by_key(candidates, lambda window: window.words).start
        )
        return when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(starts, _count_covered_words)
        )

    return when(
        size(words) > REPEAT_WINDOW, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each eight-word window by combining two-word hashes, then four-word hashes."""

    def merge_halves(
        halves: Column, width: int, combine: Callable[[Column, Column], Column]
    ) -> Column:
        count = size(halves) - width
        return zip_with(
            F.slice(halves, 1, count), F.slice(halves, 1 + width, count), combine
        )

    bigram_hashes = merge_halves(words, 1, lambda left, right: xxhash64(left, right))
    fourgram_hashes = let(
        bigram_hashes,
        lambda hashes: merge_halves(
            hashes, 2, lambda a, b: shiftleft(a, 1).bitwiseXOR(b)
        ),
    )
    return let(
        fourgram_hashes,
        lambda hashes: merge_halves(
            hashes, 4, lambda a, b: shiftleft(a, 2).bitwiseXOR(b)
        ),
    )


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return positions of hashes whose high bits collide. The low bits store the position."""
    packed = transform(
        hashes, lambda value, pos: value.bitwiseAND(~POSITION_MASK).bitwiseOR(pos)
    )
    duplicates = _keep_duplicates_by_key(
        packed, lambda value: value.bitwiseAND(~POSITION_MASK)
    )
    return transform(
        duplicates, lambda value: value.bitwiseAND(POSITION_MASK).cast("int")
    )


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, i - 1)), key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows at ``starts``, which must be ascending."""
    new_word_counts = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(new_word_counts, lit(0), lambda acc, count: acc + count)


def _clean_text(text: Column) -> Column:
    def summarize_lines(lines: Column) -> Column:
        def count_violations(rule: str) -> Column:
            return size(F.filter(lines, lambda line: line.rule == rule)).cast("bigint")

        passed = F.filter(lines, lambda line: line.rule.isNull()).text
        failed = F.filter(lines, lambda line: line.rule.isNotNull()).text
        return struct(
            concat_ws("\n", passed).alias("clean_text"),
            length(text).cast("bigint").alias("chars"),
            length(concat_ws("", failed)).cast("bigint").alias("lost_chars"),
            *(count_violations(rule).alias(rule) for rule in RULES),
        )

    def classify_line(line: Column) -> Column:
        return struct(line.alias("text"), first_violated_rule(line).alias("rule"))

    return let(transform(split(text, "\n"), classify_line), summarize_lines)
