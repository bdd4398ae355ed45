"""Text metrics for quality filtering rules, computed with built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_WINDOW_WORDS = 3


def with_text_metrics(df: DataFrame, text: Column) -> DataFrame:
    """Add the following bigint columns, computed over the full ``text``. Null text is treated as empty.

    - ``n_words``: runs of characters other than ASCII whitespace. ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of ``#*$%&|<>``. ``n_capitals``: uppercase letters.
    - ``n_non_letters``: code points in words that are neither letters nor combining marks.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once, including its first occurrence.

    All counts are exact, and none is more expensive than sorting the words.
    """
    text = coalesce(text, lit(""))
    words, normalized_text, lines, windows = map(
        col, ("_words", "_spaced", "_lines", "_windows")
    )
    tokenized_df = (
        df.withColumn("_spaced", regexp_replace(text, r"[\x09-\x0D]", " "))
        .withColumn(
            "_lines",
            F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)),
        )
        .withColumn("_words", array_remove(split(normalized_text, " "), ""))
        .withColumn("_windows", _sliding_windows(words))
        .withColumn(
            "_sorted",
            when(size(array_distinct(windows)) < size(windows), _sort_windows(windows)),
        )
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(normalized_text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": coalesce(_count_words_in_repeats(col("_sorted")), lit(0)),
        "n_capitals": regexp_count(normalized_text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(normalized_text, lit(r"[^\p{L}\p{M} ]")),
    }
    # The generator blocks predicate pushdown. A pushed-down filter would re-split the text for every word.
    metrics = inline(
        array(
            struct(
                *(count.cast("bigint").alias(name) for name, count in counts.items())
            )
        )
    )
    return tokenized_df.select(*df.columns, metrics)


def _sliding_windows(words: Column) -> Column:
    def build_window(_word: Column, start: Column) -> Column:
        return concat_ws(
            " ", *(get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )

    return transform(
        F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0))),
        build_window,
    )


def _sort_windows(windows: Column) -> Column:
    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("words"), start.alias("start")),
    )
    return sort_array(indexed_windows)


def _count_words_in_repeats(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        return (window.words == get(sorted_windows, index - 1).words) | (
            window.words == get(sorted_windows, index + 1).words
        )

    def get_word_positions(window: Column) -> Column:
        return array(*(window.start + offset for offset in range(_WINDOW_WORDS)))

    return array_size(
        array_distinct(
            flatten(
                transform(F.filter(sorted_windows, is_duplicate), get_word_positions)
            )
        )
    )
