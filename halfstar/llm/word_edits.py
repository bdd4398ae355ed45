"""Word-level edit distance between arrays, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    decode,
    floor,
    get,
    greatest,
    levenshtein,
    lit,
    lpad,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from halfstar.llm.expressions import let

_ANCHOR_SPACING = 8
# Start of a contiguous range of over a million code points that contains no surrogates.
_FIRST_CODE_POINT = 0x10000


def within_edit_distance(first: Column, second: Column, max_edits: Column) -> Column:
    """Return whether the arrays differ by at most ``max_edits`` insertions, deletions and substitutions.

    The result is exact. Cheap bounds resolve nearly all pairs; only the rest need the full quadratic-time computation.
    """
    n_mismatches = size(
        array_remove(
            zip_with(first, second, lambda left, right: left.eqNullSafe(right)), True
        )
    )
    is_repetitive = size(array_distinct(first)) * _ANCHOR_SPACING < size(first)
    return (
        when(n_mismatches <= max_edits, True)
        .when(
            (_set_lower_bound(first, second) > max_edits)
            | (_set_lower_bound(second, first) > max_edits),
            False,
        )
        .when(
            is_repetitive
            & (
                greatest(
                    _multiset_lower_bound(first, second),
                    _multiset_lower_bound(second, first),
                )
                > max_edits
            ),
            False,
        )
        .when(_anchored_upper_bound(first, second) <= max_edits, True)
        .when(
            size(array_except(_bigram_hashes(first), _bigram_hashes(second)))
            > 2 * max_edits,
            False,
        )
        .otherwise(_edit_distance(first, second) <= max_edits)
    )


def _set_lower_bound(source: Column, target: Column) -> Column:
    """Return a lower bound: one edit per distinct word found only in ``source``, plus its length deficit."""
    return size(array_except(source, target)) + _length_deficit(source, target)


def _multiset_lower_bound(source: Column, target: Column) -> Column:
    """Return the same lower bound, counting every occurrence. More expensive, but tighter for repetitive arrays."""

    def count_occurrences(source_only_words: Column) -> Column:
        return size(
            F.filter(source, lambda word: array_contains(source_only_words, word))
        )

    return let(array_except(source, target), count_occurrences) + _length_deficit(
        source, target
    )


def _length_deficit(source: Column, target: Column) -> Column:
    return greatest(size(target) - size(source), lit(0))


def _bigram_hashes(words: Column) -> Column:
    """Hash each word together with the next one. A single edit changes at most two bigrams."""
    return zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda word, next_word: xxhash64(word, next_word),
    )


def _edit_distance(first: Column, second: Column) -> Column:
    """Compute the exact word-level edit distance.

    ``levenshtein`` compares characters, so each word is encoded as one code point derived from its first position
    in ``first`` (0 if absent).
    """

    def encode_words(words: Column) -> Column:
        code_points = transform(
            words,
            lambda word: lpad(
                F.hex(array_position(first, word) + _FIRST_CODE_POINT), 8, "0"
            ),
        )
        return decode(unhex(array_join(code_points, "")), "UTF-32")

    return when(first == second, 0).otherwise(
        levenshtein(encode_words(first), encode_words(second))
    )


def _anchored_upper_bound(first: Column, second: Column) -> Column:
    """Return an upper bound by splitting both arrays at shared anchor words and summing the segment distances."""

    def split_segments(words: Column, positions: Column) -> Column:
        starts = array_prepend(positions, 1)
        stops = array_append(positions, size(words) + 1)
        return zip_with(
            starts, stops, lambda start, stop: F.slice(words, start, stop - start)
        )

    def sum_distances(anchors: Column) -> Column:
        distances = zip_with(
            split_segments(first, anchors.in_first),
            split_segments(second, sort_array(anchors.in_second)),
            _edit_distance,
        )
        return aggregate(distances, lit(0), lambda acc, x: acc + x)

    return let(
        let(_find_anchors(first, second), _filter_aligned_anchors), sum_distances
    )


def _find_anchors(first: Column, second: Column) -> Column:
    """Return the first positions, in both arrays, of a sample of their shared words.

    Each anchor needs a linear search, so anchors are spaced further apart in long arrays.
    """

    def find_positions(word: Column) -> Column:
        sides = {"in_first": first, "in_second": second}
        return struct(
            *(
                array_position(words, word).cast("int").alias(name)
                for name, words in sides.items()
            )
        )

    spacing = greatest(lit(_ANCHOR_SPACING), floor(sqrt(size(first)) / 4))
    return transform(
        F.filter(
            array_intersect(first, second), lambda _, index: (index + 1) % spacing == 0
        ),
        find_positions,
    )


def _filter_aligned_anchors(anchors: Column) -> Column:
    """Keep the anchors whose distance from the previous anchor is similar in both arrays.

    A word whose first occurrence was edited matches a distant position instead, which would misalign every segment
    up to that point.
    """

    def is_aligned(anchor: Column, index: Column) -> Column:
        previous = get(anchors, index - 1)
        first_gap, second_gap = (
            anchor[side] - coalesce(previous[side], lit(0))
            for side in ("in_first", "in_second")
        )
        return 2 * F.abs(first_gap - second_gap) <= first_gap

    return F.filter(anchors, is_aligned)
