"""Partial alignments of two tokenizations, A and B, modelled as a monoid. All of this module runs on executors.

A *cut* is a byte offset where a token ends in both tokenizations, and a *group* is the tokens between two consecutive
cuts. A byte range owns the tokens that end inside it. Its fragment consists of an open prefix up to the first cut, the
closed groups between cuts, and an open suffix. Merging two fragments closes the group that spans their boundary. The
merge is associative, so the ranges of a text can be aligned independently and combined in a tree of any shape.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_EMPTY_ARRAY = np.empty(0, np.int32)


class Tokens(NamedTuple):
    """Token ids from both tokenizers, with token counts per closed group. An open prefix or suffix has no sizes."""

    a_ids: np.ndarray = _EMPTY_ARRAY
    b_ids: np.ndarray = _EMPTY_ARRAY
    a_sizes: np.ndarray = _EMPTY_ARRAY
    b_sizes: np.ndarray = _EMPTY_ARRAY


class Fragment(NamedTuple):
    """The partial alignment of one byte range. ``Fragment()`` is the identity element.

    If the range has no cut, ``closed`` is None and all tokens are in the prefix.
    """

    prefix: Tokens = Tokens()
    closed: Tokens | None = None
    suffix: Tokens = Tokens()


def build_fragment(
    a_ids: np.ndarray,
    a_ends: np.ndarray,
    b_ids: np.ndarray,
    b_ends: np.ndarray,
    span: range,
) -> Fragment:
    """Build the fragment for the tokens whose last byte lies in ``span``, given the end offsets of all tokens."""
    a_slice, b_slice = (
        slice(*ends.searchsorted([span.start, span.stop], "right"))
        for ends in (a_ends, b_ends)
    )
    a_ids, a_ends, b_ids, b_ends = (
        a_ids[a_slice],
        a_ends[a_slice],
        b_ids[b_slice],
        b_ends[b_slice],
    )
    end_counts = np.zeros(span.stop + 1, np.int8)
    end_counts[a_ends] = 1
    end_counts[b_ends] += 1
    a_cuts, b_cuts = (
        (end_counts[ends] == 2).nonzero()[0].astype(np.int32) + 1
        for ends in (a_ends, b_ends)
    )
    if not len(a_cuts):
        return Fragment(Tokens(a_ids, b_ids))
    sizes = (cuts[1:] - cuts[:-1] for cuts in (a_cuts, b_cuts))
    return Fragment(
        Tokens(a_ids[: a_cuts[0]], b_ids[: b_cuts[0]]),
        Tokens(a_ids[a_cuts[0] : a_cuts[-1]], b_ids[b_cuts[0] : b_cuts[-1]], *sizes),
        Tokens(a_ids[a_cuts[-1] :], b_ids[b_cuts[-1] :]),
    )


def merge_fragments(left: Fragment | None, right: Fragment | None) -> Fragment | None:
    """Merge the fragments of two adjacent ranges.

    None marks an invalid range, whose tokens do not reproduce its text, and propagates to the result.
    """
    if left is None or right is None:
        return None
    if left.closed is None:
        return right._replace(prefix=_concat_tokens(left.prefix, right.prefix))
    boundary_tokens = _concat_tokens(left.suffix, right.prefix)
    if right.closed is None:
        return left._replace(suffix=boundary_tokens)
    group = boundary_tokens._replace(
        a_sizes=np.int32([len(boundary_tokens.a_ids)]),
        b_sizes=np.int32([len(boundary_tokens.b_ids)]),
    )
    return Fragment(
        left.prefix, _concat_tokens(left.closed, group, right.closed), right.suffix
    )


def extract_token_groups(whole_text: Fragment | None) -> Tokens:
    """Return all groups of a text, or no groups if it is invalid. Its start counts as a cut, closing the prefix."""
    return merge_fragments(Fragment(closed=Tokens()), whole_text or Fragment()).closed


def serialize_fragment(fragment: Fragment | None) -> list[bytes] | None:
    """Serialize a fragment for storage in an ``array<binary>`` column."""
    return fragment and [
        values.tobytes() for part in fragment if part is not None for values in part
    ]


def deserialize_fragment(arrays: list[bytes] | None) -> Fragment | None:
    """Restore a fragment from the output of :func:`serialize_fragment`."""
    if arrays is None:
        return None
    values = [np.frombuffer(array, np.int32) for array in arrays]
    num_fields = len(Tokens._fields)
    prefix, *closed, suffix = (
        Tokens(*values[start : start + num_fields])
        for start in range(0, len(values), num_fields)
    )
    return Fragment(prefix, closed[0] if closed else None, suffix)


def _concat_tokens(*parts: Tokens) -> Tokens:
    return Tokens(*map(np.concatenate, zip(*parts, strict=True)))
