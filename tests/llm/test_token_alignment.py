"""Tests for cross-tokenizer alignment against unchunked encoding with both libraries, and for fragment monoid laws."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.fragments import (
    Fragment,
    merge_fragments,
    build_fragment,
    serialize_fragment,
    deserialize_fragment,
)
from halfstar.llm.token_alignment import ChunkingConfig, align_tokens
from halfstar.llm.token_links import compute_link_statistics
from halfstar.llm.tokenizer_pair import read_vocabulary
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups_sha256",
)


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabulary(queries.BYTE_TOKENIZER), read_vocabulary(
        queries.PIECE_TOKENIZER
    )


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference function that aligns an unchunked text into groups of (A token IDs, B token IDs)."""
    tokenizer_a = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER)
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_TOKENIZER)
    )
    pieces = [tokenizer_b.id_to_piece(token_id) for token_id in range(len(tokenizer_b))]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]

    def align_text(text):
        if (
            not text
            or b"".join(b_bytes[token_id] for token_id in tokenizer_b.encode(text))
            != f" {text}".encode()
        ):
            return []
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text)
        # A byte-level token has one character per byte.
        byte_lengths = (
            map(len, encoding.tokens),
            (len(b_bytes[token_id]) for token_id in b_ids),
        )
        a_ends, b_ends = (
            {end: i for i, end in enumerate(accumulate(side, initial=0))}
            for side in byte_lengths
        )
        a_ids = encoding.ids
        boundaries = sorted(a_ends.keys() & b_ends.keys())
        return [
            (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
            for start, stop in pairwise(boundaries)
        ]

    return align_text


def reference_statistics(rows, align_fn):
    aligned = [(doc_id, align_fn(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_count_by_b = Counter()
    for (_, b), count in link_counts.items():
        max_count_by_b[b] = max(max_count_by_b[b], count)
    doc_stats = []
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        scores = (
            sum(link_counts[link] == max_count_by_b[link[1]] for link in links),
            sum(link_counts[link] for link in links),
        )
        doc_stats.append(
            (
                doc_id,
                *sizes,
                *scores,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return [
        (*link, count, count == max_count_by_b[link[1]])
        for link, count in link_counts.items()
    ], doc_stats


def make_edge_case_rows():
    rng = random.Random(0)
    substrings = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "a",
        "Th",
        "ing",
        "'s",
        ".",
        ",",
        "12",
        "é",
        "日本",
        "😀",
        " ",
        "<s>",
        "…",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "ends in a space ",
        "<s> </s> <unk> <0x41>",
        "▁",
        "fine " * 99 + "but ▁ spoils it",
    ]
    texts += ["".join(rng.choices(substrings, k=rng.randrange(120))) for _ in range(60)]
    return [*enumerate(texts), (None, texts[4]), (4, texts[4]), (4, texts[5])]


@given(
    st.sets(st.integers(1, 30)),
    st.sets(st.integers(1, 30)),
    st.lists(st.integers(0, 30), min_size=2, max_size=2),
)
@settings(deadline=None)
def test_fragments_form_a_monoid(a_ends, b_ends, split_points):
    a, b = (np.int32(sorted(ends)) for ends in (a_ends, b_ends))
    x, y, z = (
        build_fragment(a, a, -b, b, range(*span))
        for span in pairwise([0, *sorted(split_points), 30])
    )
    expected = serialize_fragment(build_fragment(a, a, -b, b, range(30)))
    assert (
        serialize_fragment(merge_fragments(merge_fragments(x, y), z))
        == serialize_fragment(merge_fragments(x, merge_fragments(y, z)))
        == expected
    )
    assert (
        serialize_fragment(
            reduce(
                merge_fragments,
                [Fragment(), deserialize_fragment(expected), Fragment()],
            )
        )
        == expected
    )
    assert merge_fragments(x, None) is merge_fragments(None, x) is None


def test_deep_merge_tree_of_small_chunks_matches_unchunked_alignment(
    table, vocabularies, plain_groups
):
    rows = make_edge_case_rows()
    result_df = align_tokens(
        with_conflicting_columns(table(DOCS_SCHEMA, rows)),
        *vocabularies,
        ChunkingConfig(chunk_bytes=13, fan_in=4),
    )

    def to_columns(groups):
        sides = [[group[side] for group in groups] for side in (0, 1)]
        return *(sum(side, []) for side in sides), *(
            list(map(len, side)) for side in sides
        )

    assert_same_rows(
        result_df, [(doc_id, *to_columns(plain_groups(text))) for doc_id, text in rows]
    )


def test_link_statistics_match_reference_on_edge_case_and_long_texts(
    table, vocabularies, plain_groups
):
    rows = [*make_edge_case_rows(), (1_000, " ".join(words(90_000, "long")))]
    binary_df = table("doc_id bigint, text binary", [(1_001, b"caf\xe9")])
    invalid_utf8_df = binary_df.withColumn("text", col("text").cast("string"))
    pairs_df, doc_stats_df = compute_link_statistics(
        table(DOCS_SCHEMA, rows).union(invalid_utf8_df), *vocabularies
    )
    expected_pairs, expected_doc_stats = reference_statistics(
        [*rows, (1_001, None)], plain_groups
    )
    assert_same_rows(pairs_df, expected_pairs)
    assert_same_rows(doc_stats_df.select(*COLUMNS), expected_doc_stats)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_tokens(table, vocabularies, rows):
    pairs_df, doc_stats_df = compute_link_statistics(
        table(DOCS_SCHEMA, rows), *vocabularies
    )
    assert pairs_df.isEmpty()
    assert_same_rows(
        doc_stats_df.select(*COLUMNS),
        [(doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows],
    )


def test_sample_corpus_matches_reference(spark, small_dir, plain_groups):
    rows = (
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    assert_same_rows(
        queries.token_alignment(spark, small_dir),
        reference_statistics(rows, plain_groups)[1],
    )
