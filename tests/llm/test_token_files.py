"""Round-trip tests for Simple-8b encoding and token files."""

import struct
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.pieces import read_tokenizer
from halfstar.llm.simple8b import IDS_PER_BLOCK, PackedIds, pack
from halfstar.llm.token_files import read_token_files, write_token_files
from halfstar.session import settings as session_settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def test_pack_matches_hand_computed_word():
    packed = pack(np.array([7, 9, 7, 8, 7, 9]))
    assert packed.alphabet.tolist() == [7, 9, 8]
    assert packed.words.tolist() == [10 << 60 | 1 << 50 | 2 << 30 | 1 << 10]


def test_rare_id_is_escaped_without_increasing_bit_width():
    packed = pack(np.array([5] * 30 + [50_000] + [5] * 269))
    assert packed.words.tolist() == [2 << 60 | 1 << 30, 0]
    assert packed.escapes.tolist() == [1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 17), st.integers(1, 900)), max_size=8), st.data()
)
def test_pack_round_trips_arbitrary_ids_and_ranges(segments, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            np.empty(0, int),
            *(rng.integers(2**bits, size=size) for bits, size in segments),
        ]
    )
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    packed = PackedIds.from_bytes(pack(ids).to_bytes())
    assert packed.unpack().tolist() == ids.tolist()
    assert packed.unpack(start, stop).tolist() == ids[start:stop].tolist()


def test_block_decodes_independently_with_large_vocabulary():
    ids = np.random.default_rng(1).permutation(200_000)
    packed = PackedIds.from_bytes(pack(ids).to_bytes())
    block_slice = slice(*packed.word_offsets[3:5])
    masked_words = np.zeros_like(packed.words)
    masked_words[block_slice] = packed.words[block_slice]
    id_range = (3 * IDS_PER_BLOCK, 4 * IDS_PER_BLOCK)
    assert (
        packed._replace(words=masked_words).unpack(*id_range).tolist()
        == ids[slice(*id_range)].tolist()
    )
    assert packed.unpack().tolist() == ids.tolist()


def test_edge_case_rows_are_stored_contiguously_in_doc_id_order(spark, table, tmp_path):
    tokenizer_json = read_tokenizer(queries.BYTE_TOKENIZER)
    path = str(tmp_path / "tokens")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "last"),
        (-5, " ".join(words(20_000, "long"))),
        (30, "twice"),
        (30, "twice"),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(table(DOCS_SCHEMA, rows[::-1])),
            path,
            tokenizer_json,
            50_256,
        )

    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        expected.append(
            (
                doc_id,
                offset,
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 50_256],
            )
        )
        offset += len(expected[-1][2])
    assert len(list((tmp_path / "tokens").glob("part-*"))) > 3
    assert_same_rows(
        read_token_files(spark, path).select("doc_id", "start", "ids"), expected
    )


def test_empty_corpus_round_trips_and_existing_path_is_not_overwritten(
    spark, table, tmp_path
):
    args = (
        table(DOCS_SCHEMA, []),
        str(tmp_path / "tokens"),
        read_tokenizer(queries.BYTE_TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, args[1]).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_sample_document_checksums_match_reference(spark, medium_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.BYTE_TOKENIZER))
    expected = []
    offset = 0
    for doc in sorted(queries.read_corpus_table(spark, medium_dir).collect()):
        ids = [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 2]
        expected.append(
            (
                doc.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert_same_rows(queries.packed_token_files(spark, medium_dir), expected)
