"""Test the BPE automaton against sequential merge application and the tokenizers library."""

import hashlib
import json
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm import queries
from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.bpe import (
    WordEncoder,
    compile_tokenizer,
    decode_documents,
    encode_documents,
)
from halfstar.llm.merge_automaton import START_STATE, compile_merges
from halfstar.llm.pieces import PieceCache, read_tokenizer
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer_json(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(tokenizer_json):
    return Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer_json):
    return PieceCache(
        WordEncoder(compile_tokenizer(tokenizer_json)), capacity_bytes=300
    )


def apply_merges(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_automaton_acceptance_and_encoding_match_reference(seed):
    rng = random.Random(seed)
    merges = []
    token_symbols = [(0,), (1,)]
    for merged in range(2, 12):
        left, right = (
            min(rng.randrange(merged), rng.randrange(merged)) for _ in range(2)
        )
        merges.append((left, right, merged))
        token_symbols.append(token_symbols[left] + token_symbols[right])
    automaton = compile_merges(12, [0, 1], merges)

    for tokens in product(range(12), repeat=3):
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        assert (state is not None) == (
            apply_merges(sum((token_symbols[token] for token in tokens), ()), merges)
            == list(tokens)
        )
    all_words = [
        word for length in range(1, 9) for word in product((0, 1), repeat=length)
    ]
    ids, offsets = automaton.encode(
        np.concatenate(all_words), lengths_to_offsets(list(map(len, all_words)))
    )
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == [
        apply_merges(word, merges) for word in all_words
    ]


FRAGMENTS = st.sampled_from(
    [*" \n\t.,'sAé1<\u0301\u00a0\u2029日", "<|endoftext|>"]
) | st.characters(codec="utf-8")


@settings(deadline=None, max_examples=400, database=None)
@given(
    texts=st.lists(
        st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4
    )
)
def test_token_ids_match_library_for_arbitrary_text(library, forgetful_encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert forgetful_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encode_and_decode_match_library_on_edge_cases(table, tokenizer_json, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(words(20_000, "long"))),
        (7, "twice"),
        (7, "twice"),
    ]
    encoded_rows = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, tokens, library.decode(tokens, skip_special_tokens=False))
        for doc_id, tokens in encoded_rows
    ]
    assert_same_rows(
        encode_documents(
            with_conflicting_columns(table(DOCS_SCHEMA, rows)), tokenizer_json, True
        ),
        expected,
    )
    assert encode_documents(table(DOCS_SCHEMA, []), tokenizer_json).count() == 0

    encoded_df = table(
        "doc_id bigint, ids array<int>",
        [*encoded_rows, (90, None), (91, [None, -1, 10**6, 160])],
    )
    expected_texts = [(doc_id, text) for doc_id, _, text in expected] + [
        (90, ""),
        (91, library.decode([160])),
    ]
    assert_same_rows(decode_documents(encoded_df, tokenizer_json), expected_texts)


def test_rejects_unsupported_tokenizers():
    tokenizer_config = json.loads(read_tokenizer(queries.BYTE_TOKENIZER))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="must split"):
        compile_tokenizer(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="before its parts"):
        compile_merges(4, [0, 1], [(2, 0, 3), (0, 1, 2)])


def test_round_trip_digests_match_library_on_sample_corpus(spark, medium_dir):
    library = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected = []
    for doc in queries.read_corpus_table(spark, medium_dir).collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert_same_rows(queries.bpe_round_trip(spark, medium_dir), expected)
