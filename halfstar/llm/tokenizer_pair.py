"""Load two tokenizers, from Hugging Face or SentencePiece files, and encode the same text pieces with both."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from halfstar.llm.arrays import to_list_array
from halfstar.llm.bpe import byte_alphabet
from halfstar.llm.pieces import (
    split_into_pieces,
    read_tokenizer,
    validate_word_boundaries,
)

# Sentinel that replaces the ids of a text piece when the A or B tokens do not decode back to it.
UNDECODABLE_TOKEN = 2**31 - 1
# Serialised protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX_PROTO = bytes.fromhex("1a 02 18 00")


class Vocabulary(NamedTuple):
    """A byte-level tokenizer's JSON or a serialised SentencePiece model, plus the bytes each token id decodes to."""

    model: str | bytes
    spellings: pa.Array


def read_vocabulary(file_name: str, folder: str | None = None) -> Vocabulary:
    """Load a ``.json`` or SentencePiece file from ``folder`` (default ``$TOKENIZER_DIR``). No token may span two words."""
    if file_name.endswith(".json"):
        tokenizer_json = read_tokenizer(file_name, folder)
        alphabet = byte_alphabet()
        tokenizer = _load_byte_level_tokenizer(tokenizer_json)
        validate_word_boundaries(tokenizer)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        token_bytes = [
            bytes(map(alphabet.get, token)) if alphabet.keys() >= set(token) else b""
            for token in tokens
        ]
        return Vocabulary(tokenizer_json, pa.array(token_bytes, pa.binary()))

    model = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
    processor = _load_sentencepiece_model(model)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    token_bytes = pa.array(map(decode_token, range(len(processor))), pa.binary())
    if len(split_into_pieces(token_bytes)[0]) > len(token_bytes):
        raise ValueError(
            "The model must have no piece that goes on after the end of a word."
        )
    return Vocabulary(model, token_bytes)


def build_pair_encoder(shared: dict) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder for the vocabularies ``a`` and ``b`` in ``shared``.

    It maps each text piece to its A ids followed by the bitwise complements of its B ids.
    """
    vocabularies = [Vocabulary(*shared[side]) for side in "ab"]
    encoders = [_build_encoder(vocabulary.model) for vocabulary in vocabularies]

    def encode(pieces: pa.Array) -> pa.ListArray:
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        a_ids, b_ids = (
            pa.array(encoder(texts), pa.list_(pa.int32())) for encoder in encoders
        )
        is_lossless = np.ones(len(texts), bool)
        for ids, vocabulary in zip((a_ids, b_ids), vocabularies, strict=True):
            decoded = pc.binary_join(
                to_list_array(vocabulary.spellings.take(ids.values), ids.offsets), b""
            )
            is_lossless &= pc.equal(decoded, pieces.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )
        id_lists = pa.concat_arrays(
            [
                a_ids,
                to_list_array(~b_ids.values.to_numpy(), b_ids.offsets),
                to_list_array(np.int32([UNDECODABLE_TOKEN])),
            ]
        )
        interleave_indices = np.where(
            is_lossless[:, None],
            np.arange(2 * len(texts)).reshape(2, -1).T,
            len(id_lists) - 1,
        )
        interleaved = id_lists.take(interleave_indices.ravel())
        return to_list_array(interleaved.values, interleaved.offsets.to_numpy()[::2])

    return encode


def _build_encoder(model: str | bytes) -> Callable[[list[str]], list[list[int]]]:
    if isinstance(model, bytes):
        processor = _load_sentencepiece_model(model)
        return lambda texts: processor.encode(texts, num_threads=1)
    tokenizer = _load_byte_level_tokenizer(model)
    return lambda texts: [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def _load_byte_level_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _load_sentencepiece_model(model: bytes) -> SentencePieceProcessor:
    """Load the model without a dummy prefix: the leading space is added once per text for both tokenizers, not per piece."""
    return SentencePieceProcessor(model_proto=model + _NO_DUMMY_PREFIX_PROTO)
