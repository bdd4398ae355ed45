"""Tokenization and 64-bit hashing of words and word n-grams. Everything here runs on executors."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from halfstar.llm.arrays import lengths_to_offsets

# ASCII punctuation, plus the typographic quotes, dashes and marks that commonly lead or trail a word.
PUNCTUATION = string.punctuation + "‘’‚“”„«»‹›–—…¡¿"
# The multipliers of the SplitMix64 finalizer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class HashedWords(NamedTuple):
    """Dictionary-encoded word hashes: text ``i`` has the hashes ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> HashedWords:
    """Split texts on whitespace and hash the normalized words.

    Words are lowercased and stripped of surrounding punctuation. Punctuation-only words are not stripped.
    """
    tokens = pc.utf8_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    lowered = pc.utf8_lower(encoded.dictionary)
    trimmed = pc.utf8_trim(lowered, PUNCTUATION)
    normalized = pc.if_else(pc.equal(trimmed, ""), lowered, trimmed).cast(pa.binary())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    vocabulary = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(normalized).to_numpy() > 0)[codes]
    return HashedWords(
        vocabulary.dictionary.to_numpy(),
        vocabulary.indices.to_numpy()[codes[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``ngram_size`` consecutive word hashes."""
    count = max(0, len(word_hashes) - ngram_size + 1)
    ngram_hashes = word_hashes[:count].astype(np.uint64)
    for start in range(1, ngram_size):
        ngram_hashes *= _MIX_FIRST
        ngram_hashes += word_hashes[start : start + count]
    return mix_hash64(ngram_hashes)
