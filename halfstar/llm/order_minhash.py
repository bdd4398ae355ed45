"""Near-duplicate document detection with Order MinHash (Marçais et al. 2019).

Each text is represented as a sequence of word shingles, labelled with their occurrence index. A sketch samples the
few shingles with the lowest hash values and lists them in text order. Two sketches collide only if both texts contain
those shingles in the same order, so Order MinHash tracks edit similarity, whereas plain MinHash measures only set
overlap. Candidate pairs that collide in a sketch are then verified with a banded word-level alignment.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    col,
    count,
    explode,
    greatest,
    struct,
    xxhash64,
)

from halfstar.llm.alignment import banded_lcs_length
from halfstar.llm.arrays import (
    to_list_array,
    split_batches_by_bytes,
    positions_within_runs,
    run_lengths,
)
from halfstar.llm.crowds import link_oversized_buckets
from halfstar.llm.documents import ROW_KEY, with_row_key, sanitize_text
from halfstar.llm.linking import coalesce_root_id, shared_buckets, similarity_classes
from halfstar.llm.staging import (
    deduplicate_by_hash,
    bloom_prefilter,
    stage,
    stage_with_cleanup,
)
from halfstar.llm.words import hash_ngrams, mix_hash64, split_words
from halfstar.operators.lookup import lookup_join
from halfstar.operators.sizing import repartition_if_small

_BATCH_BYTES = 2 * 1024**2
_INITIAL_BAND_WIDTH = 32
# Size, in 64-bit words, of each of the two compact sketches that prune most candidates before alignment.
_SKETCH_WORDS = 8
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "parity": pa.list_(pa.int64()), "signs": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Similarity is the fraction of the longer text's words matched, in order, by an alignment. It must be at least
    ``min_similarity``. A pair whose shingles have Jaccard index ``j`` collides in any given one of the ``sketches``
    with probability about ``j ** samples``. Under random word edits, the defaults miss about one pair in 200,000 at
    similarity 0.9, one in 200 at 0.85 and one in 12 at the threshold itself.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    samples: int = 2
    sketches: int = 64
    seed: int = 0


def cluster_near_duplicates(
    docs: DataFrame, copies: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the cluster) and ``class_size`` for each row of ``docs``.

    A cluster is a connected component of near-duplicates. Case, whitespace and punctuation around words are ignored.
    Texts are never truncated, and all texts without words, including nulls, form one cluster. Null ids sort last,
    and duplicate rows each count towards the cluster size. Empty input returns no rows. Extra columns are ignored,
    regardless of name.
    """
    return _assign_classes(with_row_key(docs), copies).select(
        "doc_id", col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, copies: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by :func:`cluster_near_duplicates`.

    The row with the smallest id is kept, with ties broken by hash.
    """
    rows = with_row_key(docs)
    representative_keys = (
        _assign_classes(rows, copies).select("first.sort_id", "first.row_id").distinct()
    )
    return (
        rows.dropDuplicates(ROW_KEY)
        .join(representative_keys, ROW_KEY, "left_semi")
        .select("row.*")
    )


def _assign_classes(rows: DataFrame, copies: NearDuplicateConfig) -> DataFrame:
    members = stage_with_cleanup(
        rows.sparkSession, lambda: _assign_group_ids(rows, copies)
    )
    representative = F.min(struct(*ROW_KEY, "doc_id")).alias("first")
    return lookup_join(
        members,
        group_id=members.groupBy("group_id").agg(
            representative, count("*").alias("class_size")
        ),
    )


def _assign_group_ids(rows: DataFrame, copies: NearDuplicateConfig) -> DataFrame:
    """Assign each row a ``group_id``. Texts are read twice so that words are stored only for those sharing a bucket."""
    texts = repartition_if_small(rows).select(
        *ROW_KEY, col("row.doc_id").cast("bigint"), sanitize_text("row.text")
    )
    texts = texts.toDF(*ROW_KEY, "doc_id", "text").withColumn(
        "text_id", xxhash64("text")
    )
    schema = "sort_id bigint, row_id bigint, doc_id bigint, text_id bigint, node_id bigint, parts array<bigint>"
    sketches = stage(
        texts.mapInArrow(partial(_sketch_texts, copies, with_words=False), schema),
        wide_rows=True,
    )
    # Texts with the same words map to one node, so exact duplicates do not inflate the buckets.
    unique_nodes = deduplicate_by_hash(sketches.drop(*ROW_KEY, "doc_id"), "node_id")
    candidates = shared_buckets(
        unique_nodes.select("node_id", explode("parts").alias("bucket_id"))
    )
    candidate_ids = stage(
        bloom_prefilter(
            unique_nodes.select("node_id", "text_id"), candidates, "node_id"
        )
    )
    nodes = _build_node_features(
        bloom_prefilter(texts.select("text_id", "text"), candidate_ids, "text_id"),
        copies,
    )
    link_oversized = partial(
        link_oversized_buckets,
        nodes,
        copies.min_similarity,
        _label_occurrences,
        partial(_are_near_duplicates, copies),
    )
    roots = similarity_classes(
        candidates,
        nodes,
        partial(_is_candidate_pair, copies),
        _alignment_test(copies),
        link_oversized,
    )
    members = lookup_join(sketches.select(*ROW_KEY, "doc_id", "node_id"), node_id=roots)
    return members.select(
        *ROW_KEY, "doc_id", coalesce_root_id("node_id").alias("group_id")
    )


def _build_node_features(texts: DataFrame, copies: NearDuplicateConfig) -> DataFrame:
    """Materialize one row per node with the features needed for pairwise comparison."""
    schema = "node_id bigint, parts array<bigint>, content binary"
    schema += (
        ", sketch struct<size: bigint, parity: array<bigint>, signs: array<bigint>>"
    )
    features = texts.select("text").mapInArrow(partial(_sketch_texts, copies), schema)
    return deduplicate_by_hash(stage(features, wide_rows=True), "node_id")


def _is_candidate_pair(
    copies: NearDuplicateConfig, first: Column, second: Column
) -> Column:
    """Check whether two compact sketches are close enough for the texts to be near-duplicates.

    The size difference and the parity Hamming distance are lower bounds on the number of unmatched words, but parity
    bits saturate. Long texts are pruned by their sign bits, whose Hamming distance is proportional to the angle
    between their bag-of-words vectors. The limit is six standard deviations above the expected distance.
    """

    def hamming_distance(field: str) -> Column:
        pairs = ((first[field][i], second[field][i]) for i in range(_SKETCH_WORDS))
        return reduce(add, (bit_count(left.bitwiseXOR(right)) for left, right in pairs))

    max_unmatched = (
        first.size
        + second.size
        - 2 * copies.min_similarity * greatest(first.size, second.size)
        + 1e-6
    )
    n_bits = 64 * _SKETCH_WORDS
    flip_prob = math.acos(copies.min_similarity) / math.pi
    max_sign_flips = n_bits * flip_prob + 6 * math.sqrt(
        n_bits * flip_prob * (1 - flip_prob)
    )
    return (
        greatest(hamming_distance("parity"), F.abs(first.size - second.size))
        <= max_unmatched
    ) & (hamming_distance("signs") <= max_sign_flips)


def _alignment_test(copies: NearDuplicateConfig) -> Callable[[Column, Column], Column]:
    def verify_pairs(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            [np.frombuffer(text.as_buffer(), np.uint32) for text in pair]
            for pair in zip(left_texts, right_texts)
        )
        return pa.array(
            [_are_near_duplicates(copies, *pair) for pair in pairs], pa.bool_()
        )

    return arrow_udf(verify_pairs, "boolean")


def _are_near_duplicates(
    copies: NearDuplicateConfig, first: np.ndarray, second: np.ndarray
) -> bool:
    """Check similarity with a banded LCS, widening the band until the threshold is met or provably unreachable."""
    min_matches = math.ceil(max(len(first), len(second)) * copies.min_similarity - 1e-9)
    if (
        len(
            np.intersect1d(
                _label_occurrences(first),
                _label_occurrences(second),
                assume_unique=True,
            )
        )
        < min_matches
    ):
        return False
    first = first.tolist()
    second = second.tolist()
    band_width = _INITIAL_BAND_WIDTH
    while banded_lcs_length(first, second, band_width) < min_matches:
        if band_width >= min(len(first), len(second)) - min_matches:
            return False
        band_width *= 4
    return True


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    hashes = words.vocabulary.astype(np.uint32)[words.codes]
    return [hashes[start:stop] for start, stop in pairwise(words.offsets.tolist())]


def _build_compact_sketch(words: np.ndarray) -> dict:
    """Hash the labelled words into bins, and record each bin's count parity and the sign of its random +/-1 sum."""
    hashes = mix_hash64(_label_occurrences(words)).view(np.int64)
    n_bits = 64 * _SKETCH_WORDS
    neg_counts, pos_counts = np.bincount(
        hashes & 2 * n_bits - 1, minlength=2 * n_bits
    ).reshape(2, n_bits)
    parity, signs = (
        np.packbits(flags).view(np.int64)
        for flags in (neg_counts + pos_counts & 1, pos_counts > neg_counts)
    )
    return {"size": len(words), "parity": parity, "signs": signs}


def _hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash word shingles, padding both ends so that a single edit cannot change every shingle of a short text."""
    padding = np.zeros(max(size - 1, 1 - len(words)), words.dtype)
    return hash_ngrams(np.concatenate([padding, words, padding]), size)


def _label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make repeated hashes unique by adding the occurrence index (0, 1, 2, ...) to both 32-bit halves."""
    labelled_hashes = hashes.astype(np.uint64)
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        labels = positions_within_runs(run_lengths(sorted_hashes)).astype(np.uint64)
        labelled_hashes[np.argsort(hashes, kind="stable")] += labels << 32 | labels
    return labelled_hashes


def _sample_order_minhash(
    shingles: np.ndarray, multipliers: np.ndarray, samples: int
) -> np.ndarray:
    """Return each hash function's lowest-ranked shingles in text order. Repeat the first if there are too few."""
    positions = np.empty((len(multipliers), samples), np.intp)
    keys = shingles.astype(np.uint32)
    chunk_size = max(1, 2**18 // len(shingles))
    for start in range(0, len(multipliers), chunk_size):
        ranks = multipliers[start : start + chunk_size, None] * keys
        row_indices = np.arange(len(ranks))
        for sample in range(samples):
            positions[start : start + chunk_size, sample] = min_positions = (
                ranks.argmin(axis=1)
            )
            ranks[row_indices, min_positions] = 2**32 - 1
    positions.sort(axis=1)
    return shingles[positions]


def _sketch_texts(
    copies: NearDuplicateConfig,
    batches: Iterator[pa.RecordBatch],
    with_words: bool = True,
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``node_id`` and ``parts``, plus ``content`` and ``sketch`` if ``with_words`` is set."""
    rng = np.random.default_rng(copies.seed)
    multipliers = rng.integers(2**32, size=copies.sketches, dtype=np.uint32) | 1
    weights = (
        rng.integers(2**64, size=(copies.sketches, copies.samples), dtype=np.uint64) | 1
    )
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        texts = _hash_words(batch["text"])
        sampled_shingles = np.empty((len(texts), *weights.shape), np.uint64)
        for row, words in enumerate(texts):
            shingles = mix_hash64(
                _label_occurrences(_hash_shingles(words, copies.shingle_words))
            )
            sampled_shingles[row] = _sample_order_minhash(
                shingles, multipliers, copies.samples
            )
        bucket_ids = (sampled_shingles * weights).sum(axis=2).view(np.int64)
        features = {
            "node_id": np.fromiter(
                map(xxhash.xxh3_64_intdigest, texts), np.uint64
            ).view(np.int64),
            "parts": to_list_array(
                bucket_ids.ravel(), np.arange(len(texts) + 1) * copies.sketches
            ),
        }
        if with_words:
            features["content"] = [words.tobytes() for words in texts]
            features["sketch"] = pa.array(
                map(_build_compact_sketch, texts), _SKETCH_TYPE
            )
        yield pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name != "text"}
            | features
        )
