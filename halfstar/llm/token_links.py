"""Count how often tokens of one vocabulary correspond to tokens of another in an aligned corpus.

A *link* is an A token and a B token that end at the same byte offset, i.e. the last token on each side of a group. Link
counts map one vocabulary to the other, which is needed to distil a model into one with a different tokenizer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from halfstar.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    to_utf8_buffer,
)
from halfstar.llm.fragments import Tokens
from halfstar.llm.staging import stage, stage_with_cleanup
from halfstar.llm.token_alignment import ChunkingConfig, AlignmentReducer, align_tokens
from halfstar.llm.tokenizer_pair import Vocabulary
from halfstar.models.packing import pack_rows, unpack_rows

_SUMMARY_SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
_MAX_BATCH_BYTES = 4 * 1024**2


class LinkStatistics(NamedTuple):
    """Link statistics per token pair and per document.

    ``pairs`` has ``a_id``, ``b_id``, their link ``count``, and ``is_best``, which is true if no other A id has more
    links to that B id.

    ``documents`` has ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is best),
    ``count_sum`` (the sum of the pair counts of its links), and ``groups_sha256`` (a hash of its groups serialised as
    ``a1,a2|b1;a3|b2,b3``).
    """

    pairs: DataFrame
    documents: DataFrame


def compute_link_statistics(
    docs: DataFrame,
    vocab_a: Vocabulary,
    vocab_b: Vocabulary,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> LinkStatistics:
    """Count the links from :func:`align_tokens` over all rows, including duplicates, and compute per-row statistics.

    All pairs that tie for a B id are marked best. A text with no tokens gets zero counts and an empty ``groups_sha256``.

    In every link, one token is a suffix of the other. Regardless of corpus size, the number of broadcast pairs is
    therefore bounded by the total bytes of both vocabularies times the number of tokens that share a byte sequence:
    roughly a million.
    """
    spark = docs.sparkSession
    a_size = len(vocab_a.spellings)
    b_size = len(vocab_b.spellings)
    code_type = np.uint32 if a_size * b_size <= 2**32 else np.int64
    decimals = pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(max(a_size, b_size))
            for delimiter in ",|;"
        ],
        pa.binary(),
    )
    summarise = partial(
        _summarise_alignments, b_size, code_type, spark.sparkContext.broadcast(decimals)
    )
    reducer = AlignmentReducer(summarise, f"{_SUMMARY_SCHEMA}, links binary")
    summaries_df = stage_with_cleanup(
        spark,
        lambda: align_tokens(docs, vocab_a, vocab_b, chunking, reducer),
        wide_rows=True,
    )

    partial_counts_df = summaries_df.select("links").mapInArrow(
        partial(_count_links, code_type), "code bigint, count bigint"
    )
    code, count = col("code"), col("count")
    a_id = floor(code / b_size).cast("int")
    b_id = (code % b_size).cast("int")
    pairs_df = stage(
        partial_counts_df.groupBy("code")
        .agg(F.sum("count").alias("count"))
        .select(code, a_id.alias("a_id"), b_id.alias("b_id"), count)
        .withColumn("is_best", count == F.max(count).over(Window.partitionBy("b_id")))
    )
    pairs_broadcast = spark.sparkContext.broadcast(
        pairs_df.select("code", "count", "is_best").toArrow().combine_chunks()
    )
    scored_df = summaries_df.mapInArrow(
        partial(_score_documents, pairs_broadcast, code_type),
        f"{_SUMMARY_SCHEMA}, n_best bigint, count_sum bigint",
    )
    return LinkStatistics(pairs_df.drop("code"), scored_df)


def _summarise_alignments(
    b_size: int, code_type: type, decimals: Broadcast, aligned: pa.RecordBatch
) -> pa.RecordBatch:
    a_ids, b_ids, a_sizes, b_sizes = (
        aligned[name].flatten().to_numpy() for name in Tokens._fields
    )
    n_a, n_b, n_groups, _ = (
        aligned[name].value_lengths().to_numpy().astype(np.int64)
        for name in Tokens._fields
    )
    a_last = a_sizes.cumsum() - 1
    b_last = b_sizes.cumsum() - 1
    link_codes = a_ids[a_last].astype(code_type) * b_size + b_ids[b_last].astype(
        code_type
    )

    # `decimals` is a lookup table with three strings per token id, ending in ",", "|" and ";" respectively.
    a_indices, b_indices = 3 * a_ids, 3 * b_ids
    a_indices[a_last] += 1
    b_indices[b_last] += 2
    lookup_indices = np.empty(len(a_ids) + len(b_ids), np.int32)
    lookup_indices[np.arange(len(a_ids)) + np.repeat(b_last + 1 - b_sizes, a_sizes)] = (
        a_indices
    )
    lookup_indices[np.arange(len(b_ids)) + np.repeat(a_last + 1, b_sizes)] = b_indices
    buffer, offsets = to_utf8_buffer(decimals.value.take(lookup_indices))
    spans = pairwise(offsets[lengths_to_offsets(n_a + n_b)].tolist())
    digests = [
        hashlib.sha256(buffer[start : stop - 1]).hexdigest() if stop > start else ""
        for start, stop in spans
    ]
    counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_groups}
    packed_links = pack_rows(link_codes, lengths_to_offsets(n_groups)[:-1])
    return pa.record_batch(
        {"doc_id": aligned["doc_id"]}
        | counts
        | {"groups_sha256": digests, "links": packed_links}
    )


def _unpack_link_codes(batch: pa.RecordBatch, code_type: type) -> np.ndarray:
    return unpack_rows(batch["links"], 1, code_type)[:, 0].astype(np.int64)


def _count_links(
    code_type: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES, "links"):
        yield pa.record_batch(
            pc.value_counts(_unpack_link_codes(batch, code_type)).flatten(),
            ["code", "count"],
        )


def _score_documents(
    known: Broadcast, code_type: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = known.value
    for batch in split_batches_by_bytes(batches, _MAX_BATCH_BYTES, "links"):
        pair_indices = pc.index_in(
            _unpack_link_codes(batch, code_type), pairs["code"]
        ).to_numpy()
        doc_offsets = lengths_to_offsets(batch["n_links"].to_numpy())
        scored = batch.drop_columns("links")
        for output_col, source_col in (("n_best", "is_best"), ("count_sum", "count")):
            scored = scored.append_column(
                output_col,
                pa.array(
                    np.diff(
                        lengths_to_offsets(pairs[source_col].to_numpy()[pair_indices])[
                            doc_offsets
                        ]
                    )
                ),
            )
        yield scored
