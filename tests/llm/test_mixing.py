"""Test that source mixing meets hand-computed targets and stays proportional throughout the schedule."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import array, lit, shiftrightunsigned, xxhash64

from halfstar.llm import queries
from halfstar.llm.mixing import MixConfig, mix_sources, weights_by_name
from tests.llm.corpus import with_conflicting_columns, words
from tests.support import assert_same_rows

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = weights_by_name({"web": 2, "books": 3, None: 1, "rare": 10})
SETTINGS = MixConfig(budget=1.0, max_epochs=2.5, block_words=16)
# "rare" is capped at 250 of the 9,100 budgeted words. The rest is split 2:3:1, and "spam" has zero weight.
SOURCE_SIZES = {"web": 5_000, "books": 2_000, None: 1_000, "rare": 100, "spam": 1_000}
TARGET_SIZES = {"web": 2_950, "books": 4_425, None: 1_475, "rare": 250}


def make_corpus():
    rng, rows = random.Random(1), []
    for source, remaining in SOURCE_SIZES.items():
        while remaining:
            size = min(remaining, rng.randint(1, 90))
            rows.append((len(rows), " \n".join(words(size, len(rows))), source))
            remaining -= size
    return rows


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        spark.createDataFrame(make_corpus(), SOURCE_DOCS_SCHEMA), WEIGHTS, SETTINGS
    )


@pytest.fixture(scope="module")
def spans(mix):
    return sorted(mix.spans.drop("serial_id").collect())


def test_each_source_meets_target_and_samples_documents_evenly(mix):
    words_by_source = Counter()
    for row in mix.usage().collect():
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            TARGET_SIZES.get(row.source, 0),
        )
        assert 0 <= row.taken / row.size - row.target // row.source_size <= 1
        words_by_source[row.source] += row.taken
    assert words_by_source == Counter(TARGET_SIZES)


def test_spans_match_word_level_reference_schedule(mix, spans):
    # The reference uses Spark only for the hashes that shuffle each epoch.
    shuffle_keys = array(
        *(
            shiftrightunsigned(xxhash64(lit(0), lit(n), "sort_id", "row_id"), 24)
            for n in range(3)
        )
    )
    docs = mix.sizes.withColumn("draws", shuffle_keys).collect()
    blocks = {}
    for source in ("books", "rare", "web", None):
        source_docs = [doc for doc in docs if doc.source == source]
        shuffled_docs = sorted(
            (n, doc.draws[n], doc.doc_id, doc.size)
            for doc in source_docs
            for n in range(3)
        )
        sampled_words = [
            (doc_id, epoch, i)
            for epoch, _, doc_id, size in shuffled_docs
            for i in range(size)
        ][: TARGET_SIZES[source]]
        blocks[source] = [
            sampled_words[start : start + 16]
            for start in range(0, len(sampled_words), 16)
        ]
    block_sources = [source for source in blocks for _ in blocks[source]]
    expected = []
    for slot in range(1_024):
        if (block_index := int(f"{slot:010b}"[::-1], 2)) < len(block_sources):
            for (doc_id, epoch), run in groupby(
                enumerate(blocks[block_sources[block_index]].pop(0)),
                lambda entry: entry[1][:2],
            ):
                (offset, first), *rest = run
                expected.append(
                    (
                        slot,
                        offset,
                        block_sources[block_index],
                        doc_id,
                        epoch,
                        first[2],
                        1 + len(rest),
                    )
                )
    assert [span[:7] for span in spans] == expected


def test_empty_input_returns_empty_mix(table):
    assert queries.plan_corpus_mix(table(SOURCE_DOCS_SCHEMA, [])).usage().isEmpty()


def test_blocks_are_full_and_every_schedule_prefix_is_proportional(spans):
    words_by_slot, source_by_slot = Counter(), {}
    for span in spans:
        assert (span.offset, span.source) == (
            words_by_slot[span.slot],
            source_by_slot.setdefault(span.slot, span.source),
        )
        words_by_slot[span.slot] += span.n_words
    assert max(words_by_slot.values()) == 16
    assert sum(count < 16 for count in words_by_slot.values()) <= len(TARGET_SIZES)
    blocks_by_source = Counter()
    for num_blocks, source in enumerate(source_by_slot.values(), 1):
        blocks_by_source[source] += 1
        assert all(
            abs(blocks_by_source[name] - num_blocks * target / 9_100) < 4
            for name, target in TARGET_SIZES.items()
        )


def test_shuffle_varies_by_epoch_and_ignores_input_order_and_partitioning(
    table, spans, without_broadcasts
):
    epoch_orders = [
        [
            span.doc_id
            for span in spans
            if (span.source, span.epoch, span.first_word) == ("books", n, 0)
        ]
        for n in (0, 1)
    ]
    assert (
        sorted(epoch_orders[0])
        == sorted(epoch_orders[1])
        != epoch_orders[0]
        != epoch_orders[1]
    )
    repartitioned_mix = mix_sources(
        table(SOURCE_DOCS_SCHEMA, make_corpus()[::-1]).repartition(3), WEIGHTS, SETTINGS
    )
    assert sorted(repartitioned_mix.spans.drop("serial_id").collect()) == spans


def test_documents_are_returned_whole_when_at_least_half_sampled(mix, spans):
    rows, word_counts = make_corpus(), Counter()
    for span in spans:
        word_counts[span.doc_id, span.epoch, span.size] += span.n_words
    assert {
        2 * count >= size for (*_, size), count in word_counts.items() if count < size
    } == {True, False}
    assert_same_rows(
        mix.documents(),
        [
            rows[doc_id]
            for (doc_id, _, size), count in word_counts.items()
            if 2 * count >= size
        ],
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, None, "Z"),
        (2, " \t", "Z"),
        (3, "a\u00a0b c", "a"),
        (3, "a\u00a0b c", "a"),
    ]
    rows += [(None, "w " * 100_000, "é"), (4, "w\x0b" * 19_996, None)]
    # The code-point-based weights are 5, 2, 1 and 5. Every source except the third reaches its epoch cap.
    assert_same_rows(
        queries.plan_corpus_mix(
            with_conflicting_columns(table(SOURCE_DOCS_SCHEMA, rows))
        )
        .usage()
        .drop("source"),
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            (3, 2, 4, 8.0, 4),
            (3, 2, 4, 8.0, 4),
            (None, 100_000, 100_000, 140_000.0, 140_000),
            (4, 19_996, 19_996, 39_992.0, 39_992),
        ],
    )
