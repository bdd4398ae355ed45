"""Tests for Stupid Backoff scoring against a recursive reference implementation with in-memory counts."""

import math
import random
from collections import Counter

import pytest

from halfstar.llm import stupid_backoff
from halfstar.llm.stupid_backoff import (
    PartitionConfig,
    count_ngrams,
    score_leave_one_out,
    score_documents,
)
from halfstar.llm.words import PUNCTUATION
from tests.llm.corpus import DOCS_SCHEMA, with_conflicting_columns, words
from tests.support import assert_same_rows

TINY_PARTITIONING = PartitionConfig(block_bytes=600, shard_words=300, fan_in=3)


def split(text):
    return [word.strip(PUNCTUATION) or word for word in (text or "").lower().split()]


def counted(rows, order):
    token_lists = [split(text) for _, text in rows]
    ngrams = (
        tokens[end - n : end]
        for tokens in token_lists
        for n in range(order + 1)
        for end in range(max(n, 1), len(tokens) + 1)
    )
    return Counter(map(tuple, ngrams))


def expected_row(doc_id, text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    text = split(text)
    log_score = math.fsum(
        math.log(score(tuple(text[max(0, end - order) : end])))
        for end in range(1, len(text) + 1)
    )
    n_oov = sum(not counts[word,] for word in text)
    return (
        doc_id,
        len(text),
        n_oov,
        log_score,
        math.exp(-log_score / len(text)) if text else None,
    )


def make_corpus(seed, n_docs):
    rng = random.Random(seed)
    vocabulary = words(60, "vocabulary")
    weights = [1 / rank**1.5 for rank in range(1, 61)]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 80))))
        for doc_id in range(n_docs)
    ]
    edge_cases = [
        (100, None),
        (101, ""),
        (102, " \n "),
        (None, "“Élan,” élan -- ÉLAN!"),
        (103, "spam and " * 3_000),
    ]
    return [*rows, rows[0], *edge_cases]


@pytest.mark.parametrize(
    ("order", "partitioning"),
    [(3, TINY_PARTITIONING), (1, PartitionConfig()), (5, PartitionConfig())],
)
def test_leave_one_out_scores_match_reference(table, order, partitioning):
    rows = make_corpus(1, 40)
    corpus_counts = counted(rows, order)
    assert_same_rows(
        score_leave_one_out(
            with_conflicting_columns(table(DOCS_SCHEMA, rows)),
            order,
            partitioning=partitioning,
        ),
        [
            expected_row(*row, corpus_counts - counted([row], order), order)
            for row in rows
        ],
    )


@pytest.mark.parametrize("known", [0, 12])
def test_scores_documents_with_counts_from_smaller_training_corpus(table, known):
    training_rows = make_corpus(2, 12)[:known]
    rows = make_corpus(3, 30)
    counts = count_ngrams(
        table(DOCS_SCHEMA, training_rows), partitioning=TINY_PARTITIONING
    )
    assert_same_rows(
        score_documents(
            table(DOCS_SCHEMA, rows), counts, partitioning=TINY_PARTITIONING
        ),
        [expected_row(*row, counted(training_rows, 3), 3) for row in rows],
    )


def test_tree_aggregation_bounds_shard_size_for_hot_key(table):
    docs_df = table(
        DOCS_SCHEMA,
        [(doc_id, " ".join(["the", *words(20, doc_id)])) for doc_id in range(600)],
    )
    partitioning = PartitionConfig(block_bytes=100, shard_words=21, fan_in=10)
    levels = stupid_backoff._build_aggregation_levels(
        stupid_backoff._stage_blocks(docs_df, partitioning), 1, 600, partitioning
    )
    assert [level.regions for level in levels] == [60, 6, 1]
    for level in levels:
        max_shard_rows, total_rows = (
            level.ngrams.groupBy("shard")
            .count()
            .selectExpr("max(count)", "sum(count)")
            .first()
        )
        assert max_shard_rows <= 25 and total_rows <= 600 * 11


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "alone")]], ids=["no row", "no word", "one word"]
)
def test_leave_one_out_handles_empty_counts(table, rows):
    assert_same_rows(
        score_leave_one_out(table(DOCS_SCHEMA, rows)),
        [expected_row(*row, Counter(), 3) for row in rows],
    )
