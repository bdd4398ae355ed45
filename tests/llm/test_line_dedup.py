"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct, transform, xxhash64

from halfstar.llm import simhash
from halfstar.llm.line_dedup import LineMatchConfig, dedup_lines
from halfstar.llm.word_edits import within_edit_distance
from halfstar.sources import files
from halfstar.sources.scratch import new_scratch_path, scratch_scope
from tests.llm.corpus import (
    DOCS_SCHEMA,
    find_connected_components,
    apply_random_edits,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def normalise_line(line):
    return tuple(re.findall(r"[^\W_]+", line.lower()))


def reference_simhash_blocks(hashes):
    """Compute the 32 SimHash blocks for a set of word hashes, counting each bit separately."""
    hashes_by_block = [
        [h for h in hashes if h >> 59 & 31 == block] for block in range(32)
    ]
    majority_bits = [
        [2 * sum(h >> 8 * bit & 1 for h in group) > len(group) for bit in range(7)]
        for group in hashes_by_block
    ]
    return [
        bool(group) + sum(2 << bit for bit in range(7) if bits[bit])
        for group, bits in zip(hashes_by_block, majority_bits)
    ]


def make_simhash_input(table, lines):
    lines_df = table("node_id bigint, words array<string>", enumerate(lines))
    return lines_df.select(
        "node_id", transform("words", simhash.vote_hash).alias("voters")
    )


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_item in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_packed_fingerprints_match_reference_simhash(table):
    hashes_df = make_simhash_input(
        table, [words(count, count) * 2 for count in (1, 2, 7, 40, 1_023, 1_024, 9_000)]
    )
    result_df = simhash.compute_fingerprints(hashes_df).select(
        "node_id", simhash.unpack_blocks(struct(*simhash.QUARTER_COLUMNS))
    )
    assert_same_rows(
        result_df,
        [
            (row.node_id, reference_simhash_blocks(set(row.voters)))
            for row in hashes_df.collect()
        ],
    )


def test_lsh_candidates_have_high_recall_and_few_false_positives(table):
    rng, lines = random.Random(0), []
    for seed in range(1_000):
        original = words(rng.choice((5, 8, 12, 20, 30, 60, 100, 300)), seed)
        lines += [
            original,
            apply_random_edits(
                original, max(1, int(len(original) * rng.uniform(0, 0.1))), seed
            ),
        ]
    fingerprints_df = simhash.compute_fingerprints(make_simhash_input(table, lines))
    buckets_df = (
        simhash.assign_lsh_buckets(fingerprints_df)
        .join(fingerprints_df, "node_id")
        .select("bucket_id", struct(*fingerprints_df.columns))
    )
    collisions_df = buckets_df.toDF("bucket_id", "one").join(
        buckets_df.toDF("bucket_id", "other"), "bucket_id"
    )
    candidates_df = collisions_df.filter("one.node_id < other.node_id").filter(
        simhash.is_within_hamming_distance(col("one"), col("other"))
    )
    candidate_pairs = set(
        map(tuple, candidates_df.select("one.node_id", "other.node_id").collect())
    )
    similar_pairs = {(i, i + 1) for i in range(0, len(lines), 2)}
    assert (
        len(candidate_pairs & similar_pairs) >= 900
        and len(candidate_pairs - similar_pairs) <= 5
    )


def test_edit_distance_check_is_exact(table):
    rng = random.Random(1)
    pairs = [
        [rng.choices("abcd", k=rng.randint(1, 30)) for _ in range(2)]
        for _ in range(150)
    ]
    pairs += [
        [words(100, seed), apply_random_edits(words(100, seed), seed % 40, seed)]
        for seed in range(80)
    ]
    pairs += [
        [words(60, 0), words(60, 0)[shift:] + words(60, 0)[:shift]]
        for shift in (1, 5, 30)
    ]
    cases = [(*pair, edit_distance(*pair)) for pair in pairs]
    # The full dynamic programming matrix for this pair would have 1.6 billion cells.
    cases.append(
        (list(map(str, range(40_000))), list(map(str, range(-200, 40_000))), 200)
    )
    pairs_df = table("first array<string>, second array<string>, edits int", cases)
    first, second = (
        transform(name, lambda word: xxhash64(word)).alias(name)
        for name in ("first", "second")
    )
    within_limit_cols = (
        within_edit_distance(col("first"), col("second"), col("edits") - delta)
        for delta in (0, 1)
    )
    assert set(
        pairs_df.select(first, second, "edits").select(*within_limit_cols).collect()
    ) == {(True, False)}


def test_edit_distance_avoids_full_matrix_for_long_lines_of_common_words(table):
    # The full dynamic programming matrix for each pair would have 3.6 billion cells.
    original = random.Random(2).choices(
        words(20_000, 0), [1 / rank for rank in range(1, 20_001)], k=60_000
    )
    pairs = [
        (edits, original, apply_random_edits(original, edits, 0))
        for edits in (3_000, 30_000)
    ]
    pairs.append((15_000, list("abcd") * 15_000, list("abce") * 15_000))
    pairs_df = table("edits int, first array<string>, second array<string>", pairs)
    first, second = (
        transform(name, lambda word: xxhash64(word)).alias(name)
        for name in ("first", "second")
    )
    is_within_limit = within_edit_distance(col("first"), col("second"), lit(12_000))
    results = (
        pairs_df.select("edits", first, second)
        .select("edits", is_within_limit)
        .collect()
    )
    assert dict(results) == {3_000: True, 15_000: False, 30_000: False}


def test_keeps_first_line_of_each_connected_component(table, without_broadcasts):
    lines = []
    for group_id, length in enumerate((4, 9, 30, 60, 100, 100)):
        variants = [words(length, group_id)]
        for step in range(14):
            variants.append(
                apply_random_edits(
                    variants[-1] if group_id % 2 else variants[0], 1, (group_id, step)
                )
            )
        lines += [" ".join(line) for line in variants] + [
            " ".join(reversed(variants[0])),
            ", ".join(variants[0]).upper(),
        ]
    docs = {
        doc_id: [*lines[doc_id::17], "", "Accept all cookies!", lines[doc_id]]
        for doc_id in range(17)
    }

    distinct_lines = {normalise_line(line) for doc in docs.values() for line in doc} - {
        ()
    }

    def is_match(left, right):
        return 5 * edit_distance(left, right) <= max(len(left), len(right))

    components = find_connected_components(distinct_lines, is_match)
    seen = set()
    retained_lines = defaultdict(list)
    for doc_id, doc in docs.items():
        for line in doc:
            if (
                component := components.get(normalise_line(line))
            ) is None or component not in seen:
                retained_lines[doc_id].append(line)
            seen.add(component)

    assert len(distinct_lines) - len(set(components.values())) >= 30
    assert_same_rows(
        dedup_lines(
            table(
                DOCS_SCHEMA, [(doc_id, "\n".join(doc)) for doc_id, doc in docs.items()]
            )
        ),
        [
            (
                doc_id,
                "\n".join(retained_lines[doc_id]),
                len(doc),
                len(doc) - len(retained_lines[doc_id]),
            )
            for doc_id, doc in docs.items()
        ],
    )


@pytest.mark.parametrize("percent", [80, 90])
def test_pairs_match_at_similarity_threshold_but_not_below(table, percent):
    lines, expected = [], []
    for length in (10, 20, 45, 100):
        max_edits = length * (100 - percent) // 100
        for edits in (max_edits, max_edits + 1):
            # Both lines have the same set of words, so they are guaranteed to share an LSH bucket.
            prefix = words(length - edits, (length, edits))
            lines += [prefix + prefix[:1] * edits, prefix + prefix[1:2] * edits]
            expected += [0, int(edits == max_edits)]
    docs_df = table(
        DOCS_SCHEMA, [(doc_id, " ".join(line)) for doc_id, line in enumerate(lines)]
    )
    result_df = dedup_lines(docs_df, LineMatchConfig(min_similarity=percent / 100))
    assert_same_rows(result_df.select("doc_id", "n_removed"), enumerate(expected))


def test_handles_edge_case_rows(table):
    long_line = words(60_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "---\n\nÉcole   élémentaire\r\n---\n"),
        (4, "twice"),
        (4, "twice"),
        (None, "école, ÉLÉMENTAIRE\nwithout an id"),
        (5, "again\n" * 20_000 + "end"),
        (6, " ".join(long_line)),
        (7, " ".join(words(200, "shift") + apply_random_edits(long_line, 50, 0))),
    ]
    assert_same_rows(
        dedup_lines(with_conflicting_columns(table(DOCS_SCHEMA, rows))),
        [
            (1, None, 0, 0),
            (2, "", 1, 0),
            (*rows[2], 5, 0),
            (4, "twice", 1, 0),
            (4, "", 1, 1),
            (None, "without an id", 2, 1),
            (5, "again\nend", 20_001, 19_999),
            (*rows[7], 1, 0),
            (7, "", 1, 1),
        ],
    )


def test_empty_input_returns_no_rows_and_leaves_one_scratch_table(spark, table):
    with scratch_scope(spark):
        assert dedup_lines(table(DOCS_SCHEMA, [])).isEmpty()
        assert (
            len(files.list_names(spark, new_scratch_path(spark).rpartition("/")[0]))
            == 1
        )


def test_rejects_out_of_range_min_similarity():
    with pytest.raises(ValueError, match="min_similarity"):
        LineMatchConfig(min_similarity=80)
