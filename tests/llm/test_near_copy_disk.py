"""Test that near-duplicate search stages words only for texts sharing a bucket, and one wave of tiles at a time."""

from pathlib import Path

from halfstar.llm import crowds, order_minhash
from halfstar.llm.order_minhash import cluster_near_duplicates
from halfstar.llm.staging import deduplicate_by_hash, stage
from halfstar.sources.scratch import new_scratch_path
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_same_rows


def test_deduplicate_by_hash_handles_identical_rows_and_bitmap_collisions(table):
    keys = [1, 1, 1, 2, 1 + 2**24, 3, 3, -5, -5, -6]
    staged_df = stage(
        table("key bigint, twice bigint", [(key, 2 * key) for key in keys])
    )
    assert_same_rows(
        deduplicate_by_hash(staged_df, "key"), [(key, 2 * key) for key in set(keys)]
    )


def test_unique_texts_are_staged_once(spark, table, monkeypatch):
    scratch_dir = Path(new_scratch_path(spark)).parent
    disk_usage = []
    original_shared_buckets = order_minhash.shared_buckets

    def get_staged_bytes():
        return sum(path.stat().st_size for path in scratch_dir.rglob("*.parquet"))

    def spy_shared_buckets(buckets_df):
        disk_usage.append(get_staged_bytes())
        return original_shared_buckets(buckets_df)

    monkeypatch.setattr(order_minhash, "shared_buckets", spy_shared_buckets)
    # Use distinct synthetic words so that each hash takes four bytes.
    texts = [
        " ".join(f"text{doc_id}x{i}" for i in range(2_000)) for doc_id in range(200)
    ]
    baseline_bytes = get_staged_bytes()
    result_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, enumerate([*texts, texts[0]]))
    )
    assert_same_rows(result_df.filter("class_size > 1"), [(0, 0, 2), (200, 0, 2)])
    # For an unmatched text, only the 64 parts of its fingerprint are stored, at eight bytes each.
    assert 1.0 < (disk_usage[0] - baseline_bytes) / (200 * 64 * 8) < 1.5


def test_words_are_staged_only_for_texts_sharing_a_bucket(table, monkeypatch):
    node_counts = []
    original_similarity_classes = order_minhash.similarity_classes

    def spy_similarity_classes(members_df, nodes_df, *args):
        node_counts.append(nodes_df.count())
        return original_similarity_classes(members_df, nodes_df, *args)

    monkeypatch.setattr(order_minhash, "similarity_classes", spy_similarity_classes)
    # Synthetic words. The first text has a near duplicate that appears twice verbatim and once in uppercase.
    texts = [" ".join(f"text{doc_id}x{i}" for i in range(100)) for doc_id in range(50)]
    near_duplicate = f"{texts[0]} more"
    result_df = cluster_near_duplicates(
        table(
            DOCS_SCHEMA,
            enumerate(
                [
                    *texts,
                    near_duplicate,
                    near_duplicate,
                    near_duplicate.upper(),
                    None,
                    "",
                ]
            ),
        )
    )
    expected = [
        *((doc_id, 0, 4) for doc_id in (0, 50, 51, 52)),
        (53, 53, 2),
        (54, 53, 2),
    ]
    assert_same_rows(result_df.filter("class_size > 1"), expected)
    assert node_counts == [2]


def test_tiles_exceeding_byte_limit_are_processed_in_multiple_waves(
    spark, table, monkeypatch
):
    monkeypatch.setattr(crowds, "_TILE_WORDS", 1_500)
    monkeypatch.setattr(crowds, "_MIN_WAVE_BYTES", 40_000)
    wave_row_counts = []

    def spy_stage(df, **kwargs):
        staged_df = stage(df, **kwargs)
        if "other_class" in df.columns:
            wave_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(crowds, "stage", spy_stage)
    contents = [
        [*range(60), *range(100 * (node % 30 + 1), 100 * (node % 30 + 1) + 40)]
        for node in range(60)
    ]
    node_rows = [
        (node, [7], b"".join(h.to_bytes(4, "little") for h in hashes))
        for node, hashes in enumerate(contents)
    ]
    nodes_df = stage(
        table("node_id bigint, parts array<bigint>, content binary", node_rows)
    )
    members_df = stage(
        nodes_df.selectExpr(
            "node_id", "7L AS bucket_id", "node_id AS class", "true AS is_active"
        )
    )
    edges_df = crowds.link_oversized_buckets(
        nodes_df,
        0.8,
        order_minhash._label_occurrences,
        lambda left, right: (left == right).all(),
        members_df,
    )
    assert_same_rows(edges_df.distinct(), [(node + 30, node) for node in range(30)])
    assert len(wave_row_counts) >= 4 and max(wave_row_counts) < sum(wave_row_counts)


def test_tile_grid_join_is_not_repeated_per_wave(table, monkeypatch):
    monkeypatch.setattr(crowds, "estimated_bytes", lambda _: 0)
    monkeypatch.setattr(crowds, "_MIN_WAVE_BYTES", 500)
    join_counts = []

    def spy_stage(df, **kwargs):
        if "other_class" in df.columns:
            plan_lines = (
                df._jdf.queryExecution().optimizedPlan().toString().splitlines()
            )
            join_counts.append(
                sum("Join" in line and "bucket_id" in line for line in plan_lines)
            )
        return stage(df, **kwargs)

    monkeypatch.setattr(crowds, "stage", spy_stage)
    node_rows = [(node, [7], bytes(400)) for node in (0, 1)]
    nodes_df = stage(
        table("node_id bigint, parts array<bigint>, content binary", node_rows)
    )
    members_df = stage(
        nodes_df.selectExpr(
            "node_id", "7L AS bucket_id", "node_id AS class", "true AS is_active"
        )
    )
    edges_df = crowds.link_oversized_buckets(
        nodes_df,
        0.8,
        order_minhash._label_occurrences,
        lambda left, right: (left == right).all(),
        members_df,
    )
    assert_same_rows(edges_df, [(1, 0)])
    assert join_counts == [0, 0]
