"""Fuzzy line deduplication with SimHash, using only built-in Spark functions.

Each distinct line gets a SimHash of its normalised words. Lines whose fingerprints share a run of blocks become
candidate pairs (see :mod:`halfstar.llm.simhash`). Candidates are linked if their edit similarity meets the threshold,
and only the first occurrence in the corpus is kept from each connected component.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    replace,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from halfstar.llm import simhash
from halfstar.llm.documents import ROW_KEY, with_row_key
from halfstar.llm.expressions import let
from halfstar.llm.linking import coalesce_root_id, shared_buckets, similarity_classes
from halfstar.llm.staging import bloom_prefilter, stage, stage_with_cleanup
from halfstar.llm.word_edits import within_edit_distance
from halfstar.operators.lookup import lookup_join
from halfstar.operators.sizing import repartition_if_small


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold for treating two lines as duplicates.

    Similarity is ``1 - edits / word count of the longer line``, where an edit inserts, deletes or replaces one word.
    Pairs below ``min_similarity`` are never linked, and lines with identical words always are. The candidate search
    for the remaining pairs is tuned for 0.8: recall is about 97% of a corpus's duplicates, with most misses near
    that threshold.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1:
            raise ValueError("min_similarity must be above 0 and at most 1.")

    def allowed_edits(self, n_words: Column) -> Column:
        """Return the maximum edit distance allowed for a pair whose longer line has ``n_words`` words."""
        return floor(n_words * (1 - self.min_similarity) + 1e-9)


def dedup_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, the original ``n_lines`` and ``n_removed`` for each input row.

    Texts are split on line feeds, and lines are compared in full regardless of length. Words are lowercased runs of
    letters and digits. The occurrence kept is the earliest line in the document with the smallest ID. Null IDs sort
    last, rows with the same ID are ordered by hash, and only one of several identical rows keeps its lines.
    Lines without words are always kept. A null text stays null and has zero lines; an empty text has one line. Empty
    input returns no rows, and extra columns are ignored regardless of their names.
    """
    return _deduplicate_row_lines(docs, matching).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame,
    matching: LineMatchConfig = LineMatchConfig(),
    min_left: float = 0.0,
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in :func:`dedup_lines`, preserving all other columns.

    A document that loses lines is dropped if only whitespace, or less than the fraction ``min_left`` of its bytes,
    remains.
    """
    has_text = col("n_removed") < regexp_count("row.text", lit(r"\S[^\n]*+"))
    retains_enough_bytes = octet_length("text") >= min_left * octet_length("row.text")
    retained = _deduplicate_row_lines(docs, matching).filter(
        (col("n_removed") == 0) | has_text & retains_enough_bytes
    )
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _deduplicate_row_lines(docs: DataFrame, matching: LineMatchConfig) -> DataFrame:
    rows = with_row_key(repartition_if_small(docs))
    duplicate_positions = stage_with_cleanup(
        docs.sparkSession,
        lambda: _find_duplicate_positions(_group_line_occurrences(rows, matching)),
    )
    # Use a shuffle hash join so the documents are streamed without being sorted.
    joined = rows.join(duplicate_positions.hint("shuffle_hash"), ROW_KEY, "left")
    if not duplicate_positions.filter(col("copy_places").isNotNull()).isEmpty():
        is_first = (
            row_number().over(Window.partitionBy(*ROW_KEY).orderBy("row_id")) == 1
        )
        joined = joined.withColumn(
            "places", when(is_first, col("places")).otherwise(col("copy_places"))
        )
    return _remove_lines_at_positions(joined)


def _group_line_occurrences(rows: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the row key, position (``place``) and ``group_id`` of each line. Singleton groups may be omitted."""
    # Explode the key first so the generated code does not rehash the whole document for every line.
    texts = rows.select("sort_id", explode(array("row_id")).alias("row_id"), "row.text")
    lines = texts.select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("place", "line")
    )
    lines = lines.withColumn("node_id", xxhash64("line"))
    fingerprints = stage(_compute_line_fingerprints(lines, matching))
    short_lines = fingerprints.select("node_id", "bucket_id").dropna()
    members = shared_buckets(
        simhash.assign_lsh_buckets(
            fingerprints.filter(col("bucket_id").isNull())
        ).union(short_lines)
    )

    candidate_ids = stage(members.select("node_id").distinct())
    possible_duplicate_ids = candidate_ids.union(
        fingerprints.filter("copies > 1").select("node_id")
    )
    occurrences = stage(bloom_prefilter(lines, possible_duplicate_ids, "node_id"))
    nodes = _build_node_features(candidate_ids, fingerprints, occurrences)
    derived = {
        "parts": simhash.unpack_blocks(col("sketch")),
        "content": _transform_words(xxhash64),
    }
    classes = similarity_classes(
        members,
        nodes,
        partial(_is_candidate_pair, matching),
        partial(_is_line_match, matching),
        **derived,
    )
    grouped = lookup_join(occurrences.drop("line"), node_id=classes)
    return stage(
        grouped.select(*ROW_KEY, "place", coalesce_root_id("node_id").alias("group_id"))
    )


def _compute_line_fingerprints(
    lines: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Fingerprint each distinct line. Lines too short for a fuzzy match use a hash of their words as ``bucket_id``."""
    distinct_lines = lines.groupBy("node_id").agg(
        F.first("line").alias("line"), count("*").alias("copies")
    )
    n_words = size("voters")
    exact_match_bucket = when(
        matching.allowed_edits(n_words + 1) == 0, xxhash64(_transform_words(xxhash64))
    )
    tokenized = distinct_lines.withColumn("voters", _transform_words(simhash.vote_hash))
    return simhash.compute_fingerprints(
        tokenized.withColumns(
            {"n_words": n_words, "bucket_id": exact_match_bucket}
        ).drop("line")
    )


def _transform_words(func: Callable[[Column], Column]) -> Column:
    """Split ``line`` into lowercase words and apply ``func`` to each.

    Most lines separate words only with spaces, commas and full stops, and take a much faster splitting path.
    """
    normalised = replace(replace(lower("line"), lit(","), lit(" ")), lit("."), lit(" "))

    def tokenize(text: Column) -> Column:
        separator = when(text.rlike(r"\A[\p{L} ]*\z"), " ").otherwise(
            r"[^\p{L}\p{M}\p{N}]+"
        )
        return array_remove(split(text, separator), "")

    return transform(let(normalised, tokenize), lambda word: func(word))


def _build_node_features(
    node_ids: DataFrame, fingerprints: DataFrame, occurrences: DataFrame
) -> DataFrame:
    distinct_lines = bloom_prefilter(
        occurrences.select("node_id", "line"), node_ids, "node_id"
    ).dropDuplicates(["node_id"])
    joined = distinct_lines.join(
        bloom_prefilter(fingerprints, node_ids, "node_id"), "node_id"
    )
    return stage(
        joined.select(
            "node_id",
            struct("n_words", *simhash.QUARTER_COLUMNS).alias("sketch"),
            "line",
        )
    )


def _is_candidate_pair(
    matching: LineMatchConfig, first: Column, second: Column
) -> Column:
    max_edits = matching.allowed_edits(greatest(first.n_words, second.n_words))
    return (
        F.abs(first.n_words - second.n_words) <= max_edits
    ) & simhash.is_within_hamming_distance(first, second)


def _is_line_match(matching: LineMatchConfig, first: Column, second: Column) -> Column:
    return within_edit_distance(
        first, second, matching.allowed_edits(greatest(size(first), size(second)))
    )


def _find_duplicate_positions(occurrences: DataFrame) -> DataFrame:
    """Return, per row, the positions (``places``) of the lines that are not the first occurrence in their group.

    Rows with exact duplicates also get ``copy_places``, the positions to remove from all but one of the copies.
    """
    position = struct(*ROW_KEY, "place")
    first_occurrences = stage(
        occurrences.groupBy("group_id").agg(F.min(position).alias("first"))
    )
    all_positions = collect_set("place")
    return (
        lookup_join(occurrences, "inner", group_id=first_occurrences)
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(when(position != col("first"), col("place"))).alias("places"),
            when(count("*") > size(all_positions), all_positions).alias("copy_places"),
        )
    )


def _remove_lines_at_positions(rows: DataFrame) -> DataFrame:
    with_lines = rows.select("row", "places", split("row.text", "\n").alias("lines"))
    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "places")
    deduplicated_text = array_join(
        transform(retained_positions, lambda position: get("lines", position)), "\n"
    )
    n_removed = coalesce(array_size("places"), lit(0))
    return with_lines.select(
        "row",
        when(n_removed == 0, col("row.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        n_removed.alias("n_removed"),
    )
