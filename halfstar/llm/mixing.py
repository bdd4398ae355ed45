"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count. The mix
is a sequence of slots. Slot ``i`` is assigned to the source whose cumulative weight interval contains the ``i``-th van
der Corput point, and a source's ``r``-th slot holds its ``r``-th block. As a result, every contiguous range of the mix
matches the target proportions to within a few blocks, as does the mix as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from halfstar.llm.documents import ROW_KEY, with_row_key
from halfstar.llm.staging import stage
from halfstar.operators.lookup import lookup_join
from halfstar.operators.ranking import with_position
from halfstar.session import get_shuffle_partitions

# A word is a run of characters other than ASCII whitespace.
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_POINTS_PER_CELL = 64

WeightFunction = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""

    def get_weight(source: Column, _position: Column) -> Column:
        cases = (
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return coalesce(*cases, lit(float(default)))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    cycle = [float(weight) for weight in weights]
    return lambda _source, position: get(
        lit(cycle), ((position - 1) % len(cycle)).cast("int")
    )


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is a multiple of the corpus word count; ``max_epochs`` caps the passes per source."""

    budget: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    seed: int = 0


class MixPlan(NamedTuple):
    """The read plan for a data mix.

    A data loader reads ``spans`` ordered by ``slot`` and ``offset``. Each span covers ``n_words`` words of a document,
    starting at the 0-based ``first_word``. Slot numbers are not contiguous, and a source's last block may be partial.
    """

    rows: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` for each input row.

        ``taken`` is the number of words sampled from the row, including repeats.
        """
        sampled_words = self.spans.groupBy("serial_id").agg(
            F.sum("n_words").alias("taken")
        )
        row_usage = self.sizes.join(sampled_words, "serial_id", "left").fillna(
            {"taken": 0}
        )
        return row_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the full input rows, once for each epoch in which they are sampled.

        A document that straddles its source's target is included only if at least half of it fits. Each source is
        therefore within half that document of its rounded target; only ``spans`` matches the target exactly.
        """
        epoch_usage = self.spans.groupBy(*ROW_KEY, "serial_id", "epoch", "size").agg(
            F.sum("n_words").alias("taken")
        )
        selected = epoch_usage.filter(2 * col("taken") >= col("size"))
        return self.rows.dropDuplicates(ROW_KEY).join(selected, ROW_KEY).select("row.*")


def mix_sources(
    docs: DataFrame, weights: WeightFunction, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` contributes its target, rounded to whole words.

    The budget is allocated by weight. Any excess over a source's cap is redistributed to the other sources, and goes
    unused only if all are capped. Null is treated as a regular source. Null or blank texts have size 0 and are never
    sampled. Rows with null or duplicate IDs are included. Texts longer than a block span multiple blocks. Empty input
    produces an empty mix, and extra columns may have any name. The result depends only on the rows and the seed.
    """
    rows = with_row_key(docs)
    word_count = coalesce(
        regexp_count("row.text", lit(f"{_WORD_CHAR_PATTERN}+")), lit(0)
    ).cast("bigint")
    # The serial ID only distinguishes identical rows. Staging the table keeps it stable across recomputation.
    serial_id = monotonically_increasing_id().alias("serial_id")
    doc_sizes = stage(
        rows.select(
            *ROW_KEY, serial_id, "row.doc_id", "row.source", word_count.alias("size")
        )
    )
    doc_sizes = doc_sizes.withColumn("source_id", xxhash64("source"))
    sources = _with_target_words(doc_sizes, weights, config)
    sizes = stage(
        lookup_join(
            doc_sizes,
            "inner",
            source_id=sources.select("source_id", "source_size", "target"),
        )
    )
    spans = _split_into_blocks(sizes, config).join(
        _build_slot_schedule(sources, config.block_words), ["source_id", "block"]
    )
    columns = (
        "slot",
        "offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        "size",
        "serial_id",
        *ROW_KEY,
    )
    return MixPlan(rows, sizes, spans.select(*columns))


def _with_target_words(
    doc_sizes: DataFrame, weights: WeightFunction, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Increase the words per unit of weight until the uncapped sources absorb the excess from the capped ones.
    """
    totals = stage(
        doc_sizes.groupBy("source_id", "source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_position(totals, asc_nulls_last("source"))
    weight = weights(col("source"), col("position"))
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum(
                col("source_size") * float(config.budget)
                - when(is_capped, max_words).otherwise(0)
            ),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_words)
            )
        words_per_weight = remaining_words / uncapped_weight


def _rounded_target() -> Column:
    return F.round("target").cast("bigint")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _with_prefix_sum(
    df: DataFrame,
    amount: Column,
    group_cols: list[str],
    section: Column,
    order_cols: list[str],
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each group.

    ``section`` must be non-decreasing in the sort order. Rows are summed within their section, so only the
    per-section totals of a group are shuffled to a single task.
    """
    df = df.withColumns({"section": section, "amount": amount})

    def exclusive_sum(window: Window) -> Column:
        return F.sum("amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("amount")

    section_totals = df.groupBy(*group_cols, "section").agg(
        F.sum("amount").alias("amount")
    )
    section_offsets = section_totals.select(
        *group_cols,
        "section",
        exclusive_sum(Window.partitionBy(*group_cols).orderBy("section")).alias("base"),
    )
    prefix_sum = col("base") + exclusive_sum(
        Window.partitionBy(*group_cols, "section").orderBy(*order_cols)
    )
    return (
        df.join(section_offsets, [*group_cols, "section"])
        .withColumn("before", prefix_sum)
        .drop("section", "amount", "base")
    )


def _build_slot_schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Return each used ``slot`` with its ``source_id`` and its rank among that source's slots, as ``block``.

    The first ``2^k`` van der Corput points are a permutation of the multiples of ``2^-k``, so a source whose interval
    is ``n`` steps wide gets exactly ``n`` blocks. Points beyond the last interval are unused.
    """
    spark = sources.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    block_counts = sources.withColumn(
        "blocks", _integer_divide(_rounded_target() + block_words - 1, block_words)
    ).filter(col("blocks") > 0)
    total_blocks, max_position = block_counts.agg(
        F.sum("blocks"), F.max("position")
    ).first()
    n_bits = max(1, ((total_blocks or 1) - 1).bit_length())
    section = _integer_divide(col("position"), math.isqrt(max_position or 1))
    source_offsets = _with_prefix_sum(
        block_counts, col("blocks"), [], section, ["position"]
    )
    lower_bound = col("before")
    upper_bound = col("before") + col("blocks") - 1
    cells = sequence(
        _integer_divide(lower_bound, _POINTS_PER_CELL),
        _integer_divide(upper_bound, _POINTS_PER_CELL),
    )
    intervals = source_offsets.select(
        "source_id", "before", "blocks", explode(cells).alias("cell")
    )

    reversed_bits = (
        shiftleft(shiftright("id", bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    points = spark.range(2**n_bits).select(
        col("id").alias("slot"), reduce(add, reversed_bits).alias("point")
    )
    candidates = points.withColumn(
        "cell", _integer_divide(col("point"), _POINTS_PER_CELL)
    ).join(intervals, "cell")
    slots = stage(
        candidates.filter(col("point").between(lower_bound, upper_bound)).select(
            "slot", "source_id"
        )
    )
    ranked = _with_prefix_sum(
        slots,
        lit(1),
        ["source_id"],
        _integer_divide(col("slot") * n_partitions, 2**n_bits),
        ["slot"],
    )
    return ranked.withColumnRenamed("before", "block")


def _split_into_blocks(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Shuffle each source's documents, truncate them at its target and split them into spans at block boundaries."""
    n_sections = get_shuffle_partitions(sizes.sparkSession)
    block_words = config.block_words
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    doc_epochs = sizes.filter((col("size") > 0) & (_rounded_target() > 0)).withColumn(
        "epoch", explode(epochs)
    )
    with_shuffle_key = doc_epochs.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(config.seed), "epoch", *ROW_KEY), 24)
    )
    section = col("epoch") * n_sections + shiftright(col("draw") * n_sections, 40)
    with_offsets = _with_prefix_sum(
        with_shuffle_key,
        col("size"),
        ["source_id"],
        section,
        ["draw", *ROW_KEY, "serial_id"],
    )

    start = col("before")
    end = least(col("before") + col("size"), _rounded_target())
    overlapping_blocks = sequence(
        _integer_divide(start, block_words), _integer_divide(end - 1, block_words)
    )
    span_start = greatest(start, col("block") * block_words)
    span_end = least(end, (col("block") + 1) * block_words)
    return (
        with_offsets.filter(start < end).withColumn(
            "block", explode(overlapping_blocks)
        )
    ).withColumns(
        {
            "offset": span_start % block_words,
            "first_word": span_start - start,
            "n_words": span_end - span_start,
        }
    )
