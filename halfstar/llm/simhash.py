"""SimHash fingerprints of word sets and their LSH buckets, using only built-in Spark functions.

A fingerprint consists of 32 one-byte blocks. The random projection is sparse: each distinct word votes only in the
block selected by its hash. Seven bits of a block are majority votes over its words' hash bits, and the eighth flags
the block as non-empty. Editing one word therefore changes at most two blocks, and often none in a long line.

The non-empty blocks form a ring, and each bucket is the hash of a band of consecutive blocks. By the pigeonhole
principle, ``e`` edits split the ring into at most ``2 * e`` unchanged segments, the longest of which contains a full
band unless there are very many edits.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

BLOCKS, VOTED_BITS = 32, 7
# The fingerprint columns, each holding eight blocks.
QUARTER_COLUMNS = tuple(f"quarter{index}" for index in range(BLOCKS // 8))

# A single 64-bit sum counts the votes for all bits of a block, using a one-byte lane per bit.
_LANE_ONES = sum(1 << 8 * lane for lane in range(VOTED_BITS))
# A vote hash keeps the top twelve bits, five of which select the block, plus the vote bits. A block therefore has
# at most 2^14 distinct vote hashes, so the sums cannot overflow.
_VOTE_HASH_MASK = -1 << 52 | _LANE_ONES
_FILLED_BLOCK_MASK = sum(1 << 8 * block for block in range(8))
# Per non-empty block, lines with similarity 0.8 differ in about 1.5 of the eight bits, unrelated lines in 3 to 4.5.
_MAX_DISTANCE_PER_BLOCK = 1.75


class _BandConfig(NamedTuple):
    """LSH banding for lines with ``least_filled`` to ``most_filled`` non-empty blocks.

    Each band spans ``length`` non-empty blocks, and one band starts in each non-empty group of ``sector`` blocks.
    """

    least_filled: int
    most_filled: int
    length: int
    sector: int


# The ranges overlap so that lines of similar size share a band config. The shortest lines need short bands, and
# the longest lines, which have many words per block, need many bands.
_BAND_CONFIGS = (
    _BandConfig(1, 6, 3, 1),
    _BandConfig(6, 10, 4, 1),
    _BandConfig(11, 16, 4, 4),
    _BandConfig(15, 32, 5, 4),
    _BandConfig(31, 32, 4, 2),
)


def vote_hash(word: Column) -> Column:
    """Hash a word, keeping the bits that determine its block and its votes."""
    return xxhash64(word).bitwiseAND(_VOTE_HASH_MASK)


def compute_fingerprints(df: DataFrame) -> DataFrame:
    """Replace the ``voters`` array with the ``QUARTER_COLUMNS``. The other columns must form a unique key.

    Rows with no vote hashes are dropped. Each distinct word votes once, since otherwise a language's most frequent
    words would give all its long lines the same fingerprint.
    """
    key_columns = df.drop("voters").columns
    votes = df.select(
        *key_columns, explode(array_distinct("voters")).alias("voter")
    ).select(
        *key_columns,
        shiftrightunsigned("voter", 62).alias("quarter"),
        shiftright("voter", 59).bitwiseAND(7).alias("block"),
        (col("voter").bitwiseAND(_LANE_ONES) * 2 - _LANE_ONES).alias("votes"),
    )

    def aggregate_block(block: int) -> Column:
        net_votes = F.sum(when(col("block") == block, col("votes")))
        majority_bits = shiftright(net_votes + 127 * _LANE_ONES, 7).bitwiseAND(
            _LANE_ONES
        )
        # Since 256 % 254 == 2, the modulo packs the lane bits into adjacent positions.
        return shiftleft(coalesce(majority_bits % 254 * 2 + 1, lit(0)), 8 * block)

    # Aggregate per quarter to keep each generated method small enough for the JVM to compile.
    quarters = votes.groupBy(*key_columns, "quarter").agg(
        reduce(_bitwise_or, map(aggregate_block, range(8))).alias("bytes")
    )
    pivot_exprs = (
        bit_or(when(col("quarter") == index, col("bytes")).otherwise(0))
        for index in range(4)
    )
    return quarters.groupBy(*key_columns).agg(
        *(
            column.alias(name)
            for column, name in zip(pivot_exprs, QUARTER_COLUMNS, strict=True)
        )
    )


def unpack_blocks(fingerprint: Column) -> Column:
    """Unpack a struct of ``QUARTER_COLUMNS`` into an array of blocks. Empty blocks are 0."""
    quarters = array(*(fingerprint[name] for name in QUARTER_COLUMNS))
    shifts = sequence(lit(0), lit(56), lit(8))

    def unpack_quarter(quarter: Column) -> Column:
        return transform(
            shifts,
            lambda shift: call_function("shiftright", quarter, shift).bitwiseAND(255),
        )

    return flatten(transform(quarters, unpack_quarter))


def assign_lsh_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return one ``(node_id, bucket_id)`` row per band, about ten per fingerprint on average."""

    def tag_block(block: int) -> Column:
        """Prefix the block with its index, or return 0 if empty. Masks generate far less code than conditionals."""
        quarter = QUARTER_COLUMNS[block // 8]
        shift = block % 8 * 8
        filled_mask = shiftright(shiftleft(quarter, 63 - shift), 63)
        return (
            shiftright(quarter, shift)
            .bitwiseAND(255)
            .bitwiseOR(256 * block)
            .bitwiseAND(filled_mask)
        )

    def get_ring_block(offset: int) -> Column:
        return get("ring", (col("start") + offset) % size("ring"))

    n_filled = reduce(
        add,
        (
            bit_count(col(name).bitwiseAND(_FILLED_BLOCK_MASK))
            for name in QUARTER_COLUMNS
        ),
    )
    config_structs = (
        struct(*(lit(value).alias(name) for name, value in config._asdict().items()))
        for config in _BAND_CONFIGS
    )
    rings = (
        fingerprints.select(
            "node_id", *(coalesce(name, lit(0)).alias(name) for name in QUARTER_COLUMNS)
        )
        .select("*", inline(array(*config_structs)))
        .filter(n_filled.between(col("least_filled"), col("most_filled")))
        .select(
            "node_id",
            "length",
            "sector",
            array_remove(array(*map(tag_block, range(BLOCKS))), 0).alias("ring"),
        )
    )
    is_first_in_sector = (col("start") == 0) | (
        get_ring_block(-1).bitwiseXOR(col("first")) >= col("sector") * 256
    )
    band = (
        when(col("length") > offset, get_ring_block(offset))
        for offset in range(max(config.length for config in _BAND_CONFIGS))
    )
    band_starts = rings.select(
        "*", posexplode_outer("ring").alias("start", "first")
    ).filter(is_first_in_sector)
    return band_starts.select("node_id", xxhash64(*band).alias("bucket_id"))


def is_within_hamming_distance(left: Column, right: Column) -> Column:
    """Check whether two structs of ``QUARTER_COLUMNS`` are within the Hamming distance threshold for similar lines."""
    distance = reduce(
        add, (bit_count(left[name].bitwiseXOR(right[name])) for name in QUARTER_COLUMNS)
    )
    filled_flags = (
        left[name].bitwiseOR(right[name]).bitwiseAND(_FILLED_BLOCK_MASK)
        for name in QUARTER_COLUMNS
    )
    return (
        distance
        <= reduce(add, map(bit_count, filled_flags)) * _MAX_DISTANCE_PER_BLOCK
        + VOTED_BITS
    )


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
