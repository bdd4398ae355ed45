"""Skew-resistant joins from ratings to lookup tables with one row per movie or user.

A blockbuster or a shared account can hold a third of all ratings. A plain shuffle join would send
those to one task, so the join strategy depends on the input sizes:

- A small lookup table is broadcast by Spark, avoiding a shuffle.
- A small input, such as a streaming micro-batch, first prunes a large lookup table with a semi join.
- Otherwise hot keys are salted. They are read from metadata for stored rating tables, or detected in one pass.
- A bucketed lookup table is not shuffled, and only its hot-key rows are broadcast.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from halfstar.operators.sizing import will_broadcast
from halfstar.session import get_shuffle_partitions

SALT_COLUMN = "_salt"
# Column metadata key that stores the most frequent values and their counts.
_KEY_COUNTS_METADATA_KEY = "halfstar.key_counts"
# Maximum number of salted keys per column. Milder skew is left to AQE's skew join.
_MAX_HOT_KEYS = 1000
# Keys with fewer rows than this cannot overload a task, so they are never hot, however small the table.
_MIN_HOT_ROWS = 100
# This many counters per hot key keeps the frequent-items sketch error under a quarter of the threshold.
_COUNTERS_PER_KEY = 16
# Salts are hash-partitioned, so several per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a join key, including null. ``ways`` maps each value to its number of salts."""

    key: str
    ways: Mapping[object, int]

    def salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row on the many side of the join one of its key's salts."""
        return rows.withColumn(SALT_COLUMN, pmod(_salt_hash(rows), self._copies()))

    def replicate(self, table: DataFrame) -> DataFrame:
        """Replicate each hot-key row of the lookup table once per salt."""
        return table.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._copies() - 1))
        )

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return self._copies() > 1

    def _copies(self) -> Column:
        """Return the salt count for a row's key. Counts are powers of two, so a few ``isin`` checks cover all keys."""
        key = col(self.key)
        num_salts = when(key.isNull(), self.ways.get(None, 1))
        for count in sorted(set(self.ways.values())):
            num_salts = num_salts.when(
                key.isin(
                    *(value for value, salts in self.ways.items() if salts == count)
                ),
                count,
            )
        return num_salts.otherwise(1)


def _salt_hash(rows: DataFrame) -> Column:
    """Hash a row's id columns and input partition id, so duplicates in different partitions are also spread out.

    Neither depends on row order, so the salt is deterministic across task retries.
    """
    return F.hash(
        spark_partition_id(), *(name for name in rows.columns if name.endswith("_id"))
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, HotKeys]:
    """Find the key values that would fill half a shuffle partition and allocate salts in proportion to row count.

    Requires one pass over the data, or none if all key columns have metadata from :func:`with_key_counts`.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    max_hot_keys = min(2 * num_partitions, _MAX_HOT_KEYS)
    stored_counts = {
        key: json.loads(raw)
        for key in keys
        if (raw := rows.schema[key].metadata.get(_KEY_COUNTS_METADATA_KEY))
    }

    def allocate_salts(
        total: int, counts: Sequence[tuple[object, int]]
    ) -> dict[object, int]:
        fractions = {
            value: count / total
            for value, count in counts
            if count >= max(_MIN_HOT_ROWS, total / max_hot_keys)
        }
        total_salts = _SALTS_PER_PARTITION * num_partitions
        return {
            value: 2 ** round(math.log2(fraction * total_salts))
            for value, fraction in fractions.items()
        }

    key_counts = stored_counts | _commonest(
        rows, [key for key in keys if key not in stored_counts], max_hot_keys
    )
    return {key: HotKeys(key, allocate_salts(*key_counts[key])) for key in keys}


def with_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Precompute the most frequent values of the given id columns and store their counts in column metadata.

    The metadata is persisted with the table and survives filters and joins. It only affects how rows are distributed
    across tasks, so joins remain correct even if it is stale.
    """
    for key, counts in _commonest(rows, keys, _MAX_HOT_KEYS).items():
        rows = rows.withMetadata(
            key,
            rows.schema[key].metadata | {_KEY_COUNTS_METADATA_KEY: json.dumps(counts)},
        )
    return rows


def _commonest(
    rows: DataFrame, keys: Sequence[str], most: int
) -> dict[str, tuple[int, list[tuple[object, int]]]]:
    """Return, per key, the total row count and estimated counts of values in at least ``1 / most`` of the rows."""
    if not keys:
        return {}

    def build_sketch(key: str) -> Column:
        top_k = call_function(
            "approx_top_k", col(key), lit(most), lit(_COUNTERS_PER_KEY * most)
        )
        return struct(top_k, count_if(col(key).isNull()))

    keys_df = rows.select(*keys).coalesce(get_shuffle_partitions(rows.sparkSession))
    total, *sketches = keys_df.agg(F.count("*"), *map(build_sketch, keys)).first()
    return {
        key: (
            total,
            [
                (value, count)
                for value, count in (*top_k, (None, null_count))
                if count * most >= total
            ],
        )
        for key, (top_k, null_count) in zip(keys, sketches, strict=True)
    }


def lookup_join(
    rows: DataFrame, how: str = "left", within: Sequence[str] = (), **tables: DataFrame
) -> DataFrame:
    """Join ``rows`` to each lookup table, using its keyword name as the join key.

    For example, ``lookup_join(ratings, item_id=movies, user_id=users)``. Each table must be unique on
    its key plus any ``within`` columns, which are additional join keys. ``how`` is ``left``,
    ``inner``, ``left_semi`` or ``left_anti``. The columns of ``rows`` come first and keep their order.
    """
    large_table_keys = [
        key for key, table in tables.items() if not will_broadcast(table)
    ]
    if large_table_keys and will_broadcast(rows):
        tables |= {
            key: tables[key].join(rows.select(key).distinct(), key, "left_semi")
            for key in large_table_keys
        }
        hot_keys = {}
    else:
        hot_keys = find_hot_keys(rows, large_table_keys)
    joined = rows
    for key, table in tables.items():
        if key in hot_keys:
            joined = (
                hot_keys[key]
                .salt(joined)
                .join(hot_keys[key].replicate(table), [*within, key, SALT_COLUMN], how)
                .drop(SALT_COLUMN)
            )
        else:
            joined = joined.join(table, [*within, key], how)
    return joined.select(
        *rows.columns, *(name for name in joined.columns if name not in rows.columns)
    )


def bucketed_lookup_join(rows: DataFrame, **tables: DataFrame) -> DataFrame:
    """Run a left :func:`lookup_join` against tables bucketed by their bigint keys, without shuffling those tables.

    Their rows cannot be replicated for salting either. Instead, their hot-key rows (at most 1,000) are broadcast, and
    input rows with hot keys are routed to pseudorandom buckets, where any match is ignored.
    """
    if all(map(will_broadcast, tables.values())):
        return lookup_join(rows, **tables)
    joined = rows
    for key, hot_keys in find_hot_keys(rows, list(tables)).items():
        table, value_columns = tables[key], tables[key].drop(key).columns
        is_hot = col(key).isNull() | col(key).isin(
            [value for value in hot_keys.ways if value is not None]
        )
        bucketed_lookup = table.select(
            col(key).alias("_key"), struct(*value_columns).alias("_ordinary")
        )
        hot_lookup = table.filter(is_hot).select(
            key, struct(*value_columns).alias("_popular")
        )
        routed = joined.withColumn(
            "_route", when(is_hot, _salt_hash(rows)).otherwise(col(key))
        )
        matched = routed.join(
            bucketed_lookup, col("_route") == col("_key"), "left"
        ).join(broadcast(hot_lookup), key, "left")
        lookup_values = when(is_hot, col("_popular")).otherwise(col("_ordinary"))
        joined = matched.select(
            *joined.columns,
            *(lookup_values[name].alias(name) for name in value_columns),
        )
    return joined
