"""Embed small results from an earlier job as literals in a later query plan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit


def double_literal(value: float | None) -> Column:
    """Return a literal of type double, even when the value is ``None``."""
    return lit(value).cast("double")


def lookup_by_index(mapping: Mapping[int, float], index: Column) -> Column:
    """Look up ``index`` in a mapping keyed by 0, 1, 2, ... Gaps yield 0 and indices past the end yield null."""
    values = (mapping.get(key, 0) for key in range(max(mapping, default=0) + 1))
    sql_literals = (
        f"{value}D" if isinstance(value, float) else str(value) for value in values
    )
    return get(expr(f"array({', '.join(sql_literals)})"), index)
