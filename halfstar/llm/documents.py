"""Text sanitization and row keys for document tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

ROW_KEY = ["sort_id", "row_id"]
_MAX_ID = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to pass to Python: convert nulls to empty strings and replace invalid UTF-8."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and a sanitized, non-null ``text``."""
    return docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def with_row_key(df: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Pack each row into the struct ``row`` and prepend a key for joining results back to it.

    ``sort_id`` is the id, with nulls sorted last. ``row_id`` is a hash of all columns, so only exact duplicate rows
    share a key, and keys are deterministic across task retries.
    """
    columns = [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
    return df.select(
        coalesce(col(id_column).cast("bigint"), lit(_MAX_ID)).alias("sort_id"),
        xxhash64(*(xxhash64(column.cast("string")) for column in columns)).alias(
            "row_id"
        ),
        struct(*columns).alias("row"),
    )
