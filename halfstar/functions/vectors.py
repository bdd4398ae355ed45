"""Column expressions for factor vectors stored as arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, forall, size

from halfstar.functions.fields import is_finite


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Return whether an array contains exactly ``dim`` elements, all finite."""
    return vector.isNotNull() & (size(vector) == dim) & forall(vector, is_finite)


def dot(left: str, right: str, dim: int) -> Column:
    """Return the double-precision dot product of two named columns, or null if either vector is null.

    The sum is unrolled because Spark generates code for arithmetic but interprets ``zip_with``.
    """
    return expr(
        " + ".join(
            f"double(`{left}`[{index}]) * `{right}`[{index}]" for index in range(dim)
        )
    )
