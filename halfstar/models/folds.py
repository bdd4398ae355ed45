"""Cross-validation splits that keep all folds in the same DataFrame, keyed by a ``fold`` column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from halfstar.functions.draws import pair_fold
from halfstar.operators.sizing import repartition_if_small
from halfstar.sources.scratch import materialize

# The default number of folds, and the default seed for fold assignment and factor initialization.
FOLDS, SEED = 5, 1992


class Folds(NamedTuple):
    """Training and test rows, each labeled with the ``fold`` they are used in."""

    train: DataFrame
    test: DataFrame


def make_single_fold(train: DataFrame, test: DataFrame) -> Folds:
    """Wrap an existing train/test split as a single fold."""
    return Folds(train.withColumn("fold", lit(0)), test.withColumn("fold", lit(0)))


def make_cross_validation_folds(
    df: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> Folds:
    """Assign each row to the test set of one fold and to the training sets of all the others."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")
    test = materialize(
        repartition_if_small(df).withColumn("fold", pair_fold(folds, seed))
    )
    other_folds = array(*((col("fold") + offset) % folds for offset in range(1, folds)))
    return Folds(test.withColumn("fold", explode(other_folds)), test)
