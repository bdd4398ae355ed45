"""The factor model: predict a residual as the dot product of a user vector ``p`` and a movie vector ``q``.

Training minimizes the sum over ratings of ``(residual - p.q)^2 + user_l2 * |p|^2 + item_l2 * |q|^2``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, product
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, greatest, lit, sqrt

from halfstar.functions.vectors import dot, is_valid_vector
from halfstar.models.als import (
    Blocking,
    Solution,
    choose_passes,
    factorize,
    solution_of,
)
from halfstar.models.als_block import Shape
from halfstar.models.folds import FOLDS, SEED, make_cross_validation_folds
from halfstar.models.packing import matrix_to_lists, unpack_rows
from halfstar.models.progress import Progress, ScratchState, StoredState
from halfstar.models.ridge import sum_by_key
from halfstar.operators.lookup import lookup_join, bucketed_lookup_join
from halfstar.operators.ranking import flag_best_row
from halfstar.operators.sizing import choose_num_partitions
from halfstar.operators.splits import stack
from halfstar.session import eager_shuffle_cleanup
from halfstar.sources.bucketed import BucketedTable, write_bucketed
from halfstar.sources.scratch import scratch_scope
from halfstar.sources.tables import create_literal_df

TRAINING_ITERATIONS, TUNING_ITERATIONS = 20, 10
# Checkpoint names for the grid search and for training.
SEARCH, TRAINING = "search", "training"


class FactorOptions(NamedTuple):
    """Hyperparameters: the vector dimension and the user and movie L2 penalties."""

    dim: int = 30
    user_l2: float = 0.01
    item_l2: float = 0.1

    @property
    def shape(self) -> Shape:
        """The equivalent problem with a single L2 penalty.

        Scaling all user vectors by a factor and all movie vectors by its inverse leaves the estimates
        unchanged, so both penalties can be replaced by their geometric mean.
        """
        return Shape(self.dim, math.sqrt(self.user_l2 * self.item_l2))

    @property
    def stretch(self) -> float:
        """The scale factor that converts user vectors fitted for :attr:`shape` to these options."""
        return (self.item_l2 / self.user_l2) ** 0.25


DEFAULT_OPTIONS = FactorOptions()
# The hyperparameter grid: dimensions x user penalties x movie penalties.
OPTION_GRID = tuple(
    FactorOptions(*point) for point in product((10, 20, 30), (0.01, 0.1), (0.01, 0.1))
)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors in ``users`` (user_id, p) and ``items`` (item_id, q). Every vector has ``dim`` finite values.

    If ``is_bucketed``, both tables are bucketed by id, so scoring shuffles neither.
    """

    dim: int
    users: DataFrame
    items: DataFrame
    is_bucketed: bool = False

    @classmethod
    def from_features(cls, users: DataFrame, items: DataFrame, dim: int) -> FactorModel:
        """Build a model from two tables of an id and ``features``, dropping malformed vectors."""
        users = filter_valid_vectors(users, dim)
        items = filter_valid_vectors(items, dim)
        return cls(dim, users.toDF("user_id", "p"), items.toDF("item_id", "q"))

    @classmethod
    def from_table(cls, vectors: DataFrame, dim: int) -> FactorModel:
        """Load a model from the output of :meth:`to_table`."""
        users, items = (
            vectors.filter(col("side") == side).select("key_id", "features")
            for side in ("user", "item")
        )
        return cls(dim, users.toDF("user_id", "p"), items.toDF("item_id", "q"))

    @classmethod
    def from_buckets(cls, manifest: DataFrame, dim: int) -> FactorModel:
        """Load a model from the manifest returned by :meth:`to_buckets`."""
        tables = {
            row.key: BucketedTable(*row)
            for row in manifest.select(*BucketedTable._fields).collect()
        }
        return cls(
            dim,
            *(
                tables[key].read(manifest.sparkSession)
                for key in ("user_id", "item_id")
            ),
            is_bucketed=True,
        )

    def to_buckets(self, output_dir: str) -> DataFrame:
        """Write both tables, bucketed by id, to new subdirectories. Returns a manifest with one row per table."""
        sides = (self.users, self.items)
        tables = [
            write_bucketed(
                vectors, output_dir, vectors.columns[0], choose_num_partitions(vectors)
            )
            for vectors in sides
        ]
        return create_literal_df(
            self.users.sparkSession,
            tables,
            "path string, schema string, key string, buckets int",
        )

    def to_table(self) -> DataFrame:
        """Return all vectors as ``side``, ``key_id`` and ``features``."""
        sides = {
            "user": self.users.toDF("key_id", "features"),
            "item": self.items.toDF("key_id", "features"),
        }
        return stack("side", sides).select("side", "key_id", "features")

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add ``estimate``, the dot product; null unless the user and the movie both have a vector."""
        joined = (bucketed_lookup_join if self.is_bucketed else lookup_join)(
            df, user_id=self.users, item_id=self.items
        )
        return joined.select(*df.columns, dot("p", "q", self.dim).alias("estimate"))


class TrainingResult(NamedTuple):
    """A trained model and its learning ``curve``: iteration, train_rmse, objective, n_rows, residual_rms."""

    model: FactorModel
    curve: DataFrame


def filter_valid_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Keep the rows whose ``features`` contain exactly ``dim`` finite values."""
    return vectors.filter(is_valid_vector(col("features"), dim))


def train_factors(
    residuals: DataFrame,
    options: FactorOptions = DEFAULT_OPTIONS,
    iterations: int = TRAINING_ITERATIONS,
    seed: int = SEED,
    blocking: Blocking | None = None,
    progress: Progress | None = None,
) -> TrainingResult:
    """Learn a vector for every user and movie in a materialized table of user_id, item_id and residual.

    The learning curve is derived from the normal equations, so it needs no extra scan of the ratings per iteration.
    With ``progress``, training resumes from the checkpoint of an earlier run with the same residuals and arguments.
    """
    checkpoint = _get_checkpoint_state(
        progress, TRAINING, residuals, options.shape, iterations, seed
    )
    solution = factorize(
        residuals.withColumn("fold", lit(0)),
        [options.shape],
        iterations,
        seed,
        1,
        blocking,
        checkpoint,
    )
    n_rows, sum_squares = _sum_of_squares(residuals)
    squared_error = greatest(sum_squares - col("explained"), lit(0.0))
    curve = solution.progress.select(
        "iteration",
        sqrt(squared_error / n_rows).alias("train_rmse"),
        (squared_error + col("penalty")).alias("objective"),
        lit(n_rows).cast("bigint").alias("n_rows"),
        lit(math.sqrt(sum_squares / max(n_rows, 1))).alias("residual_rms"),
    )
    return TrainingResult(_build_factor_model(solution, options), curve)


def load_checkpointed_factors(
    residuals: DataFrame,
    options: FactorOptions,
    iterations: int,
    seed: int,
    progress: Progress,
) -> FactorModel | None:
    """Load the latest :func:`train_factors` checkpoint for these arguments, if any, even while training is running."""
    _, state = _get_checkpoint_state(
        progress, TRAINING, residuals, options.shape, iterations, seed
    ).latest()
    return (
        None if state is None else _build_factor_model(solution_of(state, 1), options)
    )


def _get_checkpoint_state(
    progress: Progress | None, name: str, residuals: DataFrame, *args: object
) -> StoredState | None:
    return progress and progress.state(
        name, residuals.select("user_id", "item_id", "residual"), *args
    )


def _build_factor_model(solution: Solution, options: FactorOptions) -> FactorModel:
    def unpack_vectors(
        packed: DataFrame, key: str, name: str, scale: float
    ) -> DataFrame:
        unpack_udf = arrow_udf(
            lambda values: matrix_to_lists(unpack_rows(values, options.dim) * scale),
            "array<float>",
        )
        return packed.select(key, unpack_udf("numbers").alias(name))

    users = unpack_vectors(solution.users, "user_id", "p", options.stretch)
    return FactorModel(
        options.dim,
        users,
        unpack_vectors(solution.items, "item_id", "q", 1 / options.stretch),
    )


def tune_factors(
    residuals: DataFrame,
    grid: Sequence[FactorOptions] = OPTION_GRID,
    folds: int = FOLDS,
    iterations: int = TUNING_ITERATIONS,
    seed: int = SEED,
    blocking: Blocking | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Cross-validate a grid and return each set of options with its ``loss``, ``is_best`` and ``residual_rms``.

    The loss is the mean RMSE of the held-out folds, where unseen users and movies are estimated as 0.
    Folds and options are trained together, in as many passes as needed to bound disk usage.
    Options with the same :attr:`FactorOptions.shape` are trained once and tie; ties go to the smaller option values.
    With ``progress``, an interrupted search resumes from its checkpoint.
    """
    spark = residuals.sparkSession
    shapes = sorted({options.shape for options in grid})
    split = make_cross_validation_folds(
        residuals.select("user_id", "item_id", "residual"), folds, seed
    )
    n_rows, sum_squares = _sum_of_squares(split.test)
    passes = choose_passes(n_rows - n_rows // folds, folds, shapes)
    search_checkpoint = _get_checkpoint_state(
        progress, SEARCH, residuals, passes, iterations, seed
    )

    def evaluate_pass(
        fold_range: range,
        pass_shapes: list[Shape],
        checkpoint: ScratchState | StoredState,
    ) -> DataFrame:
        fold = col("fold") - fold_range.start
        train, test = (
            df.withColumn("fold", fold).filter(
                col("fold").between(0, len(fold_range) - 1)
            )
            for df in split
        )
        return _compute_fold_errors(
            factorize(
                train,
                pass_shapes,
                iterations,
                seed,
                len(fold_range),
                blocking,
                checkpoint,
            ),
            pass_shapes,
            test,
        )

    rmses_by_shape = defaultdict(list)
    for pass_idx, (fold_range, pass_shapes) in enumerate(passes):
        checkpoint = (
            search_checkpoint.for_pass(pass_idx, iterations)
            if search_checkpoint
            else ScratchState(spark)
        )
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            for row in checkpoint.outcome(
                partial(evaluate_pass, fold_range, pass_shapes, checkpoint)
            ):
                rmses_by_shape[pass_shapes[row.model]].append(row.rmse)
    loss_rows = [
        (*options, fmean(rmses_by_shape[options.shape]))
        for options in grid
        if options.shape in rmses_by_shape
    ]
    losses = create_literal_df(
        spark, loss_rows, "dim int, user_l2 double, item_l2 double, loss double"
    )
    ranked = flag_best_row(losses, "loss", *FactorOptions._fields)
    return ranked.withColumn(
        "residual_rms", lit(math.sqrt(sum_squares / max(n_rows, 1)))
    )


def _compute_fold_errors(
    solution: Solution, shapes: Sequence[Shape], test: DataFrame
) -> DataFrame:
    """Compute the held-out ``rmse`` of each ``model`` in each ``fold`` that has test rows."""
    users = solution.users.withColumnRenamed("numbers", "p")
    items = solution.items.withColumnRenamed("numbers", "q")
    zero_vector = lit(
        np.zeros(sum(shape.dim for shape in shapes), np.float32).tobytes()
    )
    joined = lookup_join(test, "left", ["fold"], user_id=users, item_id=items).select(
        "fold",
        "residual",
        coalesce("p", zero_vector).alias("p"),
        coalesce("q", zero_vector).alias("q"),
    )
    return (
        joined.mapInArrow(
            partial(_compute_held_out_errors, shapes),
            "fold int, model int, n double, squared_error double",
        )
        .groupBy("model", "fold")
        .agg(sqrt(F.sum("squared_error") / F.sum("n")).alias("rmse"))
    )


def get_best_options(tuning_results: DataFrame) -> FactorOptions:
    """Return the best options in the tuning results, or the defaults if there was no data to tune on."""
    best_row = tuning_results.filter("is_best").select(*FactorOptions._fields).first()
    return FactorOptions(*best_row) if best_row else DEFAULT_OPTIONS


def _sum_of_squares(residuals: DataFrame) -> tuple[int, float]:
    n_rows, sum_squares = residuals.agg(
        count("*"), F.sum(col("residual") * col("residual"))
    ).first()
    return n_rows, sum_squares or 0.0


def _compute_held_out_errors(
    shapes: Sequence[Shape], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    *starts, width = accumulate((shape.dim for shape in shapes), initial=0)
    for batch in batches:
        products = unpack_rows(batch["p"], width) * unpack_rows(batch["q"], width)
        errors = batch["residual"].to_numpy()[:, None] - np.add.reduceat(
            products, starts, axis=1
        )
        folds, sums = sum_by_key(
            batch["fold"].to_numpy(), np.column_stack([np.ones(len(errors)), errors**2])
        )
        yield pa.record_batch(
            {
                "fold": folds.repeat(len(shapes)),
                "model": np.tile(np.arange(len(shapes), dtype=np.int32), len(folds)),
                "n": sums[:, 0].repeat(len(shapes)),
                "squared_error": sums[:, 1:].reshape(-1),
            }
        )
