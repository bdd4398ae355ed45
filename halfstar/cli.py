"""Run the rating jobs from the command line. Each job writes its tables to --output and prints the main one."""

from __future__ import annotations

import argparse
import inspect
import logging
import math
import time
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.factors import FactorModel, FactorOptions
from halfstar.models.progress import FitStopped
from halfstar.models.recommend import DEVIATIONS, EXACT, recommend
from halfstar.models.sweeps import GridModel, fit_grid_model
from halfstar.models.traits import fit_traits
from halfstar.operators.features import filter_valid_ratings
from halfstar.operators.profiles import audit_data_quality
from halfstar.operators.splits import describe_splits, train_test_split
from halfstar.plans import (
    exchange,
    exploration,
    hybrid,
    ingest,
    leaderboard,
    refresh,
    study,
    upserts,
)
from halfstar.plans.hybrid import DEFAULT_SETTINGS, HybridModel, HybridSettings
from halfstar.plans.promotion import ModelVersions, Version, retrain_and_promote
from halfstar.session import build_session
from halfstar.sources.archives import read_archive_folder
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.store import VersionedTable
from halfstar.sources.tables import read_input
from halfstar.streaming import factor_updates, monitors
from halfstar.streaming.feed import Feed


def ingest_archives(out: OutputFolder, archives: DataFrame) -> DataFrame:
    """Ingest zip exports into a typed ratings table and a movie catalogue."""
    return ingest.ingest_archives(archives, out)


def prepare(out: OutputFolder, archives: DataFrame) -> DataFrame:
    """Ingest zip exports and split them into dev and validation sets."""
    return describe_splits(ingest.ingest_and_split(archives, out)._asdict())


def audit(out: OutputFolder, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count missing values, invalid ratings, unknown movies and duplicates."""
    return out.make("audit", lambda: audit_data_quality(ratings, movies))


def summarize_dataset(
    out: OutputFolder, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Summarize the users, four genres, the most rated title and the most frequent ratings."""
    return exploration.first_look(ratings, movies, out)


def explore(out: OutputFolder, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Write the aggregates for all exploratory rating charts."""
    exploration.explore(ratings, movies, out)
    return out.table("feature_boxes").read()


def compare(out: OutputFolder, ratings: DataFrame) -> DataFrame:
    """Split the ratings, then fit, tune and compare seven bias models."""
    train, test, _ = train_test_split(ratings)
    return leaderboard.compare_bias_models(train, test, out).orderBy("model")


def significance(out: OutputFolder, ratings: DataFrame) -> DataFrame:
    """Test the pairwise differences between the seven bias models for statistical significance."""
    train, test, _ = train_test_split(ratings)
    return leaderboard.weigh_differences(train, test, out).orderBy("model_a", "model_b")


def sweep(
    out: OutputFolder, validation: DataFrame, ratings: DataFrame | None = None
) -> DataFrame:
    """Evaluate every lambda on --validation. Without --ratings, reuse the model an earlier sweep saved to --output."""
    model = (
        GridModel.load(out)
        if ratings is None
        else fit_grid_model(filter_valid_ratings(ratings)).store(out)
    )
    return (
        out.table("lambda_curve")
        .replace(model.on(filter_valid_ratings(validation)).curve())
        .orderBy("rmse")
    )


def score_movies(out: OutputFolder, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Score every movie in the catalogue, using genres and decade for unrated movies."""
    model = fit_traits(filter_valid_ratings(ratings), movies)
    return out.make_all(
        movie_scores=lambda: model.score(movies), trait_weights=lambda: model.weights
    )[0]


def fit(
    out: OutputFolder, ratings: DataFrame, settings: HybridSettings, minutes: float
) -> DataFrame:
    """Tune and train the hybrid model on all ratings. Rerun to resume from the last completed iteration."""
    deadline = time.monotonic() + 60 * minutes
    hybrid.fit_resumably(
        ratings, out, settings, lambda _name, _iterations: time.monotonic() >= deadline
    )
    return out.table("training_curve").read().orderBy("iteration")


def retrain(
    out: OutputFolder, ratings: DataFrame, arrivals: DataFrame, validation: DataFrame
) -> DataFrame:
    """Retrain with newly arrived ratings and promote the new model only if it performs better on --validation."""
    retrain_and_promote(ratings, arrivals, validation, out)
    return ModelVersions(out).decisions()


def adopt(
    out: OutputFolder,
    ratings: DataFrame,
    user_factors: DataFrame,
    movie_factors: DataFrame,
    dim: int,
) -> DataFrame:
    """Import and serve externally trained factors, with biases fitted on the ratings."""
    versions = ModelVersions(out)
    versions.make_current(
        versions.adopt(
            ratings, FactorModel.from_features(user_factors, movie_factors, dim)
        ).name
    )
    return versions.decisions()


def roll_back(out: OutputFolder, version: str) -> DataFrame:
    """Roll back to an earlier version of a retrained model."""
    versions = ModelVersions(out)
    versions.make_current(version)
    return versions.decisions()


def train(
    out: OutputFolder,
    ratings: DataFrame,
    settings: HybridSettings,
    validation: DataFrame | None = None,
) -> DataFrame:
    """Fit and tune the hybrid model, then evaluate it on --validation or, by default, a held-out fifth."""
    train_df, eval_df = (
        train_test_split(ratings)[:2] if validation is None else (ratings, validation)
    )
    return hybrid.fit_and_score(train_df, eval_df, out, settings).report


def run_study(
    out: OutputFolder, archives: DataFrame, settings: HybridSettings, tune_lambda: bool
) -> DataFrame:
    """Run the end-to-end pipeline from zip exports to the final error metrics."""
    return study.run_study(archives, out, settings, tune_lambda).orderBy("model")


def study_ratings(
    out: OutputFolder,
    ratings: DataFrame,
    movies: DataFrame,
    settings: HybridSettings,
    tune_lambda: bool,
) -> DataFrame:
    """Run the end-to-end pipeline from a ratings table to the final error metrics."""
    return study.study_ratings(ratings, movies, out, settings, tune_lambda).orderBy(
        "model"
    )


def export_triplets(
    out: OutputFolder, ratings: DataFrame, validation: DataFrame
) -> DataFrame:
    """Export the rating residuals and the validation rows to score as triplet text files."""
    return (
        exchange.export_stage(
            filter_valid_ratings(ratings), filter_valid_ratings(validation), out
        )
        .groupBy("kind")
        .count()
    )


def predict_triplets(out: OutputFolder, exported: OutputFolder) -> DataFrame:
    """Train on exported triplet files and write a file of prediction values for each score file."""
    return exchange.prediction_stage(exported, out).orderBy("iteration")


def import_predictions(
    out: OutputFolder, exported: OutputFolder, answers: str
) -> DataFrame:
    """Join prediction values to the exported rows by file and line position, and report their error."""
    exchange.import_stage(exported, answers, out)
    return out.table("report").read()


def score(
    out: OutputFolder, model: HybridModel | Version, requests: DataFrame
) -> DataFrame:
    """Predict a rating for every request."""
    return hybrid.score_requests(requests, model.biases, model.factors, out)


def recommend_movies(
    out: OutputFolder, model: HybridModel | Version, ratings: DataFrame, exact: bool
) -> DataFrame:
    """Recommend the top ten unrated movies for each user."""
    valid_ratings = filter_valid_ratings(ratings)
    deviations = EXACT if exact else DEVIATIONS
    return out.make(
        "recommendations",
        lambda: recommend(
            model.biases, model.factors, valid_ratings, deviations=deviations
        ),
    )


def upsert_catalogue(
    out: OutputFolder, movies: DataFrame, movie_lines: DataFrame
) -> DataFrame:
    """Upsert corrected and new catalogue lines into the stored catalogue."""
    return (
        upserts.maintain_catalogue(movies, movie_lines, out).groupBy("change").count()
    )


def stream_events(out: OutputFolder, feed: Feed, movies: DataFrame) -> DataFrame:
    """Validate, deduplicate and enrich feed events, and write them to a table."""
    return monitors.ingest_feed(feed, movies, out)


def stream_latest_ratings(
    out: OutputFolder, feed: Feed, ratings: DataFrame
) -> DataFrame:
    """Maintain the latest rating for each user and movie."""
    return upserts.maintain_latest_ratings(ratings, feed, out)


def stream_movie_stats(out: OutputFolder, feed: Feed) -> DataFrame:
    """Incrementally update each movie's rating count, mean and bias."""
    return monitors.track_item_biases(feed, out)


def stream_genre_stats(out: OutputFolder, feed: Feed, movies: DataFrame) -> DataFrame:
    """Incrementally update daily rating counts and means per genre."""
    return monitors.track_daily_genre_stats(feed, movies, out)


def stream_error_metrics(
    out: OutputFolder, feed: Feed, model: HybridModel | Version
) -> DataFrame:
    """Monitor a bias model's daily error and coverage."""
    return monitors.track_daily_error(feed, model.biases, out)


def stream_bias_updates(out: OutputFolder, feed: Feed, ratings: DataFrame) -> DataFrame:
    """Update a bias model so that it matches a full refit on the ratings and the feed."""
    return refresh.refresh_biases(ratings, feed, out)


def stream_factor_updates(
    out: OutputFolder, feed: Feed, model: HybridModel | Version
) -> DataFrame:
    """Incrementally update a trained model's biases and factors from the feed."""
    return factor_updates.track_factors(
        feed, model.biases, model.factors, model.residuals, out, model.options
    )


JOBS = {
    "ingest": ingest_archives,
    "prepare": prepare,
    "audit": audit,
    "first-look": summarize_dataset,
    "explore": explore,
    "compare": compare,
    "significance": significance,
    "sweep": sweep,
    "score-movies": score_movies,
    "train": train,
    "fit": fit,
    "retrain": retrain,
    "adopt": adopt,
    "roll-back": roll_back,
    "study": run_study,
    "study-ratings": study_ratings,
    "export-triplets": export_triplets,
    "predict-triplets": predict_triplets,
    "import-predictions": import_predictions,
    "score": score,
    "recommend": recommend_movies,
    "merge-catalogue": upsert_catalogue,
    "follow-events": stream_events,
    "follow-latest": stream_latest_ratings,
    "follow-movies": stream_movie_stats,
    "follow-genres": stream_genre_stats,
    "follow-error": stream_error_metrics,
    "follow-biases": stream_bias_updates,
    "follow-factors": stream_factor_updates,
}

# Every job parameter after the first becomes a CLI option. These options take a path.
_INPUT_HELP = {
    "archives": "a folder of zip files, or a *.parquet table of them",
    "ratings": "a table of user_id, item_id, rating and ts",
    "validation": "a table of ratings that are only scored",
    "arrivals": "a table of newer ratings, such as the events of a follow-events job",
    "movies": "a table of item_id, title and genres",
    "movie_lines": "a table of line_id and raw_line",
    "requests": "a table of request_id, user_id and item_id",
    "user_factors": "a table of user_id and features",
    "movie_factors": "a table of item_id and features",
    "model": "the output folder of a train, fit, retrain or adopt job",
    "version": "the name of a folder below versions, as the decisions list it",
    "feed": "the folder that Parquet files of rating events are delivered to",
    "exported": "the output folder of an export-triplets job",
    "answers": "a folder with one file of numbers for each score file, under the same name",
}
_FLAG_HELP = {
    "tune_lambda": "use the lambda that tests best instead of --lam",
    "exact": "miss no movie, at several times the cost",
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "settings":
        _add_settings(subparser)
    elif parameter.name in _FLAG_HELP:
        subparser.add_argument(
            flag, action="store_true", help=_FLAG_HELP[parameter.name]
        )
    elif parameter.name == "minutes":
        subparser.add_argument(
            flag,
            type=float,
            default=math.inf,
            help="stop at the first save after so many minutes",
        )
    elif parameter.name == "dim":
        subparser.add_argument(
            flag,
            type=int,
            required=True,
            help="the length of the vectors; others are left out",
        )
    else:
        subparser.add_argument(
            flag,
            required=parameter.default is not None,
            help=_INPUT_HELP[parameter.name],
        )
    if parameter.name == "archives":
        subparser.add_argument(
            "--through-spark",
            action="store_true",
            help="for a store that pyarrow cannot open",
        )


def _add_settings(subparser: argparse.ArgumentParser) -> None:
    dims, penalties, _ = (
        sorted(set(values)) for values in zip(*DEFAULT_SETTINGS.grid, strict=True)
    )
    subparser.add_argument(
        "--dims", type=int, nargs="+", default=dims, help="the vector lengths to try"
    )
    subparser.add_argument(
        "--penalties",
        type=float,
        nargs="+",
        default=penalties,
        help="the vector penalties to try",
    )
    for name, default in vars(DEFAULT_SETTINGS).items():
        if name != "grid":
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, type=type(default), default=default, help="by default %(default)s"
            )


def _resolve_argument(
    spark: SparkSession, name: str, args: argparse.Namespace
) -> object:
    if name == "settings":
        grid = [
            FactorOptions(*params)
            for params in product(args.dims, args.penalties, args.penalties)
        ]
        return HybridSettings(
            **{
                setting: vars(args).get(setting, grid)
                for setting in vars(DEFAULT_SETTINGS)
            }
        )
    value = getattr(args, name)
    if value is None or name in (*_FLAG_HELP, "answers", "dim", "minutes", "version"):
        return value
    if name == "feed":
        return Feed(value, args.every)
    if name == "exported":
        return OutputFolder(spark, value.rstrip("/"))
    if name == "model":
        folder = OutputFolder(spark, value.rstrip("/"))
        return ModelVersions(folder).current() or hybrid.load_model(folder)
    if name == "archives" and not value.rstrip("/").endswith(".parquet"):
        return read_archive_folder(spark, value, args.through_spark)
    table_names = {"archives": "rating_archives", "requests": "score_requests"}
    return read_input(
        spark,
        value,
        (
            "ratings"
            if name in ("validation", "arrivals")
            else table_names.get(name, name)
        ),
    )


def _get_job_parameters(job_name: str) -> list[inspect.Parameter]:
    return list(inspect.signature(JOBS[job_name]).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser(
        "show", help="Print the start of a stored table."
    ).add_argument("table")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for parameter in _get_job_parameters(name):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        if any(parameter.name == "feed" for parameter in _get_job_parameters(name)):
            subparser.add_argument(
                "--every",
                help="keep running and look for files at this interval, such as '1 minute'",
            )
        else:
            subparser.add_argument(
                "--resume",
                action="store_true",
                help="keep the tables that a stopped run finished",
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = spark or build_session()
    if args.job == "show":
        result = monitors.read_metrics(VersionedTable(spark, args.table))
    else:
        param_names = [parameter.name for parameter in _get_job_parameters(args.job)]
        out = OutputFolder(
            spark, args.output.rstrip("/"), getattr(args, "resume", False)
        )
        try:
            result = JOBS[args.job](
                out,
                **{name: _resolve_argument(spark, name, args) for name in param_names},
            )
        except FitStopped as exc:
            raise SystemExit(f"{exc} Run the same command again to go on.") from None
    result.show(truncate=60)
