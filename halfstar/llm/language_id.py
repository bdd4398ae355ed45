"""Language identification with a byte-level bidirectional recurrent network.

The network classifies every byte of the lowercased text. Document probabilities are averaged over all positions, so
the score approximates the fraction of the text written in that language. Texts are split into consecutive fixed-length
windows, which are processed in batches of thousands and keep the cost per byte independent of the text length.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from halfstar.llm import byte_gru
from halfstar.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_offsets,
    positions_within_runs,
    slice_by_bytes,
    run_lengths,
    to_utf8_buffer,
)
from halfstar.llm.byte_gru import PAD, Weights
from halfstar.llm.documents import select_id_and_text, with_row_key, sanitize_text
from halfstar.operators.sizing import repartition_if_small

UNDETERMINED = "und"

_WINDOW_BYTES = 256
_WINDOWS_PER_BATCH = 1024
_BATCH_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and training parameters for the network.

    Only the training sample is collected to the driver: at most ``max_documents`` excerpts of up to
    ``excerpt_chars`` characters each, roughly balanced across languages. More than ``max_languages`` distinct labels
    raise a ``ValueError``, because the network needs one output per language.
    """

    max_documents: int = 4000
    excerpt_chars: int = 512
    max_languages: int = 1000
    hidden: int = 8
    steps: int = 300
    batch_windows: int = 64
    window_bytes: int = 48
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """The language labels and weights of a trained network (about 50 kB at the default size)."""

    languages: tuple[str, ...]
    weights: Weights


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a sample of the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Training is deterministic for the same input rows. If no row qualifies, the model has no languages and classifies
    every text as undetermined.
    """
    sample = _sample_excerpts(docs, config)
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    rng = np.random.default_rng(config.seed)
    weights = byte_gru.init_weights(config.hidden, max(1, len(languages)), rng)
    if len(languages) > 1:
        excerpts = to_utf8_buffer(
            pc.utf8_lower(pa.array([row.excerpt for row in sample]))
        )
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        byte_gru.train(
            weights,
            _generate_training_batches(*excerpts, labels, config, rng),
            learning_rates,
        )
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the most likely language ``lang_pred`` and its probability ``score`` for each input row.

    The prediction uses the full text and no other column. Null texts and texts without letters get ``und`` with score
    0. Ties are broken alphabetically. IDs may be null or duplicated. Empty input returns no rows, and extra columns
    are ignored regardless of their names.
    """
    texts = repartition_if_small(select_id_and_text(docs))
    return texts.select(
        "doc_id", _prediction(model, col("text")).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows that :func:`identify_languages` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages. ``min_score`` defaults to 20%
    of the way from the uniform probability to 1: 0.6 for two languages and 0.4 for four. The network has no "other"
    class, so text in an unseen language is dropped if its predictions are spread across the known languages, but kept
    if it resembles one of them. A single-language model keeps every text that contains a letter.
    """
    if min_score is None:
        min_score = 1 - 0.8 * (1 - 1 / max(1, len(model.languages)))
    predictions = with_row_key(repartition_if_small(docs)).select(
        "row", _prediction(model, sanitize_text("row.text")).alias("found")
    )
    is_allowed_language = col("found.lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    return predictions.filter(
        is_allowed_language & (col("found.score") >= min_score)
    ).select("row.*")


def detect_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Split each text into single-language spans: ``doc_id``, 0-based ``start``, ``length`` in characters, ``lang``.

    The spans cover the text without gaps. Undetermined texts produce no spans.
    """
    schema = "doc_id bigint, start bigint, length bigint, lang string"
    return repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(_find_spans, model), schema
    )


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> list:
    labelled = docs.filter(col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().take(config.max_languages + 1))
    if len(counts) > config.max_languages:
        raise ValueError(
            f"The column lang has more than {config.max_languages} values."
        )
    fractions = (
        when(col("lang") == lang, config.max_documents / len(counts) / n)
        for lang, n in counts.items()
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 11) / 2**53
    )
    with_sample_key = labelled.select(
        "lang", "text", (uniform / coalesce(*fractions, lit(1.0))).alias("draw")
    )
    n_start_positions = greatest(length("text") - config.excerpt_chars, lit(0)) + 1
    excerpt = substring(
        sanitize_text(),
        pmod(F.hash("text"), n_start_positions) + 1,
        config.excerpt_chars,
    )
    excerpts = with_sample_key.filter(col("draw") < 1).select(
        "draw", "lang", excerpt.alias("excerpt")
    )
    return (
        excerpts.filter(col("excerpt").rlike(r"\p{L}"))
        .orderBy(excerpts.columns)
        .take(config.max_documents)
    )


def _generate_training_batches(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows with per-byte labels.

    Some windows are spliced with a second excerpt so the model learns language boundaries, and some are truncated.
    """
    timesteps = np.arange(config.window_bytes)[:, None]
    batch_size = config.batch_windows

    def sample_windows() -> tuple[np.ndarray, np.ndarray]:
        excerpt_indices = rng.integers(len(labels), size=batch_size)
        starts = offsets[excerpt_indices]
        stops = offsets[excerpt_indices + 1]
        positions = (
            rng.integers(starts, np.maximum(starts, stops - len(timesteps)) + 1)
            + timesteps
        )
        return (
            np.where(positions < stops, data.take(positions, mode="clip"), PAD),
            labels[excerpt_indices],
        )

    while True:
        (first, first_labels), (second, second_labels) = (
            sample_windows(),
            sample_windows(),
        )
        second[:, : batch_size // 2] = PAD
        is_first = timesteps <= rng.integers(3 * len(timesteps), size=batch_size)
        yield np.where(is_first, first, second), np.where(
            is_first, first_labels, second_labels
        )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one row per window, and the index of each window's source text."""
    data, offsets = to_utf8_buffer(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    window_counts = -(-lengths // _WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    window_lengths = np.minimum(
        lengths[text_indices] - positions_within_runs(window_counts) * _WINDOW_BYTES,
        _WINDOW_BYTES,
    ).astype(np.int16)
    windows = np.full((len(text_indices), _WINDOW_BYTES), PAD, np.uint8)
    windows[np.arange(_WINDOW_BYTES, dtype=np.int16) < window_lengths[:, None]] = data
    return windows, text_indices


def _predict_windows(
    model: LanguageModel, windows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = min(
        _WINDOWS_PER_BATCH, 16 * _WINDOWS_PER_BATCH // len(model.weights.bias)
    )
    for start in range(0, len(windows), batch_size):
        window_slice = slice(start, start + batch_size)
        yield window_slice, byte_gru.predict_probabilities(
            model.weights, np.ascontiguousarray(windows[window_slice].T)
        )


def _is_classifiable(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)


def _prediction(model: LanguageModel, text: Column) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(model.weights.bias)))
        for text_slice in slice_by_bytes(texts, _BATCH_BYTES):
            windows, text_indices = _split_into_windows(texts[text_slice])
            for window_slice, probabilities in _predict_windows(model, windows):
                np.add.at(
                    totals[text_slice],
                    text_indices[window_slice],
                    probabilities.sum(axis=0).T,
                )
        is_classifiable = _is_classifiable(model, texts)
        label_indices = np.where(
            is_classifiable, totals.argmax(axis=1), len(model.languages)
        )
        scores = np.divide(
            totals.max(axis=1),
            totals.sum(axis=1),
            out=np.zeros(len(texts)),
            where=is_classifiable,
        )
        predicted_languages = pa.array([*model.languages, UNDETERMINED]).take(
            label_indices
        )
        return pa.StructArray.from_arrays(
            [predicted_languages, pa.array(scores)], ["lang_pred", "score"]
        )

    return arrow_udf(predict, "struct<lang_pred: string, score: double>")(text)


def _find_spans(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
        batch = batch.filter(_is_classifiable(model, batch["text"]))
        windows, text_indices = _split_into_windows(batch["text"])
        labels = np.empty(windows.shape, np.int16)
        for window_slice, probabilities in _predict_windows(model, windows):
            labels[window_slice] = probabilities.argmax(axis=1).T
        is_char_start = (windows != PAD) & (windows & 0xC0 != 0x80)
        labels = labels[is_char_start]
        text_indices = np.repeat(
            text_indices.astype(np.int32), is_char_start.sum(axis=1)
        )
        lengths = run_lengths(text_indices, labels)
        starts = lengths_to_offsets(lengths)[:-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(text_indices[starts]),
                "start": starts - np.searchsorted(text_indices, text_indices[starts]),
                "length": lengths,
                "lang": pa.array(model.languages, pa.string()).take(labels[starts]),
            }
        )
