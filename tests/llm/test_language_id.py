"""Test the language ID model's GRU gradients and its accuracy on held-out documents."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import expr, max_by

from halfstar.llm import byte_gru, queries
from halfstar.llm.language_id import (
    LanguageModel,
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
    detect_language_spans,
)
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    return queries.read_corpus_table(spark, medium_dir)


@pytest.fixture(scope="module")
def model(docs):
    return queries.fit_corpus_language_model(docs)


@pytest.fixture(scope="module")
def prose(docs):
    """Return a 2,000-character text sample for each language."""
    longest_texts = docs.groupBy("lang").agg(max_by("text", "n_chars")).collect()
    return {lang: text[1_000:3_000] for lang, text in longest_texts}


@pytest.fixture
def small_network():
    rng = np.random.default_rng(1)
    initial_weights = byte_gru.init_weights(3, 2, rng)
    return byte_gru.Weights(
        *(param + rng.normal(0, 0.3, param.shape) for param in initial_weights)
    )


def test_gradients_match_finite_differences(small_network):
    rng = np.random.default_rng(2)
    windows = rng.integers(3, size=(6, 4), dtype=np.uint8)
    labels = rng.integers(2, size=(6, 4))
    windows[4:, 0] = byte_gru.PAD
    loss, gradients = byte_gru.loss_and_gradients(small_network, windows, labels)
    for param, gradient in zip(small_network, gradients, strict=True):
        for index in np.ndindex(
            param[:, :, :3].shape if param is small_network.embedding else param.shape
        ):
            param[index] += 1e-7
            numerical_gradient = (
                byte_gru.loss_and_gradients(small_network, windows, labels)[0] - loss
            ) / 1e-7
            param[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_prediction_uses_bidirectional_context_and_ignores_padding(small_network):
    def predict_second_position(*symbols):
        return byte_gru.predict_probabilities(
            small_network, np.array(symbols, np.uint8)[:, None]
        )[1, 0, 0]

    assert (
        len(
            {
                predict_second_position(1, 2, 3),
                predict_second_position(4, 2, 3),
                predict_second_position(1, 2, 4),
            }
        )
        == 3
    )
    assert predict_second_position(
        1, 2, 3, byte_gru.PAD, byte_gru.PAD
    ) == predict_second_position(1, 2, 3)


def test_accuracy_on_held_out_documents(spark, medium_dir, docs):
    predictions = (
        queries.document_languages(spark, medium_dir).join(docs, "doc_id").toPandas()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_model_is_independent_of_held_out_labels_and_partitioning(docs, model):
    relabeled_df = docs.withColumn(
        "lang", expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    ).repartition(5)
    retrained_model = queries.fit_corpus_language_model(relabeled_df)
    assert retrained_model.languages == model.languages
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


def test_handles_edge_case_rows(table, model, prose):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 = 15!"),
        (None, prose["de"].upper()),
        (4, prose["es"]),
        (4, prose["es"]),
    ]
    rows += [(5, prose["en"] * 50 + prose["fr"] * 150), (6, "".join(prose.values()))]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, rows))
    predictions = identify_languages(docs_df, model).collect()
    scores = {row.doc_id: row.score for row in predictions}
    assert_same_rows(
        [row[:2] for row in predictions if row.doc_id != 6],
        [
            (1, "und"),
            (2, "und"),
            (3, "und"),
            (None, "de"),
            (4, "es"),
            (4, "es"),
            (5, "fr"),
        ],
    )
    assert [scores[doc_id] for doc_id in (1, 2, 3, 5, 6)] == pytest.approx(
        [0, 0, 0, 0.75, 0.25], abs=0.05
    )
    assert_same_rows(
        filter_by_language(docs_df, model),
        docs_df.where("doc_id IS NULL OR doc_id IN (4, 5)"),
    )
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["fr"]).select("doc_id"), [(5,)]
    )
    assert identify_languages(table(DOCS_SCHEMA, []), model).count() == 0


def test_spans_cover_text_and_detect_language_boundary(table, model, prose):
    spans = sorted(
        detect_language_spans(
            table(DOCS_SCHEMA, [(1, prose["fr"] + prose["en"]), (2, None)]), model
        ).collect()
    )
    assert [span.start for span in spans] + [4_000] == list(
        accumulate((span.length for span in spans), initial=0)
    )
    labels = [span.lang for span in spans for _ in range(span.length)]
    assert labels[:2_000].count("fr") + labels[2_000:].count("en") >= 0.95 * 4_000


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("eo", ("eo", 1.0))]
)
def test_training_with_zero_or_one_label(table, lang, expected):
    docs_df = table(
        f"{DOCS_SCHEMA}, lang string", [(1, "saluton", lang), (2, None, "en")]
    )
    assert_same_rows(
        identify_languages(docs_df, fit_language_model(docs_df)),
        [(1, *expected), (2, "und", 0.0)],
    )


def reference_probabilities(weights, text):
    """Return the mean softmax over all bytes, processing each window one byte at a time."""
    data, probabilities = text.lower().encode(), []
    for start in range(0, len(data), 256):
        window = list(enumerate(data[start : start + 256]))
        logits = np.tile(weights.bias[:, 0].astype(float), (len(window), 1))
        for direction, sequence in enumerate((window, window[::-1])):
            state = np.zeros(weights.recurrent.shape[-1])
            for position, byte in sequence:
                input_proj = weights.embedding[direction, :, byte]
                hidden_proj = state @ weights.recurrent[direction]
                update_gate, reset_gate = np.clip(
                    input_proj[:2] + hidden_proj[:2], 0, 1
                )
                candidate = input_proj[2] + reset_gate * hidden_proj[2]
                state = state + update_gate * (candidate / (1 + abs(candidate)) - state)
                logits[position] += weights.output[direction] @ state
        probabilities += list(
            np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
        )
    return np.mean(probabilities, axis=0)


def test_predictions_match_reference_implementation(table, model, prose):
    texts = [
        "a",
        "b" * 256,
        "c" * 257,
        EDGE_CASE_TEXTS[4],
        EDGE_CASE_TEXTS[6],
        prose["fr"][:300] + prose["de"][:400],
    ]
    for row, text in zip(
        identify_languages(table(DOCS_SCHEMA, enumerate(texts)), model)
        .sort("doc_id")
        .collect(),
        texts,
    ):
        expected = reference_probabilities(model.weights, text)
        assert row[1:] == (
            model.languages[expected.argmax()],
            pytest.approx(expected.max(), abs=1e-4),
        )


def test_tie_resolves_to_first_language_and_is_filtered_out(table):
    weights = byte_gru.init_weights(3, 2, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ("de", "en"), weights._replace(output=0 * weights.output)
    )
    docs_df = table(DOCS_SCHEMA, [(1, "so")])
    assert_same_rows(identify_languages(docs_df, uniform_model), [(1, "de", 0.5)])
    assert filter_by_language(docs_df, uniform_model).isEmpty()


def test_two_language_model_filters_out_low_confidence_texts(table, docs, prose):
    bilingual_model = fit_language_model(docs.where("lang IN ('de', 'en')"))
    samples_df = table(
        DOCS_SCHEMA,
        enumerate(
            [
                prose["de"],
                prose["en"],
                prose["de"] + prose["en"],
                prose["es"],
                prose["fr"],
            ]
        ),
    )
    scores = dict(
        identify_languages(samples_df, bilingual_model)
        .select("doc_id", "score")
        .collect()
    )
    retained_ids = {
        row.doc_id for row in filter_by_language(samples_df, bilingual_model).collect()
    }
    assert retained_ids == {0, 1} | {
        unseen_lang_doc_id
        for unseen_lang_doc_id in (3, 4)
        if scores[unseen_lang_doc_id] >= 0.6
    }


def test_rejects_too_many_labels(docs):
    with pytest.raises(ValueError, match="more than 3 values"):
        fit_language_model(docs, TrainingConfig(max_languages=3))
