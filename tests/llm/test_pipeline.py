"""End-to-end tests that check the output of each corpus pipeline stage on edge-case rows and empty input."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm import queries
from halfstar.llm.pieces import read_tokenizer
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs the pipeline on a DataFrame and collects the output rows of each stage."""

    def run_pipeline(docs_df):
        stage_inputs = []

        def capture_input(stage_fn):
            def wrapper(session, df, data_dir):
                assert df.dtypes == docs_df.dtypes
                stage_inputs.append(df.collect())
                return stage_fn(session, df, data_dir)

            return wrapper

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(fn)) for name, fn in corpus_pipeline.STAGES],
        )
        docs_df.write.parquet(str(tmp_path / "documents.parquet"))
        result_df = corpus_pipeline.run(spark, str(tmp_path))
        assert result_df.columns == ["doc_id", "ids", "n_tokens"]
        return [*stage_inputs[1:], result_df.collect()]

    return run_pipeline


def test_injected_rows_are_dropped_at_expected_stage(spark, small_dir, table, run):
    sample_rows = [
        tuple(row) for row in queries.read_corpus_table(spark, small_dir).collect()
    ]
    english_words = max(
        (text for _, text, lang, *_ in sample_rows if lang == "en"), key=len
    ).split()[::-1]
    original = " ".join(english_words[:150]) + "\n" + " ".join(english_words[150:300])
    injected_rows = [
        (1_000, None),
        (1_001, ""),
        (1_002, "404 -- 500"),
        (1_003, original),
        (1_003, original),
        (1_004, original.upper()),
        (1_005, " ".join(english_words[:299])),
        (
            1_006,
            " ".join(english_words[:150]) + "\n" + " ".join(english_words[300:400]),
        ),
        (1_007, f"{original}\n{' '.join(english_words[500:510])}"),
        (None, " ".join(english_words[400:500] * 200)),
    ]
    rows = sample_rows + [
        (doc_id, text, None, None, None) for doc_id, text in injected_rows
    ]

    docs_df = with_conflicting_columns(table(DOCUMENTS_SCHEMA, rows))
    lang_identified, line_deduped, near_deduped, mixed, encoded = run(docs_df)

    def get_injected_ids(stage_rows):
        return sorted(row.doc_id or 0 for row in stage_rows if row.source is None)

    assert get_injected_ids(lang_identified) == [
        0,
        1_003,
        1_003,
        1_004,
        1_005,
        1_006,
        1_007,
    ]
    assert len(lang_identified) == len(sample_rows) + 7
    assert get_injected_ids(line_deduped) == [0, 1_003, 1_005, 1_006]
    assert [row.text for row in line_deduped if row.doc_id == 1_006] == [
        " ".join(english_words[300:400])
    ]
    assert get_injected_ids(near_deduped) == [0, 1_003, 1_006]
    text_by_id = {row.doc_id: row.text for row in near_deduped}
    sampled_word_counts = Counter()
    for span in queries.plan_corpus_mix(
        spark.createDataFrame(near_deduped, docs_df.schema)
    ).spans.collect():
        sampled_word_counts[span.doc_id, span.epoch, span.size] += span.n_words
    assert sampled_word_counts.total() == pytest.approx(
        1.5 * sum(len(row.text.split()) for row in near_deduped), abs=11
    )
    expected_mix = [
        (doc_id, text_by_id[doc_id])
        for (doc_id, _, size), count in sampled_word_counts.items()
        if 2 * count >= size
    ]
    assert Counter((row.doc_id, row.text) for row in mixed) == Counter(expected_mix)
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "a.b"
        for row in line_deduped + mixed
    )
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.WORD_TOKENIZER))
    expected_ids = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in mixed
    ]
    assert_same_rows(
        encoded, [(doc_id, tokens, len(tokens)) for doc_id, tokens in expected_ids]
    )


def test_all_stages_handle_empty_input(table, run):
    assert run(table(DOCUMENTS_SCHEMA, [])) == [[]] * 5
