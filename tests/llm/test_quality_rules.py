"""Tests for text metrics and risk-controlled cutoffs against Python references, and the guarantee on held-out data."""

import random
import re
import statistics
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from halfstar.llm import queries
from halfstar.llm.quality_rules import (
    THRESHOLD_LEVELS,
    RiskControlConfig,
    QualityRule,
    binomial_cdf,
    filter_by_quality,
    screen_documents,
)
from halfstar.llm.text_measures import with_text_metrics
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows

STRATIFIED = f"{DOCS_SCHEMA}, lang string"
LABELS = "doc_id bigint, quality int"
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS_ONLY = RiskControlConfig(
    max_false_rejection=0.1, rules=[QualityRule("symbols", "n_symbols / n_words", 0.01)]
)


def reference_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def exact_binomial_cdf(failures, trials, rate):
    return float(
        sum(
            comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(failures + 1)
        )
    )


def make_text_with_symbols(n_symbols, seed):
    return " ".join(words(100, seed)) + "#" * n_symbols


def test_text_metrics_match_reference(table):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c\na b c\n \n \na b c\r",
        "x \nx \n\u0085\n\u0085",
        "<a|b>&",
    ]
    texts += [
        "".join(rng.choices("ab# \n\t\v", k=rng.randrange(80))) for _ in range(200)
    ]
    texts += [" ".join(words(60_000, "long") * 2), "spam\n" * 100_000]
    metrics_df = with_text_metrics(
        table(DOCS_SCHEMA, enumerate(texts)), col("text")
    ).filter(col("n_repeat_words") >= 0)
    assert_same_rows(
        metrics_df.select("doc_id", *BASE_COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_binomial_cdf_is_exact_even_when_first_term_underflows(table):
    cases = [
        (0, 0),
        (0, 59),
        (3, 200),
        (7, 7),
        (20, 100),
        (1, 21),
        (500, 20_000),
        (900, 20_000),
        (1_500, 20_000),
    ]
    actual = (
        table("k bigint, n bigint", cases)
        .select(binomial_cdf(col("k"), col("n"), 0.05))
        .collect()
    )
    expected = [
        sum(comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_binomial_cdf_matches_normal_approximation_for_large_n(table):
    trials = 3 * 10**9
    failures = round(trials * 0.05 - 2 * (trials * 0.05 * 0.95) ** 0.5)
    result_df = table("k bigint, n bigint", [(failures, trials)]).select(
        binomial_cdf(col("k"), col("n"), 0.05)
    )
    assert result_df.first()[0] == pytest.approx(
        statistics.NormalDist().cdf(-2), rel=1e-3
    )


def test_cutoffs_match_reference_calibration_and_bound_false_rejection_rate(
    table, without_broadcasts
):
    rng, rows, ground_truth = random.Random(1), [], {}
    # The classes overlap and bad documents are the majority, so only the false-rejection bound limits the cutoff.
    for lang, mean_symbols, count in (
        ("prose", 10, 2_400),
        (None, 60, 2_400),
        ("rare", 10, 60),
    ):
        for _ in range(count):
            is_good = rng.random() < 0.4
            ground_truth[len(rows)] = (
                lang,
                max(0, round(rng.gauss(mean_symbols + (0 if is_good else 7), 4))),
                is_good,
            )
            rows.append(
                (
                    len(rows),
                    make_text_with_symbols(ground_truth[len(rows)][1], len(rows)),
                    lang,
                )
            )
    docs_df = table(STRATIFIED, rows)
    labels_df = table(
        LABELS,
        [(doc_id, int(ground_truth[doc_id][2])) for doc_id in range(0, len(rows), 2)],
    )
    verdicts_df, cutoffs_df = screen_documents(docs_df, labels_df, SYMBOLS_ONLY)
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    kept_by_id = dict(verdicts_df.select("doc_id", "kept").collect())
    fold_by_id = dict(
        docs_df.select(
            "doc_id", pmod(xxhash64(xxhash64("text"), lit(0)), lit(3))
        ).collect()
    )

    assert set(cutoffs_by_stratum) == {"prose", None}
    assert all(
        kept_by_id[doc_id]
        for doc_id, (lang, _, _) in ground_truth.items()
        if lang == "rare"
    )
    for lang, actual in cutoffs_by_stratum.items():
        stratum_docs = {
            doc_id: (count / 100, label)
            for doc_id, (doc_lang, count, label) in ground_truth.items()
            if doc_lang == lang
        }
        labelled = [
            (value, label, label and not fold_by_id[doc_id])
            for doc_id, (value, label) in stratum_docs.items()
            if doc_id % 2 == 0
        ]
        fit_values = [value for value, _, in_fit_set in labelled if in_fit_set]
        good_values, bad_values = (
            [
                value
                for value, label, in_fit_set in labelled
                if label == target and not in_fit_set
            ]
            for target in (True, False)
        )
        certified_errors, uncertified_errors = {}, []
        for level in THRESHOLD_LEVELS:
            cutoff = statistics.fmean(fit_values) + level * statistics.pstdev(
                fit_values
            )
            false_rejections = sum(value > cutoff for value in good_values)
            false_acceptances = sum(value <= cutoff for value in bad_values)
            if (
                exact_binomial_cdf(false_rejections, len(good_values), Fraction(1, 10))
                <= 0.05 / 3
            ):
                certified_errors[cutoff] = false_rejections + false_acceptances
            else:
                uncertified_errors.append(false_rejections + false_acceptances)
        best_cutoffs = [
            cutoff
            for cutoff in certified_errors
            if certified_errors[cutoff] == min(certified_errors.values())
        ]
        assert min(uncertified_errors) < min(certified_errors.values())
        assert (actual.n_good, actual.cutoffs.symbols) == (
            len(good_values),
            pytest.approx(best_cutoffs[len(best_cutoffs) // 2]),
        )
        assert all(
            kept_by_id[doc_id] == (value <= actual.cutoffs.symbols)
            for doc_id, (value, _) in stratum_docs.items()
        )
        held_out = [
            (label, not kept_by_id[doc_id])
            for doc_id, (_, label) in stratum_docs.items()
            if doc_id % 2
        ]
        assert (
            statistics.fmean(is_rejected for label, is_rejected in held_out if label)
            <= 0.1
        )
        assert (
            statistics.fmean(
                is_rejected for label, is_rejected in held_out if not label
            )
            >= 0.3
        )


def test_handles_edge_case_rows_and_labels(table):
    rows = [(doc_id, make_text_with_symbols(0, doc_id), "en") for doc_id in range(100)]
    rows += [
        (100, make_text_with_symbols(90, "bad"), "en"),
        (101, None, "en"),
        (102, "", None),
        (103, "too short", "en"),
    ]
    rows += [
        (None, make_text_with_symbols(90, "no id"), "en"),
        (104, make_text_with_symbols(90, "unlearned"), "fr"),
        rows[0],
        rows[100],
    ]
    rows += [
        (doc_id, " ".join(words(n_repeated, 0) * 2 + words(50, 1)), "en")
        for doc_id, n_repeated in ((105, 25), (106, 26))
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(104) if doc_id != 100),
        (100, 0),
        (None, 0),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(table(STRATIFIED, rows)).withColumns(
        dict.fromkeys(("kept", "n_words"), lit(1))
    )
    verdicts_df, cutoffs_df = screen_documents(
        docs_df, with_conflicting_columns(table(LABELS, labels)), SYMBOLS_ONLY
    )

    expected_rejected = [
        (doc_id, False, ["symbols"]) for doc_id in (100, 100, None)
    ] + [(doc_id, True, []) for doc_id in (101, 102, 103, 106)]
    assert verdicts_df.count() == len(rows)
    assert_same_rows(
        verdicts_df.filter(~col("kept")).select(
            "doc_id", "base_failed", "failed_rules"
        ),
        expected_rejected,
    )
    filtered_df = filter_by_quality(docs_df, cutoffs_df, SYMBOLS_ONLY)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("doc_id"), verdicts_df.filter("kept").select("doc_id")
    )


def test_handles_empty_documents_or_labels(table):
    assert screen_documents(
        table(STRATIFIED, []), table(LABELS, [(1, 1)])
    ).verdicts.isEmpty()
    unlabelled_result = screen_documents(
        table(STRATIFIED, [(1, make_text_with_symbols(90, 0), "en")]), table(LABELS, [])
    )
    assert (
        unlabelled_result.cutoffs.isEmpty() and unlabelled_result.verdicts.first().kept
    )


def test_keeps_good_and_rejects_low_quality_english_documents_in_sample_corpus(
    spark, medium_dir
):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    expected = [(row.doc_id, *reference_counts(row.text)) for row in docs_df.collect()]
    assert_same_rows(verdicts_df.select("doc_id", *BASE_COUNT_COLUMNS), expected)
    labelled_verdicts = (
        verdicts_df.filter(~col("base_failed"))
        .join(labels_df, "doc_id")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        statistics.fmean(row.kept for row in labelled_verdicts if row.quality) >= 0.98
    )
    assert (
        statistics.fmean(
            row.kept
            for row in labelled_verdicts
            if not row.quality and row.lang == "en"
        )
        <= 0.1
    )
