"""Tests for column expressions against hand-computed values."""

import hashlib
import math
from datetime import date

import pytest
from pyspark.sql.functions import array, col

from halfstar.functions import catalogue, dates, fields, scale, vectors


@pytest.fixture
def evaluate(table):
    def run(column_fn, data_type, values):
        df = table(f"value {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return run


@pytest.mark.parametrize(
    ("title", "name", "year"),
    [
        ("Quiet Road (Stille Strasse) (1999)", "Quiet Road (Stille Strasse)", 1999),
        ("A__B (2001)", "A__B", 2001),
        ("Twice (1950) (2001)", "Twice (1950)", 2001),
        ("Two Spaces  (2001)", "Two Spaces ", 2001),
        ("Two\nLines\t(0042)", "Two\nLines", 42),
        *(
            (title, title, None)
            for title in (
                "No Year",
                "",
                None,
                " (1999)",
                "Glued(1999)",
                "Late (1999) ",
                "End (1999)\n",
                "Long (19999)",
            )
        ),
    ],
)
def test_parses_title_and_release_year(evaluate, title, name, year):
    assert evaluate(catalogue.strip_release_year, "string", [title]) == [name]
    assert evaluate(catalogue.release_year, "string", [title]) == [year]


def test_split_genres_preserves_empty_and_duplicate_values(evaluate):
    actual = evaluate(catalogue.split_genres, "string", ["A|B", "A||A|", "", None])
    assert actual == [["A", "B"], ["A", "", "A", ""], [""], None]


def test_only_half_star_ratings_in_range_are_valid(evaluate):
    actual = evaluate(
        scale.is_valid_rating, "double", [0.5, 5.0, 0.0, 5.5, 3.7, math.nan, None]
    )
    assert actual == [True, True, False, False, False, False, False]


def test_dates_are_utc(evaluate):
    assert evaluate(dates.utc_date, "bigint", [-1, 0]) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]
    assert evaluate(dates.utc_year, "bigint", [946_684_799, 946_684_800]) == [
        1999,
        2000,
    ]


def test_out_of_range_years_are_null(evaluate):
    epoch_seconds = [
        -62_135_596_801,
        -62_135_596_800,
        253_402_300_799,
        253_402_300_800,
        2**63 - 1,
        None,
    ]
    assert evaluate(dates.utc_year, "bigint", epoch_seconds) == [
        None,
        1,
        9999,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("reader", "good", "bad"),
    [
        (
            fields.parse_id,
            {" 007 ": 7, "9" * 18: 10**18 - 1},
            ["9" * 19, "-1", "+1", "1.0", "1\n", "\t1", "1 2"],
        ),
        (
            fields.parse_decimal,
            {"4": 4.0, " 3.50": 3.5},
            ["4.", ".5", "-1", "1e1", "4d", "NaN", "3,5"],
        ),
        (
            fields.parse_number,
            {"-3.1e-06": -3.1e-6, "+2": 2.0, "1E2 ": 100.0},
            ["1e999", "inf", "nan", "0x10", "1e"],
        ),
    ],
)
def test_numeric_parsers_return_null_for_malformed_input(evaluate, reader, good, bad):
    assert evaluate(reader, "string", [*good, *bad, "", None]) == [
        *good.values(),
        *[None] * (len(bad) + 2),
    ]


def test_split_fixed_fields_pads_and_preserves_extra_delimiters(evaluate):
    actual = evaluate(
        lambda line: array(*fields.split_fixed_fields(line, 3)),
        "string",
        ["a", "a::b::c::d", "a:::b"],
    )
    assert actual == [["a", "", ""], ["a", "b", "c::d"], ["a", ":b", ""]]


def test_valid_vector_requires_expected_dimension_and_finite_values(evaluate):
    candidates = [
        [0.0, 0.0],
        [1.0],
        [1.0, 2.0, 3.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    actual = evaluate(
        lambda vector: vectors.is_valid_vector(vector, 2), "array<float>", candidates
    )
    assert actual == [True] + [False] * 6


def test_dot_product_has_double_precision(table):
    vectors_df = table(
        "p array<float>, q array<float>", [([4097.0, 1.0], [4097.0, 0.5])]
    )
    assert vectors_df.select(vectors.dot("p", "q", 2)).first()[0] == 4097**2 + 0.5
