import math
from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from shortlist.functions.parsing import to_day, to_id, to_number
from shortlist.functions.similarity import area_similarity, fuzzy_ratio
from shortlist.functions.text import clean_area, clean_text, concat_texts, word_flag
from shortlist.functions.vectors import cosine, is_valid_vector, classify_vector
from shortlist.operators.metrics import classify_generalisation
from shortlist.operators.preparation import fill_missing
from shortlist.sources.inputs import create_small_df


def evaluate_column(spark, column, schema, inputs):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0] for row in create_small_df(spark, rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            clean_text,
            {None: "", " \t\n": "", "\xa0a  b ": "a  b", "\u200ba": "\u200ba"},
        ),
        (
            clean_area,
            {
                "TI - A B-": "TI_A_B",
                "_a\xa0-b__": "a_b",
                "a_-_b": "a___b",
                "-": "",
                None: None,
            },
        ),
        (
            lambda text: word_flag(text, "sim"),
            {"Sim": 1, "SIM": 1, "sim\n": 0, " sim": 0, "Não": 0, None: 0},
        ),
        (
            to_id,
            {
                "007": 7,
                "9" * 18: int("9" * 18),
                "9" * 19: None,
                "": None,
                "-1": None,
                "1.5": None,
                "٣": None,
            },
        ),
        (
            to_number,
            {
                "-1.50": -1.5,
                "7": 7.0,
                "1e3": None,
                "0,25": None,
                "nan": None,
                "1\n": None,
                ".5": None,
            },
        ),
        (
            to_day,
            {
                "29-02-2024": date(2024, 2, 29),
                "01-01-0001": date.min,
                "29-02-1500": None,
                "01-01-0000": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert evaluate_column(spark, function("text"), "text string", cases) == list(
        cases.values()
    )


def test_concat_texts_keeps_separators_for_nulls(spark):
    rows = [(None, None, None), ("a", None, "c")]
    assert evaluate_column(
        spark, concat_texts(" ", "a", "b", "c"), "a string, b string, c string", rows
    ) == ["  ", "a  c"]


def test_missing_values_are_filled_by_type(spark):
    df = create_small_df(
        spark,
        [(math.nan, None, None, "", None)],
        "x double, n int, a string, b string, v array<int>",
    )
    assert tuple(fill_missing(df).first()) == (-999, -999, "Indefinido", "", None)


def test_area_similarity_is_zero_for_unknown_areas(spark):
    unknown_pairs = [
        ("Indefinido", "Indefinido"),
        ("nan", "NaN"),
        ("", "a"),
        ("a", None),
    ]
    cases = {("TI_SAP", "ti - sap"): 71, **dict.fromkeys(unknown_pairs, 0)}
    assert evaluate_column(
        spark, area_similarity("a", "b"), "a string, b string", cases
    ) == list(cases.values())


def test_fuzzy_ratio_matches_reference_lcs_implementation(spark):
    def lcs_ratio(left, right):
        prev_row = [0] * (len(right) + 1)
        for left_char in left:
            curr_row = [0]
            for j, right_char in enumerate(right):
                curr_row.append(
                    prev_row[j] + 1
                    if left_char == right_char
                    else max(curr_row[-1], prev_row[j + 1])
                )
            prev_row = curr_row
        return round(Fraction(200 * prev_row[-1], len(left) + len(right)))

    rng = Random(5)
    pairs = [
        tuple("".join(rng.choices("abç😀 ", k=rng.randint(1, 150))) for _ in "ab")
        for _ in range(200)
    ]
    pairs += [("a", "a" + "b" * 14), ("aaa", "aaa" + "b" * 10)]
    assert [lcs_ratio(*pair) for pair in pairs[-2:]] == [12, 38]
    assert evaluate_column(
        spark, fuzzy_ratio("a", "b"), "a string, b string", pairs
    ) == [lcs_ratio(*pair) for pair in pairs]


def test_classify_vector_returns_first_matching_status(spark):
    vectors = [
        None,
        [],
        [math.nan],
        [1, None],
        [None, None],
        [1, math.nan],
        [-math.inf, 1],
        [0, -0.0],
        [0, 1],
    ]
    expected_statuses = [
        "null",
        *["wrong_width"] * 2,
        *["not_finite"] * 4,
        "all_zero",
        "good",
    ]
    assert (
        evaluate_column(spark, classify_vector("v", 2), "v array<float>", vectors)
        == expected_statuses
    )
    assert (
        evaluate_column(spark, is_valid_vector("v", 2), "v array<float>", vectors)
        == [False] * 7 + [True] * 2
    )


def test_cosine_is_scale_invariant_and_null_for_zero_or_invalid_vectors(spark):
    rows = [([3, 4], [8, 6]), ([3e30, 4e30], [8e-30, 6e-30])]
    rows += [([0, 0], [1, 1]), ([1], [1]), (None, [1, 1]), ([1, None], [1, 1])]
    result = evaluate_column(
        spark, cosine("a", "b", width=2), "a array<float>, b array<float>", rows
    )
    assert result == [pytest.approx(0.96), pytest.approx(0.96), None, None, None, None]


def test_classify_generalisation_thresholds(spark):
    cases = {
        0.019: "good",
        -0.019: "good",
        0.021: "overfit",
        0.02: "test_better",
        -0.05: "test_better",
    }
    assert evaluate_column(
        spark, classify_generalisation(F.col("diff")), "diff double", cases
    ) == list(cases.values())
