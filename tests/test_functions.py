"""Test column functions against exact arithmetic and on both sides of every threshold."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from chalkline.functions import expressions, letters, rates
from chalkline.operators.frames import project
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ImprovementTargets
from tests.support import create_df, round_half_up, rows


def evaluate(spark, schema, inputs, expression):
    """Evaluate `expression` for each input tuple and return the results in input order."""
    indexed_df = create_df(
        spark, f"i int, {schema}", [(i, *row) for i, row in enumerate(inputs)]
    )
    return [
        value for _, value in sorted(rows(project(indexed_df, "i", result=expression)))
    ]


def test_percent_rounds_half_up_exactly(spark):
    pairs = [
        (count, total)
        for total in (*range(1, 130), 400, 2000)
        for count in range(total + 3)
    ]
    expected = [round_half_up(Fraction(100 * count, total)) for count, total in pairs]
    assert evaluate(spark, "a int, b int", pairs, rates.percent("a", "b")) == expected


def test_percent_handles_zero_null_and_max_int(spark):
    pairs = [(0, 0), (5, 0), (None, 5), (5, None), (2**31 - 1, 2**31 - 1)]
    assert evaluate(spark, "a int, b int", pairs, rates.percent("a", "b")) == [
        None
    ] * 4 + [100.0]


def test_ceil_percent_of_rounds_up_only_fractional_results(spark):
    counts = [(0,), (1,), (20,), (21,), (60,), (140,)]
    assert evaluate(spark, "n long", counts, rates.ceil_percent_of("n", 5)) == [
        0,
        1,
        1,
        2,
        3,
        7,
    ]


def reference_wilson_bound(rate, n, z):
    p = Decimal(str(rate)) / 100
    margin = z * (p * (1 - p) / n + z * z / (4 * n * n)).sqrt()
    bound = round(100 * (p + z * z / (2 * n) + margin) / (1 + z * z / n), 20)
    return float(bound.quantize(Decimal("0.1"), ROUND_HALF_UP))


@pytest.mark.parametrize(
    "bound, z", [(rates.upper_bound, "1.96"), (rates.lower_bound, "-1.96")]
)
def test_confidence_bounds_match_high_precision_reference(spark, bound, z):
    cases = [
        (tenths / 10, n)
        for tenths in range(1001)
        for n in (30, 31, 49, 196, 625, 12345)
    ]
    expected = [reference_wilson_bound(rate, n, Decimal(z)) for rate, n in cases]
    assert (
        evaluate(spark, "p double, n int", cases, bound("p", "n", PREVIEW_RULES))
        == expected
    )


def test_bounds_are_null_for_small_groups_and_invalid_rates(spark):
    cases = [(50.0, 29), (50.0, 0), (50.0, None), (None, 50), (100.1, 50), (-0.1, 50)]
    bound = rates.upper_bound("p", "n", PREVIEW_RULES)
    assert evaluate(spark, "p double, n int", cases, bound) == [None] * len(cases)


@pytest.mark.parametrize("column, share", [("amo_target", 16), ("amo_target_4", 8)])
@pytest.mark.parametrize(
    "targets, basis, distance",
    [
        (rates.growth_targets, "gap", lambda prior: 100 - prior),
        (rates.growth_targets, "rate", lambda prior: prior),
        (rates.reduction_targets, "gap", lambda prior: -prior),
    ],
)
def test_targets_are_exact(spark, targets, basis, distance, column, share):
    priors = [Fraction(hundredths, 100) for hundredths in range(0, 11000, 2)]
    expression = targets("prior", ImprovementTargets(basis=basis))[column]
    actual = evaluate(
        spark, "prior double", [*((float(p),) for p in priors), (None,)], expression
    )
    assert actual == [*(round_half_up(p + distance(p) / share) for p in priors), None]


def test_doubles_are_rounded_as_decimals(spark):
    values = [(0.15,), (86.25,), (86.2499,), (1.45,)]
    rounded = evaluate(spark, "x double", values, rates.round_as_decimal("x"))
    assert rounded == [0.2, 86.3, 86.2, 1.5]


@pytest.mark.parametrize(
    "scale, values, expected",
    [
        (
            PREVIEW_RULES.grad_scale,
            [95, 94.9, 90, 89.9, 80, 79.9, 67, 66.9],
            "ABBCCDDF",
        ),
        (
            MODELING_RULES.absence_scale,
            [8, 8.1, 12, 12.1, 17, 17.1, 24, 24.1],
            "ABBCCDDF",
        ),
        (MODELING_RULES.score_scale, [3.1, 3, 2.1, 2, 1.1, 1, 0.1, 0], "ABBCCDDF"),
        (MODELING_RULES.final_scale, [3.1, 3, 2, 1, 0], "ABCDD"),
        (
            PREVIEW_RULES.percentile_change_scale,
            [10, 9.9, 0.1, 0, -2, -2.1, -10, -10.1],
            "ABBCCDDF",
        ),
    ],
)
def test_letter_grades_at_thresholds(spark, scale, values, expected):
    inputs = [(value,) for value in (*values, None)]
    assert evaluate(spark, "x double", inputs, letters.grade_on_scale("x", scale)) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize("sign", [1, -1])
def test_grade_against_target_in_both_directions(spark, sign):
    cases = {
        (60, 65, 50, 55, 60): "A",
        (55.1, 60, 50, 55, 60): "B",
        (55, 55, 50, 55, 60): "C",
        (45, 50.1, 50, 55, 60): "D",
        (45, 50, 50, 55, 60): "F",
        (45, 52, 50, None, None): "D",
        (45, None, 50, 55, 60): None,
    }
    inputs = [[value and sign * value for value in case] for case in cases]
    schema = "rate double, bound double, prior double, amo_target double, amo_target_4 double"
    grade = letters.grade_against_target(
        "rate", "bound", "prior", lower_is_better=sign < 0
    )
    assert evaluate(spark, schema, inputs, grade) == list(cases.values())


def test_progress_grades(spark):
    inputs = [(rate, 50, 55, 60) for rate in (60, 55, 50.1, 50, 49.9, None)]
    schema = "rate double, prior double, amo_target double, amo_target_4 double"
    grade = letters.grade_progress("rate", "prior")
    assert evaluate(spark, schema, inputs, grade) == [*"ABCDF", None]


def test_best_grade_requires_both_grades(spark):
    pairs = [("A", "F"), ("D", "B"), ("F", "F"), ("A", None), (None, "A")]
    points = letters.grade_to_points(letters.best_grade("a", "b"))
    assert evaluate(spark, "a string, b string", pairs, points) == [4, 3, 0, None, None]


def test_growth_index_thresholds_tolerate_floating_point_error(spark):
    indexes = [(0.3 / 0.1 - 1,), (1.999,), (-2.0,), (-2.001,)]
    level = letters.growth_level(
        letters.grade_growth_index("x", PREVIEW_RULES.growth_index_scale)
    )
    assert evaluate(spark, "x double", indexes, level) == [
        f"Level {n}" for n in (5, 4, 2, 1)
    ]


def test_lookup_escapes_string_literals(spark):
    texts = ["it's", "back\\slash", "'); --", "new\nline", "Río"]
    mapping = {text: i for i, text in enumerate(texts)}
    inputs = [(text,) for text in (*texts, "other", None)]
    actual = evaluate(spark, "x string", inputs, expressions.lookup("x", mapping, "-1"))
    assert actual == [*mapping.values(), -1, -1]
