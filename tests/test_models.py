"""Tests comparing the models with direct solutions of their objective functions."""

import random
from collections import defaultdict

import numpy as np
import pytest

from chalkline.models import absence_risk, elpa_exit, expected_success, shrinkage
from chalkline.models.fitting import ConvergenceError, fit_logistic
from chalkline.models.school_effects import estimate_school_effects
from chalkline.models.score_growth import compute_score_growth
from chalkline.models.value_added import estimate_growth
from chalkline.operators.frames import project, update
from chalkline.vocabulary import STANDARD_SUBGROUP_NAMES
from tests.support import create_df, collect_by_key, rows, source, run_reference_sql


def test_logistic_fit_handles_perfect_separation_and_large_counts():
    cells = [
        dict(a=1, b=0, trials=10**9, events=0),
        dict(a=1, b=1, trials=10**9, events=10**9),
    ]
    coefficients = fit_logistic(cells, ["a", "b"])
    assert coefficients["a"] < -10 < 10 < coefficients["a"] + coefficients["b"]
    assert fit_logistic([], ["a"]) == {"a": 0.0}


def test_exit_model_converges_to_penalized_optimum(spark, messy_dir, tmp_path):
    result_df = elpa_exit.elpa_exit_model(spark, messy_dir, str(tmp_path))
    saved_coefficients = collect_by_key(
        elpa_exit.get_exit_coefficients_table(spark, str(tmp_path)).read(),
        "term",
        "coefficient",
    )
    coefficients = np.array([saved_coefficients[term] for term in elpa_exit.PREDICTORS])

    gradient = coefficients.copy()
    school_totals = defaultdict(lambda: np.zeros(3))
    for record in run_reference_sql(messy_dir, "elpa_current_records").to_pylist():
        scores = (record["literacy"], record["composite"])
        prior_score = record["composite_prior"]
        if None not in scores:
            year_indicators = [record["time_in_esl"] == n for n in range(5)]
            x = np.array(
                [
                    *year_indicators,
                    not any(year_indicators),
                    0 if prior_score is None else prior_score - 3,
                    prior_score is None,
                ]
            )
            probability = 1 / (1 + np.exp(-x.astype(float) @ coefficients))
            exited = min(scores) >= 5
            gradient += (probability - exited) * x.astype(float)
            school_totals[record["system"], record["school"]] += (
                1,
                exited,
                probability,
            )

    assert np.abs(gradient).max() < 1e-8
    actual = rows(result_df)
    assert len(actual) == len(school_totals)
    for row in actual:
        assert row[2:] == pytest.approx(school_totals[row[:2]])


@pytest.mark.parametrize("folder", ["tiny_dir", "messy_dir"])
def test_expected_success_matches_weighted_least_squares(
    spark, folder, request, tmp_path
):
    """Pools in the tiny dataset are underdetermined: they have fewer schools than coefficients."""
    source_dir = request.getfixturevalue(folder)
    cells = (
        run_reference_sql(source_dir, "preview_subject_cells")
        .to_pandas()
        .query("year == 2017")
    )
    sums = cells.groupby(["pool", "system", "school", "subgroup"]).sum(
        numeric_only=True
    )
    tests, successes = (
        sums[name].unstack(fill_value=0) for name in ("valid_tests", "n_success")
    )
    subgroups = [
        STANDARD_SUBGROUP_NAMES[code] for code in ("all", "bhn", "ed", "swd", "el")
    ]
    expected = {}
    for _, schools in tests[tests["All Students"] >= 30].groupby("pool"):
        n = schools["All Students"].to_numpy()
        design = schools[subgroups].to_numpy() / n[:, None]
        rate = 100 * successes.loc[schools.index, "All Students"].to_numpy() / n
        coefficients = np.linalg.lstsq(design * np.sqrt(n)[:, None], rate * np.sqrt(n))[
            0
        ]
        expected.update(zip(schools.index, zip(n, rate, design @ coefficients)))

    actual = rows(
        expected_success.expected_success_model(spark, source_dir, str(tmp_path))
    )
    assert len(actual) == len(expected)
    for system, school, pool, *values in actual:
        assert values == pytest.approx(expected[pool, system, school], abs=1e-8)
    coefficients_df = expected_success.get_success_coefficients_table(
        spark, str(tmp_path)
    ).read()
    assert coefficients_df.count() == 5 * len({pool for pool, _, _ in expected})


def shrink_by_bisection(tests, successes):
    y = successes / tests
    pooled_rate = successes.sum() / tests.sum()
    sampling_var = pooled_rate * (1 - pooled_rate) / tests
    low, high = 0.0, 10.0
    for _ in range(100):
        between_var = (low + high) / 2
        mean = np.average(y, weights=1 / (sampling_var + between_var))
        is_upper_bound = (
            len(y) == 1
            or ((y - mean) ** 2 / (sampling_var + between_var)).sum() <= len(y) - 1
        )
        low, high = (low, between_var) if is_upper_bound else (between_var, high)
    return 100 * mean, 100 * (
        mean + (y - mean) * between_var / (between_var + sampling_var)
    )


def assert_shrunken_rates(result_df, rates_pdf):
    actual = {row[:4]: row[5:] for row in rows(result_df)}
    expected = {}
    for (subgroup, pool), group in rates_pdf.query("valid_tests > 0").groupby(
        ["subgroup", "pool"]
    ):
        if 0 < group.n_success.sum() < group.valid_tests.sum():
            mean, shrunken_rates = shrink_by_bisection(
                group.valid_tests, group.n_success
            )
            for system, school, rate in zip(group.system, group.school, shrunken_rates):
                expected[system, school, subgroup, pool] = pytest.approx(
                    (mean, rate), abs=1e-8
                )
    assert actual == expected


def test_shrinkage_matches_bisection(spark, messy_dir):
    rates_pdf = (
        run_reference_sql(messy_dir, "preview_success_rates")
        .to_pandas()
        .query("year == 2017")
    )
    assert_shrunken_rates(shrinkage.shrunken_success_rates(spark, messy_dir), rates_pdf)


def test_shrinkage_handles_singleton_homogeneous_and_imbalanced_groups(spark):
    groups = {
        "lone": [(50, 10)],
        "alike": [(50, 25), (100, 51), (0, 0)],
        "nobody": [(50, 0), (60, 0)],
        "lopsided": [(10**9, 5 * 10**8), (10**9, 5 * 10**8 + 10**5), (30, 0), (30, 33)],
    }
    counts_df = create_df(
        spark,
        "school long, subgroup string, valid_tests long, n_success long",
        [
            (i, name, *pair)
            for name, pairs in groups.items()
            for i, pair in enumerate(pairs)
        ],
    )
    rates_df = project(counts_df, "*", system="1L", pool="'K8'")
    assert_shrunken_rates(
        shrinkage.shrink_rates(rates_df), rates_df.toArrow().to_pandas()
    )
    with pytest.raises(ConvergenceError):
        shrinkage.shrink_rates(rates_df, max_steps=1)


@pytest.fixture(scope="module")
def band_records():
    """Return band records with frequent transfers, duplicates, missing data and one skewed key."""
    rng = random.Random(4)
    return [
        dict(
            student_key=rng.choice([0, *[student] * 9]),
            year=year,
            system=1,
            school=rng.choice([student % 7, rng.randrange(7), 0]),
            math_band=rng.choice([None, 1, 2, 3, 4]),
            ela_band=rng.choice([None, 1 + student % 4]),
        )
        for student in range(1, 400)
        for year in rng.choices([2014, 2015], k=3)
    ]


def test_school_effects_match_full_ridge_regression(spark, band_records):
    max_bands = defaultdict(int)
    for row in band_records:
        for subject in ("math_band", "ela_band"):
            if row[subject]:
                key = row["student_key"], row["school"], (row["year"], subject)
                max_bands[key] = max(max_bands[key], row[subject])
    means = {
        test: np.mean([b for key, b in max_bands.items() if key[2] == test])
        for *_, test in max_bands
    }
    design = np.zeros((len(max_bands), 400 + 7))
    for i, (student, school, _) in enumerate(max_bands):
        design[i, [student, 400 + school]] = 1
    y = np.array([band - means[key[2]] for key, band in max_bands.items()])
    effects = np.linalg.solve(
        design.T @ design + np.diag([1] * 400 + [30] * 7), design.T @ y
    )

    bands_df = source(spark, "student_bands", band_records)
    actual = collect_by_key(
        estimate_school_effects(bands_df),
        "school",
        "n_results",
        "n_students",
        "adjusted_band",
    )
    for school in range(7):
        students = [
            student
            for student, student_school, _ in max_bands
            if student_school == school
        ]
        adjusted_band = np.mean(list(max_bands.values())) + effects[400 + school]
        expected = len(students), len(set(students)), adjusted_band
        assert actual[school] == pytest.approx(expected, abs=1e-8)
    with pytest.raises(ConvergenceError):
        estimate_school_effects(bands_df, max_steps=1)


def test_value_added_detects_simulated_effect_despite_low_prior_achievement(spark):
    """School 0 adds one band for a third of its students; school 1 only has higher prior bands."""
    rng, records = random.Random(5), []
    for student in range(6000):
        school = student % 30
        prior_band = rng.choice({0: [1, 1, 2], 1: [2, 3, 3]}.get(school, [1, 2, 3]))
        gain = rng.choice([-1, 0, 0, 1]) + (school == 0 and rng.random() < 1 / 3)
        base_record = dict(student_key=student, system=1, school=school)
        for year, band in (
            (2014, prior_band),
            (2015, min(4, max(1, prior_band + gain))),
        ):
            records.append(dict(base_record, year=year, math_band=band))
    estimates_df = estimate_growth(source(spark, "student_bands", records), 2015)
    treated_index, *control_indices = (
        index for _, index in sorted(rows(estimates_df, "school", "growth_index"))
    )
    assert treated_index > 4 and max(map(abs, control_indices)) < 3
    assert 0.7 < np.std(control_indices) < 1.3


def test_score_growth_detects_simulated_effect_and_controls_for_prior_achievement(
    spark,
):
    rng, records = np.random.default_rng(8), []
    for key in range(4000):
        school = key % 20
        ability = rng.normal() + (school == 1)
        for year, mean, scale in ((2014, 750, 30), (2015, 750, 30), (2017, 320, 20)):
            z = ability + rng.normal(0, 0.3) + 0.3 * (school == 0 and year == 2017)
            base_record = dict(
                student_key=key, system=1, school=school, year=year, grade=year - 2010
            )
            records.append(dict(base_record, math_score=round(mean + scale * z)))
    growth_df = compute_score_growth(
        source(spark, "student_scores", records), 30
    ).filter("year = 2017")
    treated_index, *control_indices = (
        index for _, index in sorted(rows(growth_df, "school", "growth_index"))
    )
    assert treated_index > 8 and max(map(abs, control_indices)) < 4


def test_absence_risk_is_calibrated_and_beats_the_baseline(spark, small_dir, tmp_path):
    predictions = absence_risk.chronic_absence_risk_model(
        spark, small_dir, str(tmp_path)
    ).toArrow()
    students = run_reference_sql(small_dir, "student_chronic_absence")
    input_columns = predictions.column_names[:-1]
    assert rows(predictions, *input_columns) == rows(
        students.filter(students["half_year"]), *input_columns
    )

    risk = predictions["risk"].to_numpy()
    label = predictions["chronic"].to_numpy().astype(float)
    assert len(risk) > 10_000 and 0 < risk.min() and risk.max() < 1
    assert abs(risk.mean() - label.mean()) < 0.005
    assert np.mean((risk - label) ** 2) < label.var()
    model = absence_risk.AbsenceRiskModel(
        spark, f"{tmp_path}/chronic_absence_risk_model"
    )
    [errors] = rows(model.evaluation.read(), "held_out_error", "baseline_error")
    assert errors == pytest.approx((np.mean((risk - label) ** 2), label.var()))


def test_absence_risk_does_not_leak_students_own_labels(spark, tmp_path):
    students_df = project(
        spark.range(400),
        system="1L",
        school="id % 2",
        student_key="id DIV 2",
        grade="'05'",
        race="IF(id % 3 = 0, NULL, 'W')",
        is_ed="id % 5 = 0",
        is_swd="false",
        is_el="false",
        chronic="id % 7 = 0",
    )
    model = absence_risk.AbsenceRiskModel(spark, str(tmp_path))
    model.fit(students_df)
    before = rows(model.score(students_df), "student_key", "school", "risk")
    model.fit(update(students_df, chronic="chronic OR student_key = 1").repartition(3))
    after = rows(model.score(students_df), "student_key", "school", "risk")
    assert before != after
    assert [row for row in before if row[0] == 1] == [
        row for row in after if row[0] == 1
    ]

    unseen_df = update(students_df.limit(1), school="99L", student_key="-5L").drop(
        "chronic"
    )
    [(risk,)] = rows(
        absence_risk.AbsenceRiskModel(spark, str(tmp_path)).score(unseen_df), "risk"
    )
    assert 0 < risk < 1
