"""Tests that masked cells in the public release cannot be recovered from published cells."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np

from chalkline.reports.release import (
    SUBGROUP_COMPONENTS,
    plan_release,
    public_release_suppression,
)
from chalkline.sources.tables import Sources
from chalkline.statements import prepend_dependency_ctes
from chalkline.vocabulary import ALL_GRADES, RACE_CODES, STANDARD_SUBGROUP_NAMES
from tests.support import connect_duckdb, rows, source

CELL_KEY = ("year", "subject", "system", "school", "grade", "subgroup")
PARENT_SUBGROUPS = {
    STANDARD_SUBGROUP_NAMES[component]: STANDARD_SUBGROUP_NAMES[parent]
    for parent, components in SUBGROUP_COMPONENTS.items()
    for component in components
}


def build_sum_constraints(counts, *other_counts):
    """Yield each (total, components) constraint that holds for `counts` and all `other_counts`."""
    components = defaultdict(list)
    for cell in counts:
        system, school, grade, subgroup = cell
        if system is not None:
            components[
                "place", (None if school is None else system, None, grade, subgroup)
            ].append(cell)
        if grade != ALL_GRADES:
            components["grade", (system, school, ALL_GRADES, subgroup)].append(cell)
        if subgroup in PARENT_SUBGROUPS:
            components[
                "race", (system, school, grade, PARENT_SUBGROUPS[subgroup])
            ].append(cell)
    for (dimension, total), cells in components.items():
        is_additive = all(
            values.get(total) == sum(map(values.get, cells))
            for values in (counts, *other_counts)
        )
        assert is_additive or dimension == "race"
        if is_additive:
            yield total, cells


def find_recoverable_cells(counts, masked):
    """Return the masked cells determined by any linear combination of the sum constraints."""
    cell_index = {cell: i for i, cell in enumerate(masked)}
    gram = np.zeros((len(masked), len(masked)))
    for total, cells in build_sum_constraints(counts):
        signs = {
            cell_index[c]: 1 - 2 * (c == total)
            for c in (total, *cells)
            if c in cell_index
        }
        gram[np.ix_(list(signs), list(signs))] += np.outer(*[list(signs.values())] * 2)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    null_space_weights = np.square(eigenvectors[:, eigenvalues < 1e-8]).sum(axis=1)
    return [cell for cell in masked if null_space_weights[cell_index[cell]] < 1e-10]


def find_cells_fixed_by_bounds(counts, masked, constraints, floor):
    """Return the masked cells left with one possible value after bounds propagation converges."""
    lower = {**counts, **{cell: min(floor, counts[cell]) for cell in masked}}
    upper = {**counts, **dict.fromkeys(masked, math.inf)}
    previous_bounds = None
    while previous_bounds != (lower, upper):
        previous_bounds = dict(lower), dict(upper)
        for total, cells in constraints:
            min_sum, max_sum = (
                sum(bound[cell] for cell in cells) for bound in (lower, upper)
            )
            lower[total], upper[total] = max(lower[total], min_sum), min(
                upper[total], max_sum
            )
            for cell in cells:
                if lower[cell] < upper[cell]:
                    others_max_sum = sum(
                        upper[other] for other in cells if other != cell
                    )
                    upper[cell] = min(upper[cell], upper[total] - min_sum + lower[cell])
                    lower[cell] = max(lower[cell], lower[total] - others_max_sum)
    return [cell for cell in masked if lower[cell] == upper[cell]]


def split_by_year_and_subject(release_plan):
    """Return test counts, success counts and mask reasons by cell for each year and subject."""
    tables = defaultdict(lambda: ({}, {}, {}))
    for row in rows(release_plan, *CELL_KEY, "valid_tests", "n_success", "mask_reason"):
        for values, value in zip(tables[row[:2]], row[6:], strict=True):
            values[row[2:6]] = value
    return tables.values()


def run_bounds_attack(tests, successes, masked):
    """Return cells exposed by bounds on either count, given tests >= 1 and successes >= 0."""
    return [
        *find_cells_fixed_by_bounds(
            tests, masked, list(build_sum_constraints(tests)), floor=1
        ),
        *find_cells_fixed_by_bounds(
            successes, masked, list(build_sum_constraints(successes, tests)), floor=0
        ),
    ]


def assert_release_safe(release_plan):
    """Assert no masked cell is recoverable; return how many primary suppression alone exposes."""
    n_exposed = 0
    for tests, successes, reasons in split_by_year_and_subject(release_plan):
        for cell, reason in reasons.items():
            complement = tests.get((*cell[:3], "All Students"), 0) - tests[cell]
            assert (reason == "sensitive") == (tests[cell] < 10 or 0 < complement < 10)
        masked = [cell for cell in reasons if reasons[cell]]
        assert find_recoverable_cells(tests, masked) == []
        assert run_bounds_attack(tests, successes, masked) == []
        n_exposed += len(
            find_recoverable_cells(
                tests, [cell for cell in masked if reasons[cell] == "sensitive"]
            )
        )
    return n_exposed


def generate_counts(rng, subject):
    """Yield sparse counts with singleton schools and grades, missing subgroups and null grades."""
    for system, school in rng.sample(
        [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1)], rng.randint(1, 5)
    ):
        for grade in rng.sample(["3", "4", "10", None], rng.randint(1, 3)):
            tests = {
                race: rng.choice([0, 0, 0, 1, 4, *[40] * 6]) for race in RACE_CODES
            }
            successes = {
                race: rng.choice([0, n // 2, n // 2, n]) for race, n in tests.items()
            }
            for counts, (parent, components) in product(
                (tests, successes), SUBGROUP_COMPONENTS.items()
            ):
                counts[parent] = sum(counts[component] for component in components)
            successes["ed"] = rng.choice([0, 2])
            tests["ed"] = rng.choice([3, tests["all"] // 2, max(0, tests["all"] - 2)])
            omitted_codes = rng.choice(
                [(), (), (), RACE_CODES, ["bhn"], ["all"], set(tests) - {"ed"}]
            )
            cell = dict(subject=subject, system=system, school=school, grade=grade)
            for code in tests.keys() - set(omitted_codes):
                row = dict(cell, subgroup=STANDARD_SUBGROUP_NAMES[code])
                n_missing_grade = rng.choice([0] * 7 + [3]) if tests[code] > 3 else 0
                yield dict(
                    row,
                    valid_tests=tests[code] - n_missing_grade,
                    n_mastered=successes[code],
                )
                yield dict(row, valid_tests=n_missing_grade, grade=None)


def test_masked_cells_in_sparse_tables_are_not_recoverable(spark):
    rng = random.Random(6)
    records = [row for n in range(150) for row in generate_counts(rng, f"Course {n}")]
    assert (
        assert_release_safe(plan_release(source(spark, "school_base", records), 10)) > 0
    )


def test_release_masks_exactly_the_planned_cells(spark, tiny_dir):
    release_plan = plan_release(Sources(spark, tiny_dir)["school_base"], 10).toArrow()
    assert assert_release_safe(release_plan) > 0

    released = public_release_suppression(spark, tiny_dir).toArrow()
    planned_cells = {
        row[:-2]: row[-2:]
        for row in rows(release_plan, *CELL_KEY, "valid_tests", "mask_reason")
    }
    assert len(released) == len(planned_cells)
    for row in released.to_pylist():
        tests, reason = planned_cells[tuple(row[name] for name in CELL_KEY)]
        published = [row[name] for name in ("valid_tests", "n_success", "pct_success")]
        assert row["masked"] == bool(reason)
        assert published == [None] * 3 if reason else published[0] == tests

    by_grade_sql = """
        SELECT sum(if(code = 'all', valid_tests, 0)) AS everyone,
               sum(if(code = 'bhn', valid_tests, 0)) AS bhn,
               sum(if(race IN ('B', 'H', 'N'), valid_tests, 0)) AS bhn_races,
               sum(if(race IN ('P', 'A', 'W'), valid_tests, 0)) AS other_races,
               sum(if(code = 'ed', valid_tests, 0)) AS poor
        FROM school_base JOIN subgroup_labels ON label = subgroup
        WHERE year = 2017 AND subject = 'Math' AND grade IS DISTINCT FROM 'All Grades'
        GROUP BY system, school, coalesce(grade, 'Missing Grade')"""
    statewide_aggs = (
        "sum(greatest(everyone, greatest(bhn, bhn_races) + other_races)), sum(poor)"
    )
    [totals] = (
        connect_duckdb(tiny_dir)
        .sql(prepend_dependency_ctes(by_grade_sql))
        .aggregate(statewide_aggs)
        .fetchall()
    )
    for code, tests in zip(("all", "ed"), totals, strict=True):
        assert planned_cells[
            2017, "Math", None, None, ALL_GRADES, STANDARD_SUBGROUP_NAMES[code]
        ] == (tests, None)


def test_statewide_release_resists_bounds_attack(spark, small_dir):
    release_plan = plan_release(Sources(spark, small_dir)["school_base"], 10)
    for tests, successes, reasons in split_by_year_and_subject(release_plan):
        assert (
            run_bounds_attack(
                tests, successes, [cell for cell in tests if reasons[cell]]
            )
            == []
        )


def test_counts_match_source_or_are_flagged_as_adjusted(spark):
    records = [
        dict(subgroup="White", valid_tests=50, n_mastered=20),
        dict(subgroup="White", valid_tests=None, n_mastered=5),
        dict(subgroup="All Students", valid_tests=40, n_mastered=10),
        dict(subgroup="All Students", valid_tests=30, n_mastered=10, grade="6"),
    ]
    release_plan = plan_release(source(spark, "school_base", records), 10).filter(
        "scope = 'state'"
    )
    assert rows(
        release_plan, "grade", "subgroup", "valid_tests", "n_success", "adjusted"
    ) == [
        ("5", "All Students", 50, 25, True),
        ("5", "White", 50, 25, False),
        ("6", "All Students", 30, 10, False),
        (ALL_GRADES, "All Students", 80, 35, True),
        (ALL_GRADES, "White", 50, 25, False),
    ]


def test_single_small_cell_gets_minimal_complementary_suppression(spark):
    records = [
        dict(school=school, grade=grade, subgroup=race, valid_tests=50, n_mastered=2)
        for school in (1, 2, 3)
        for grade in "345"
        for race in ("Asian", "White", "HPI")
    ]
    records[0]["valid_tests"] = 3
    release_plan = plan_release(source(spark, "school_base", records), 10)
    assert release_plan.filter("mask_reason IS NOT NULL").count() == 8
