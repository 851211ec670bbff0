"""Expressions that assign letter grades and convert them to points and growth levels."""

from chalkline.functions.expressions import case_when, literal, lookup, null_unless
from chalkline.rules import PASSING_LETTERS, Rules, GradeScale
from chalkline.vocabulary import IS_ALL_STUDENTS

GRADE_POINTS = {"A": 4, "B": 3, "C": 2, "D": 1, "F": 0}
GROWTH_LEVELS = {
    "A": "Level 5",
    "B": "Level 4",
    "C": "Level 3",
    "D": "Level 2",
    "F": "Level 1",
}


def _first_matching_grade(*conditions: str) -> str:
    """Return the first of A, B, C, D and F whose condition is true, or null if none match."""
    return case_when(*zip(conditions, map(literal, GRADE_POINTS), strict=True))


def grade_on_scale(value: str, scale: GradeScale) -> str:
    """Return the letter grade for `value` on `scale`, or null if `value` is null."""
    better_op = "<" if scale.lower_is_better else ">"
    cutoff_conditions = (
        f"{value} {better_op}{'' if grade in scale.exclusive else '='} {cutoff}"
        for grade, cutoff in zip(PASSING_LETTERS, scale.cuts, strict=True)
    )
    return _first_matching_grade(*cutoff_conditions, f"{value} IS NOT NULL")


def grade_against_target(
    rate: str, bound: str, prior: str, *, lower_is_better: bool = False
) -> str:
    """Grade a rate against the columns `amo_target` and `amo_target_4`.

    A and B are based on the rate itself. To allow for sampling error, lower grades compare the
    favorable confidence `bound` with the target and the prior rate.
    """
    better_op, worse_op = ("<", ">") if lower_is_better else (">", "<")
    return _first_matching_grade(
        f"{rate} {better_op}= amo_target_4",
        f"{rate} {better_op} amo_target",
        f"{bound} {better_op}= amo_target",
        f"{bound} {better_op} {prior}",
        f"{bound} {worse_op}= {prior}",
    )


def grade_progress(rate: str, prior: str) -> str:
    """Grade a rate against `amo_target`, `amo_target_4` and `prior`, without a confidence bound."""
    return _first_matching_grade(
        f"{rate} >= amo_target_4",
        f"{rate} >= amo_target",
        f"{rate} > {prior}",
        f"{rate} = {prior}",
        f"{rate} < {prior}",
    )


def grade_ready_graduate_rate(rate: str, rules: Rules) -> str:
    """Grade a ready-graduate rate using the scale for the row's `subgroup`."""
    return case_when(
        (IS_ALL_STUDENTS, grade_on_scale(rate, rules.ready_grad_scale)),
        otherwise=grade_on_scale(rate, rules.ready_grad_subgroup_scale),
    )


def grade_growth_index(index: str, scale: GradeScale) -> str:
    """Grade a growth index, rounding first to avoid floating-point error near a cutoff."""
    return grade_on_scale(f"round({index}, 9)", scale)


def best_grade(first: str, second: str) -> str:
    """Return the better of two grades, or null if either is null, as an indicator needs both."""
    return null_unless(
        f"{first} IS NOT NULL AND {second} IS NOT NULL", f"least({first}, {second})"
    )


def grade_to_points(grade: str) -> str:
    """Convert a letter grade to grade points, from 4 for an A to 0 for an F."""
    return lookup(grade, GRADE_POINTS)


def growth_level(grade: str) -> str:
    """Convert a letter grade to its value-added level."""
    return lookup(grade, GROWTH_LEVELS)


def growth_level_to_grade(level: str) -> str:
    """Convert a value-added level to its letter grade, or null if the level is unrecognized."""
    return lookup(
        level, {level_name: grade for grade, level_name in GROWTH_LEVELS.items()}
    )
