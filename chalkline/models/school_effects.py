"""Estimate school effects on proficiency bands, controlling for student effects.

The model is a ridge regression with one effect per student and one per school. Given the school
effects, each student effect has a closed form. This is used to eliminate students seen at one or
two schools (nearly all of them), each adding at most one link between two schools. Other students
remain as unknowns, since eliminating them would cause fill-in for every pair of their schools. The
result is a sparse system with roughly one unknown per school.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    double,
    case_when,
    null_unless,
    row_total,
    explode_records,
)
from chalkline.models.sparse import solve_linear_system
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import partition_by_key, partition_with_totals
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.students.bands import BAND_COLUMNS
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

STUDENT_PENALTY = 1
SCHOOL_PENALTY = 30

_BAND_COLUMN_NAMES = tuple(BAND_COLUMNS.values())


def _node_expr(first_key: str, second_key: str, is_student: bool = False) -> str:
    return f"struct({is_student} AS is_student, {first_key} AS first, {second_key} AS second)"


_SCHOOL_NODE = _node_expr(*SCHOOL_KEY)
_STUDENT_NODE = _node_expr("student_key", "0L", is_student=True)


def estimate_school_effects(
    bands: DataFrame, tolerance: float = 1e-8, max_steps: int = 200
) -> DataFrame:
    """Return each school's result count, student count and adjusted band.

    The adjusted band is the overall mean band plus the school effect. Raises `ConvergenceError`
    unless every adjusted band is within `tolerance` of the exact solution.
    """
    student_stats = settle(_aggregate_by_student_school(bands))
    effects = solve_linear_system(
        settle(_build_normal_equations(student_stats)), tolerance, max_steps
    )
    mean_band = project(
        student_stats, "coalesce(sum(band_sum) / sum(n_results), 0)"
    ).first()[0]
    schools = aggregate(
        student_stats,
        SCHOOL_KEY,
        n_results="sum(n_results)",
        n_students="count(*)",
        node=_SCHOOL_NODE,
    )
    return project(
        schools.join(effects, "node"),
        "* EXCEPT (node, solution)",
        adjusted_band=f"{double(mean_band)} + solution",
    )


def _aggregate_by_student_school(bands: DataFrame) -> DataFrame:
    """Aggregate the highest bands and their deviations from yearly means per student and school."""
    max_exprs = {band: f"max({band})" for band in _BAND_COLUMN_NAMES}
    parts = partition_by_key(bands, ["student_key"])
    max_bands = [
        aggregate(part, [*STUDENT_SCHOOL_KEY, "year"], **max_exprs) for part in parts
    ]
    yearly_means = aggregate(
        union_by_name(max_bands),
        ["year"],
        **{f"mean_{band}": f"avg({band})" for band in _BAND_COLUMN_NAMES},
    )
    # Safe to broadcast: the means have one row per school year.
    return union_by_name(
        aggregate(
            part.join(yearly_means.hint("broadcast"), "year"),
            STUDENT_SCHOOL_KEY,
            n_results=row_total(*(f"count({band})" for band in _BAND_COLUMN_NAMES)),
            band_sum=row_total(*(f"sum({band})" for band in _BAND_COLUMN_NAMES)),
            deviation=row_total(
                *(f"sum({band} - mean_{band})" for band in _BAND_COLUMN_NAMES)
            ),
        )
        for part in max_bands
    ).filter("n_results > 0")


def _build_normal_equations(student_stats: DataFrame) -> DataFrame:
    """Build matrix entries and right-hand sides, eliminating students with at most two schools."""
    # For a student with two schools, XORing one school ID with the XOR of both recovers the other.
    parts = partition_with_totals(
        student_stats,
        ["student_key"],
        n_schools="count(*)",
        all_results="sum(n_results)",
        all_deviation="sum(deviation)",
        **{f"{name}_xor": f"bit_xor({name})" for name in SCHOOL_KEY},
    )
    with_weights = project(
        union_by_name(parts),
        "*",
        absorbed=f"IF(n_schools <= 2, n_results / (all_results + {STUDENT_PENALTY}), 0)",
        kept=null_unless("n_schools > 2", "double(n_results)"),
    )
    other_school = _node_expr(*(f"{name}_xor ^ {name}" for name in SCHOOL_KEY))
    off_diagonal_weight = null_unless(
        "n_schools = 2", "absorbed * (n_results - all_results)"
    )
    diagonal_and_rhs = (
        "n_results * (1 - absorbed)",
        "deviation - absorbed * all_deviation",
    )
    contributions = explode_records(
        {"node": node, "other": other, "weight": weight, "target": target}
        for node, other, weight, target in (
            (_SCHOOL_NODE, _SCHOOL_NODE, *diagonal_and_rhs),
            (_SCHOOL_NODE, other_school, off_diagonal_weight, "0D"),
            (_SCHOOL_NODE, _STUDENT_NODE, "kept", "0D"),
            (_STUDENT_NODE, _SCHOOL_NODE, "kept", "0D"),
            (_STUDENT_NODE, _STUDENT_NODE, "kept", "deviation"),
        )
    )
    penalty = case_when(
        ("node <> other", "0"),
        ("node.is_student", str(STUDENT_PENALTY)),
        otherwise=str(SCHOOL_PENALTY),
    )
    return aggregate(
        project(with_weights, contributions).filter("weight IS NOT NULL"),
        ["node", "other"],
        weight=f"sum(weight) + {penalty}",
        target="sum(target)",
    )


def school_effects_on_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate school effects across all tested years, controlling for student effects."""
    return estimate_school_effects(Sources(spark, source_dir)["student_bands"])
