"""District and state metrics, computed from the underlying records rather than school-level rates."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import case_when, null_unless, value_where
from chalkline.functions.rates import from_tenths, percent, to_tenths
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.gathering import partition_by_key
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.operators.scopes import SCOPE_KEYS, expand_to_district_and_state
from chalkline.operators.subgroups import STUDENT_MEMBERSHIP, explode_subgroups
from chalkline.plans.preview import success
from chalkline.rules import (
    MODELING_RULES,
    PREVIEW_RULES,
    AttendanceRules,
    ModelingRules,
    PreviewRules,
)
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.students import attendance, proficiency
from chalkline.vocabulary import (
    IS_ALL_STUDENTS,
    STANDARD_SUBGROUP_NAMES,
    COUNT_AGGREGATES,
    UNDERSERVED_SUBGROUPS,
)

_DAY_COUNT_AGGS = {"isp_days": "sum(isp_days)", "n_absences": "sum(n_absences)"}


def district_state_chronic_absence(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute chronic absence rates at the district and state levels.

    A student who changed schools counts once, with their days summed and compared to the longest of
    those schools' calendars. State counts are therefore not the sum of the district counts.
    """
    subgroup_codes = ("all", *UNDERSERVED_SUBGROUPS)
    enrolments = attendance.read_students(Sources(spark, source_dir), rules.attendance)
    membership_exprs = {
        f"in_{code}": STUDENT_MEMBERSHIP[code] for code in subgroup_codes
    }
    columns = ("student_key", "system", *_DAY_COUNT_AGGS, "instructional_days")
    students = union_by_name(
        aggregate(
            expand_to_district_and_state(partition),
            ["student_key", *SCOPE_KEYS],
            **_DAY_COUNT_AGGS,
            instructional_days="max(instructional_days)",
            **{name: f"bool_or({name})" for name in membership_exprs},
        )
        for partition in partition_by_key(
            settle(project(enrolments, *columns, **membership_exprs)), ["student_key"]
        )
    )
    eligible_students = project(
        students.filter(
            attendance.meets_min_enrolment_expr(rules.attendance.min_enrolled_pct)
        ),
        "*",
        chronic=attendance.is_chronic_expr(rules.attendance.absent_pct),
    )
    subgroup_members = explode_subgroups(
        eligible_students,
        ((STANDARD_SUBGROUP_NAMES[code], f"in_{code}") for code in subgroup_codes),
    )
    return attendance.compute_absence_rates(subgroup_members, [*SCOPE_KEYS, "subgroup"])


def district_state_success_gaps(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute district and state success rates, with each subgroup's gap to the all-students rate.

    The minimum size applies after the roll-up, so a group too small at every school can have a rate.
    """
    sources = Sources(spark, source_dir)
    school_cells = success.with_pool(
        success.subject_cells(sources["school_base"], rules),
        sources["school_directory"],
    )
    group_keys = [*SCOPE_KEYS, "year", "subgroup"]
    cells = aggregate(
        expand_to_district_and_state(school_cells),
        [*group_keys, "subject"],
        **COUNT_AGGREGATES,
    )
    # Each window partition has only one row per subgroup.
    overall_rate = f"{value_where(IS_ALL_STUDENTS, 'pct_on_mastered')} OVER (PARTITION BY system, year)"
    gap = from_tenths(to_tenths(f"pct_on_mastered - {overall_rate}"))
    return project(success.aggregate_subjects(cells, group_keys, rules), "*", gap=gap)


def elpa_growth_by_absence(
    spark: SparkSession,
    source_dir: str,
    rules: ModelingRules = MODELING_RULES,
    attendance_rules: AttendanceRules = PREVIEW_RULES.attendance,
) -> DataFrame:
    """Compute English learners' proficiency growth rates by district and chronic absence status."""
    sources = Sources(spark, source_dir)
    records = proficiency.get_current_records(
        sources["elpa_records"], rules.proficiency
    )
    learners = aggregate(
        records.dropna(subset=["system", "composite", "composite_prior"]),
        ["student_key", "system"],
        met_growth=f"bool_or({proficiency.has_met_growth(rules.proficiency)})",
    )
    # Few students are English learners, so filter to their spans before the expensive aggregation.
    tested_students = project(
        sources["elpa_records"], student_key="statestudentid"
    ).distinct()
    spans = join_lookup(
        sources["attendance_spans"],
        disable_broadcast(tested_students),
        ["student_key"],
        "left_semi",
    )
    enrolments = attendance.classify_enrolments(
        attendance.summarize_spans(spans), sources["school_calendars"], attendance_rules
    )
    day_counts = disable_broadcast(
        aggregate(enrolments, ["student_key"], **_DAY_COUNT_AGGS)
    )
    status = case_when(
        (attendance.is_chronic_expr(attendance_rules.absent_pct), "'chronic'"),
        ("isp_days > 0", "'regular'"),
        otherwise="'unknown'",
    )
    counts = aggregate(
        project(
            join_lookup(learners, day_counts, ["student_key"]),
            "system",
            "met_growth",
            attendance=status,
        ),
        ["system", "attendance"],
        n_students="count(*)",
        n_met_growth="count_if(met_growth)",
    )
    rate = null_unless(
        f"n_students >= {rules.elpa_min_n}", percent("n_met_growth", "n_students")
    )
    return project(counts, "*", pct_met_growth=rate)
