"""Data quality checks to run before grading, since the rules silently drop invalid source rows."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    case_when,
    literal,
    lookup,
    null_unless,
    row_total,
    explode_records,
    total,
)
from chalkline.functions.rates import growth_targets, round_as_decimal, to_tenths
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ModelingRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.students import attendance
from chalkline.vocabulary import (
    ALL_GRADES,
    CELL_KEY,
    NAME_COLUMNS,
    SCHOOL_KEY,
    STANDARD_SUBGROUP_NAMES,
    STUDENT_SCHOOL_KEY,
    map_labels_to_names,
)

# The district and school number columns in each source.
SCHOOL_COLUMNS = {
    "school_calendars": ("district_no", "school_no"),
    "school_base": SCHOOL_KEY,
    "act_results": SCHOOL_KEY,
    "value_added": ("district_number", "school_number"),
    "absence_counts": ("districtnumber", "schoolnumber"),
    "reported_rates": SCHOOL_KEY,
    "attendance_spans": ("district_no", "school_no"),
    "student_bands": SCHOOL_KEY,
}
LABELED_SOURCES = ("school_base", "act_results", "absence_counts", "reported_rates")


def _select_source_keys(
    sources: Sources, name: str, /, **extra_columns: str
) -> DataFrame:
    system_col, school_col = SCHOOL_COLUMNS[name]
    return project(
        sources[name],
        source=literal(name),
        system=system_col,
        school=school_col,
        **extra_columns,
    )


def audit_school_keys(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """List schools that would be dropped because of a mismatch between a source and the directory.

    Names are compared only for the modeling years' test counts, which are joined by name.
    """
    sources = Sources(spark, source_dir)
    names_struct = f"struct({', '.join(NAME_COLUMNS)})"
    name_exprs = {
        "school_base": null_unless(
            f"year BETWEEN {rules.first_year} AND {rules.year}", names_struct
        )
    }
    source_keys = union_by_name(
        _select_source_keys(sources, name, names=name_exprs.get(name, "NULL"))
        for name in SCHOOL_COLUMNS
    )
    counts = aggregate(source_keys, [*SCHOOL_KEY, "source", "names"], n_rows="count(*)")
    directory = project(
        sources["school_directory"], *SCHOOL_KEY, listed_names=names_struct
    )
    schools = aggregate(
        counts.join(directory, list(SCHOOL_KEY), "full"),
        SCHOOL_KEY,
        is_listed="bool_or(listed_names IS NOT NULL)",
        misnamed=total(null_unless("names <> listed_names", "n_rows")),
        **{
            name: total(null_unless(f"source = '{name}'", "n_rows"))
            for name in SCHOOL_COLUMNS
        },
    )
    checks = [("school_base", "name_mismatch", "misnamed > 0", "misnamed")]
    for name in SCHOOL_COLUMNS:
        checks.append((name, "not_in_directory", f"NOT is_listed AND {name} > 0", name))
        checks.append((name, "not_in_source", f"is_listed AND {name} = 0", name))
    findings_expr = explode_records(
        {
            "source": literal(name),
            "problem": null_unless(condition, literal(problem)),
            "n_rows": n_rows,
        }
        for name, problem, condition, n_rows in checks
    )
    problems = project(schools, *SCHOOL_KEY, findings_expr).filter(
        "problem IS NOT NULL"
    )
    return project(problems, "source", *SCHOOL_KEY, "problem", "n_rows")


def audit_subgroup_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each source's subgroup labels with their standard names, or null if unmapped."""
    sources = Sources(spark, source_dir)
    group_keys = ["source", "year", "label"]
    labels = union_by_name(
        _select_source_keys(sources, name, year="year", label="subgroup")
        for name in LABELED_SOURCES
    )
    return aggregate(
        aggregate(labels, [*group_keys, *SCHOOL_KEY], n_rows="count(*)"),
        group_keys,
        standard_name=lookup("label", map_labels_to_names(STANDARD_SUBGROUP_NAMES)),
        n_rows="sum(n_rows)",
        n_schools="count(*)",
    )


def audit_test_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find invalid counts, duplicate rows and subtotals that do not match their grade-level rows.

    `amount` is the number of failing rows or, for a subtotal, the grade-level test total minus it.
    """
    school_base = Sources(spark, source_dir)["school_base"]
    successes = row_total("n_prof", "n_adv", "n_on_track", "n_mastered")
    is_subtotal = f"grade <=> '{ALL_GRADES}'"
    violation_aggs = {
        "successes_over_tests": total(
            null_unless(f"{successes} > valid_tests", "copies")
        ),
        "tested_over_enrolled": total(null_unless("tested > enrolled", "copies")),
        "graduates_over_cohort": total(
            null_unless("grad_count > grad_cohort", "copies")
        ),
        "repeated_row": "sum(copies - 1)",
        "subtotal_mismatch": null_unless(
            f"bool_or({is_subtotal}) AND NOT bool_and({is_subtotal})",
            total(f"IF({is_subtotal}, -copies, copies) * valid_tests"),
        ),
    }
    cells = aggregate(
        aggregate(school_base, school_base.columns, copies="count(*)"),
        CELL_KEY,
        **violation_aggs,
    )
    findings_expr = explode_records(
        {"rule": literal(rule), "amount": rule} for rule in violation_aggs
    )
    return project(cells, *CELL_KEY, findings_expr).filter("amount <> 0")


def audit_attendance_funnel(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Count each school's rows at every stage from raw attendance to the chronic absence denominator."""
    sources = Sources(spark, source_dir)
    raw_counts = aggregate(
        _select_source_keys(sources, "attendance_spans", grade="grade"),
        SCHOOL_KEY,
        n_rows="count(*)",
        n_graded_rows=f"count_if({attendance.HAS_ENROLMENT_GRADE})",
    )
    spans = attendance.summarize_spans(sources["attendance_spans"])
    calendars = project(
        attendance.get_instructional_days(sources["school_calendars"]),
        "*",
        is_open="true",
    )
    enrolments = attendance.aggregate_enrolments(spans).join(
        calendars, list(SCHOOL_KEY), "left"
    )
    demographic_keys = aggregate(
        sources["student_demographics"], ["student_key"], is_known="true"
    )
    meets_min_enrolment = attendance.meets_min_enrolment_expr(
        rules.attendance.min_enrolled_pct
    )
    stage_counts = aggregate(
        join_lookup(enrolments, disable_broadcast(demographic_keys), ["student_key"]),
        SCHOOL_KEY,
        n_spans="sum(n_spans)",
        n_kept_spans="sum(n_kept_spans)",
        n_student_rows="count_if(is_open AND n_kept_spans > 0)",
        n_half_year=f"count_if({meets_min_enrolment})",
        n_without_demographics=f"count_if({meets_min_enrolment} AND is_known IS NULL)",
    )
    return raw_counts.join(stage_counts, list(SCHOOL_KEY), "left").fillna(0)


def audit_double_enrolment(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Count each school's students whose total enrolled days exceed the length of the school year.

    This happens when a school fails to record a withdrawal. `n_counted_twice` counts the school's
    half-year students who appear in chronic absence denominators more than once across all schools.
    """
    enrolments = attendance.read_enrolments(
        Sources(spark, source_dir), rules.attendance
    )
    student_school_totals = settle(
        aggregate(
            enrolments,
            STUDENT_SCHOOL_KEY,
            days="sum(isp_days)",
            school_year="max(instructional_days)",
            n_counted="count_if(half_year)",
        )
    )
    students = aggregate(
        student_school_totals,
        ["student_key"],
        is_over="max(school_year) > 0 AND sum(days) > max(school_year)",
        is_repeated="sum(n_counted) > 1",
    )
    flagged_students = disable_broadcast(students.filter("is_over OR is_repeated"))
    return aggregate(
        join_lookup(student_school_totals, flagged_students, ["student_key"]),
        SCHOOL_KEY,
        n_students="count(*)",
        n_over_enrolled="count_if(is_over)",
        n_counted_twice="count_if(is_repeated AND n_counted > 0)",
    )


def audit_delivered_targets(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Reconcile externally supplied graduation and readiness targets against recomputed values.

    Grading uses the supplied targets as is. `finding` is "ok", "no_rate", "too_small",
    "missing_target" or "off_formula". A tolerance of 0.1 allows for targets based on unrounded rates.
    """
    baselines = Sources(spark, source_dir)["reported_rates"].filter(
        f"year = {rules.year - 1} AND measure_name IN ('graduation', 'ready_graduate')"
    )
    expected_targets = growth_targets("rate", rules.targets)
    is_missing = "(amo_target IS NULL OR amo_target_double IS NULL)"
    exceeds_tolerance = " OR ".join(
        f"abs({to_tenths(f'delivered_{name} - expected_{name}')}) > 1"
        for name in ("target", "stretch")
    )
    return project(
        baselines,
        "measure_name",
        *SCHOOL_KEY,
        "subgroup",
        "rate",
        delivered_target=round_as_decimal("amo_target"),
        expected_target=expected_targets["amo_target"],
        delivered_stretch=round_as_decimal("amo_target_double"),
        expected_stretch=expected_targets["amo_target_4"],
        finding=case_when(
            ("rate IS NULL", "'no_rate'"),
            (f"{is_missing} AND n_students < {rules.min_n}", "'too_small'"),
            (is_missing, "'missing_target'"),
            (exceeds_tolerance, "'off_formula'"),
            otherwise="'ok'",
        ),
    )
