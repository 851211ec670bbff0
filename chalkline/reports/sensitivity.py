"""Sensitivity analyses: how results depend on a threshold or on a whole rule set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    array_literal,
    null_unless,
    explode_records,
    total,
)
from chalkline.functions.rates import percent
from chalkline.operators.frames import aggregate, project
from chalkline.plans.modeling import outputs
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.plans.preview import grades, success
from chalkline.plans.preview.plan import PreviewRun
from chalkline.plans.run import run_concurrently
from chalkline.rules import (
    MODELING_RULES,
    PREVIEW_RULES,
    RULE_SET_DIR,
    ModelingRules,
    PreviewRules,
    load_rules,
)
from chalkline.sources.tables import Sources
from chalkline.storage.outputs import OutputFolder
from chalkline.students import attendance
from chalkline.vocabulary import IS_ALL_STUDENTS, SCHOOL_KEY, SCHOOL_SUBGROUP_KEY

LEGACY_RULES = load_rules(RULE_SET_DIR / "legacy.json")
WRITTEN_MODEL_RULES = load_rules(RULE_SET_DIR / "written_model.json")

_OUTCOME_COLUMNS = ("final_grade", "targeted_support", "standard_grade", "regraded")


def minimum_n_sensitivity(
    spark: SparkSession,
    source_dir: str,
    rules: PreviewRules = PREVIEW_RULES,
    sizes: Sequence[int] = (10, 20, 30, 40),
) -> DataFrame:
    """Count eligible schools and tests per subgroup under different minimum group sizes."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    schools_df = aggregate(
        run.subject_cells.filter(f"year = {rules.year}"),
        SCHOOL_SUBGROUP_KEY,
        tests="sum(valid_tests)",
        **{
            f"from_{n}": total(null_unless(f"valid_tests >= {n}", "valid_tests"))
            for n in sizes
        },
    )
    scenarios_df = project(
        success.with_pool(schools_df, success.filter_pooled_schools(run.directory)),
        "*",
        explode_records({"min_n": str(n), "counted": f"from_{n}"} for n in sizes),
    )
    summary_df = aggregate(
        scenarios_df,
        ["min_n", "pool", "subgroup"],
        n_schools="count(*)",
        n_rated="count_if(counted > 0)",
        tests_total="sum(tests)",
        tests_counted="sum(counted)",
    )
    return project(
        summary_df, "*", pct_tests_counted=percent("tests_counted", "tests_total")
    )


def absence_rule_sensitivity(
    spark: SparkSession,
    source_dir: str,
    enrolled_pcts: Sequence[int] = (0, 25, 50, 75),
    absent_pcts: Sequence[int] = (5, 10, 15, 20),
) -> DataFrame:
    """Compute each school's chronic absence rate for every enrolment and absence threshold pair."""
    count_exprs, scenarios = {}, []
    for enrolled_pct in enrolled_pcts:
        is_eligible = attendance.meets_min_enrolment_expr(enrolled_pct)
        count_exprs[f"n_{enrolled_pct}"] = f"count_if({is_eligible})"
        for absent_pct in absent_pcts:
            is_chronic = attendance.is_chronic_expr(absent_pct)
            count_exprs[f"n_{enrolled_pct}_{absent_pct}"] = (
                f"count_if({is_eligible} AND {is_chronic})"
            )
            scenarios.append(
                {
                    "min_enrolled_pct": str(enrolled_pct),
                    "absent_pct": str(absent_pct),
                    "n_students": f"n_{enrolled_pct}",
                    "n_chronically_absent": f"n_{enrolled_pct}_{absent_pct}",
                }
            )
    enrolments_df = attendance.read_enrolments(
        Sources(spark, source_dir), PREVIEW_RULES.attendance
    )
    scenarios_df = project(
        aggregate(enrolments_df, SCHOOL_KEY, **count_exprs),
        *SCHOOL_KEY,
        explode_records(scenarios),
    )
    return attendance.with_absence_rate(scenarios_df.filter("n_students > 0"))


def blend_weight_sensitivity(
    spark: SparkSession,
    source_dir: str,
    rules: PreviewRules = PREVIEW_RULES,
    all_students_pcts: Sequence[int] = (40, 50, 60, 80, 100),
) -> DataFrame:
    """Compute each school's preview grade under different all-students versus subgroup weights."""
    evidence_df = PreviewRun(Sources(spark, source_dir), rules).school_evidence
    scenarios_df = project(
        grades.grade_schools(evidence_df, rules.all_students_pct, rules),
        *evidence_df.columns,
        standard_grade="final_grade",
        all_students_pct=f"explode({array_literal(all_students_pcts)})",
    )
    return project(
        grades.grade_schools(scenarios_df, "all_students_pct", rules),
        "all_students_pct",
        *SCHOOL_KEY,
        "final_average",
        "final_grade",
        regraded="final_grade IS DISTINCT FROM standard_grade",
    )


def modeling_legacy_final_grades(
    spark: SparkSession, source_dir: str, output_dir: str = ""
) -> DataFrame:
    """Reproduce legacy modeling results, including known bugs, alongside the current grades.

    The legacy ELPA indicator, which counts Hispanic students as Black, is published to the
    `legacy` subdirectory.
    """
    baseline_run = ModelingRun(Sources(spark, source_dir), MODELING_RULES)
    output_folder = OutputFolder(spark, output_dir and f"{output_dir}/legacy")
    legacy_run = baseline_run.under(LEGACY_RULES).sharing("elpa_indicator")
    comparison_df = _compare_grades(legacy_run, baseline_run)
    output_folder.publish(outputs.ELPA_INDICATOR, legacy_run.elpa_indicator)
    return project(comparison_df, *SCHOOL_KEY, "overall_average", *_OUTCOME_COLUMNS)


def custom_rule_set_grades(
    spark: SparkSession, source_dir: str, rules: ModelingRules = WRITTEN_MODEL_RULES
) -> DataFrame:
    """Grade all schools under a custom modeling rule set and compare with their standard grades."""
    baseline_run = ModelingRun(Sources(spark, source_dir), MODELING_RULES)
    custom_run = baseline_run.under(rules).sharing("ready_graduate")
    comparison_df = _compare_grades(custom_run, baseline_run)
    readiness_df = project(
        custom_run.ready_graduate.filter(IS_ALL_STUDENTS),
        *SCHOOL_KEY,
        "grade_ready_grad",
    )
    return project(
        comparison_df.join(readiness_df, list(SCHOOL_KEY), "left"),
        *SCHOOL_KEY,
        "grade_ready_grad",
        "achievement_average",
        "gap_closure_average",
        "overall_average",
        *_OUTCOME_COLUMNS,
    )


def _compare_grades(variant_run: ModelingRun, baseline_run: ModelingRun) -> DataFrame:
    variant_df, baseline_df = run_concurrently(
        baseline_run.sources.spark,
        lambda: variant_run.final_grades,
        lambda: baseline_run.final_grades,
    )
    baseline_grades_df = project(baseline_df, *SCHOOL_KEY, standard_grade="final_grade")
    joined_df = variant_df.join(baseline_grades_df, list(SCHOOL_KEY), "left")
    return project(
        joined_df, "*", regraded="final_grade IS DISTINCT FROM standard_grade"
    )
