"""Modeling job entry points. Each job reads from the source directory and returns one DataFrame.

Jobs that accept `output_dir` publish their result there as CSV, then read it back and return it.
If `output_dir` is omitted, they publish to a scratch directory. Jobs that accept `run_date`
(default: today in UTC) include it in the output name and preserve outputs from other dates.
If `growth_file` is given, subgroup growth grades are read from that CSV file (columns: system,
school, subgroup, grade_growth) and `student_bands` is not read.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import aggregate
from chalkline.plans.modeling import graduation, outputs
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.rules import MODELING_RULES, ModelingRules
from chalkline.sources.tables import Sources
from chalkline.storage.outputs import Output, OutputFolder
from chalkline.vocabulary import IS_ALL_STUDENTS, NAME_COLUMNS, SCHOOL_KEY


def _publish_outputs(
    source_dir: str, folder: OutputFolder, rules: ModelingRules, *output_specs: Output
) -> DataFrame:
    return _create_run(folder.spark, source_dir, rules).publish(folder, *output_specs)


def _create_run(
    spark: SparkSession, source_dir: str, rules: ModelingRules, growth_file: str = ""
) -> ModelingRun:
    files = {"subgroup_growth": growth_file} if growth_file else {}
    return ModelingRun(Sources(spark, source_dir, files=files), rules)


def modeling_grade_pools(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Assign each school to the HS or K8 pool based on its graduating cohort size."""
    return ModelingRun(Sources(spark, source_dir), rules).grade_pools


def modeling_subject_counts(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Sum test and graduation counts across grade levels and suppress small cells."""
    return ModelingRun(Sources(spark, source_dir), rules).subject_counts


def modeling_success_rates(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Compute one-year and multi-year success rates, plus graduation and ACT rates."""
    return ModelingRun(Sources(spark, source_dir), rules).success_rates


def value_added_levels(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Return each school's overall value-added level for the current and prior year."""
    return ModelingRun(Sources(spark, source_dir), rules).growth_levels


def modeling_absence_targets(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Map prior-year absence rates to redrawn districts and compute reduction targets."""
    return ModelingRun(Sources(spark, source_dir), rules).absence_targets


def modeling_achievement_grades(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Grade achievement by statewide quintile and against target, and add the value-added grade."""
    return ModelingRun(Sources(spark, source_dir), rules).achievement_grades


def subgroup_growth_quintiles(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Rank schools into quintiles by the percentage of each subgroup that moved up a band."""
    return ModelingRun(Sources(spark, source_dir), rules).subgroup_growth_quintiles


def modeling_bottom_five(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Flag the bottom 5% of each pool, exempting schools with two consecutive high-growth years."""
    return ModelingRun(Sources(spark, source_dir), rules).bottom_five


def modeling_targeted_support(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Flag the schools with the lowest averages for each of ten subgroups."""
    return ModelingRun(Sources(spark, source_dir), rules).targeted_support


def modeling_gap_closure(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Compute each school's gap closure score and grade from its underserved subgroups."""
    return ModelingRun(Sources(spark, source_dir), rules).gap_closure


def modeling_grad_grades(
    spark: SparkSession, source_dir: str, rules: ModelingRules = MODELING_RULES
) -> DataFrame:
    """Grade graduation rates on the absolute scale and against their targets."""
    run = ModelingRun(Sources(spark, source_dir), rules)
    return graduation.compute_grad_grades(run.rates_with_targets, rules)


def title_1_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag the schools on the manually maintained Title I list."""
    return ModelingRun(Sources(spark, source_dir), MODELING_RULES).title_1_status


def modeling_accountability_file(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    run_date: date | None = None,
) -> DataFrame:
    """Publish rates, targets, confidence bounds, percentile ranks and growth levels."""
    folder = OutputFolder(spark, output_dir, run_date)
    return _publish_outputs(source_dir, folder, rules, outputs.ACCOUNTABILITY_FILE)


def modeling_elpa_indicator(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
) -> DataFrame:
    """Publish exit and growth grades computed from student-level ELPA records."""
    folder = OutputFolder(spark, output_dir)
    return _publish_outputs(source_dir, folder, rules, outputs.ELPA_INDICATOR)


def modeling_absenteeism_indicator(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
) -> DataFrame:
    """Publish grades for the chronic absenteeism rate and its reduction."""
    folder = OutputFolder(spark, output_dir)
    return _publish_outputs(source_dir, folder, rules, outputs.ABSENTEEISM_INDICATOR)


def modeling_ready_graduate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
) -> DataFrame:
    """Publish ready-graduate rates and grades, along with the graduation grades."""
    folder = OutputFolder(spark, output_dir)
    return _publish_outputs(source_dir, folder, rules, outputs.READY_GRADUATE)


def modeling_heat_map(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    run_date: date | None = None,
    growth_file: str = "",
) -> DataFrame:
    """Publish the points, weights and weighted average per school and subgroup."""
    folder = OutputFolder(spark, output_dir, run_date)
    return _create_run(spark, source_dir, rules, growth_file).publish(
        folder, outputs.HEAT_MAP
    )


def modeling_final_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    run_date: date | None = None,
    growth_file: str = "",
) -> DataFrame:
    """Publish the heat map and each school's final A-F grade.

    Name columns are written to the final grades file but dropped from the returned DataFrame.
    """
    folder = OutputFolder(spark, output_dir, run_date)
    run = _create_run(spark, source_dir, rules, growth_file)
    return run.publish(folder, outputs.HEAT_MAP, outputs.FINAL_GRADES).drop(
        *NAME_COLUMNS
    )


def grades_from_delivered_growth(
    spark: SparkSession,
    source_dir: str,
    growth_file: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the same outputs as `modeling_final_grades` using externally supplied growth grades.

    Returns a per-school summary that includes the number of supplied grades used.
    """
    folder = OutputFolder(spark, output_dir, run_date)
    run = _create_run(spark, source_dir, rules, growth_file)
    final_grades_df = run.publish(folder, outputs.HEAT_MAP, outputs.FINAL_GRADES)
    subgroups_df = run.heat_map.filter(f"NOT {IS_ALL_STUDENTS}")
    grade_counts_df = aggregate(subgroups_df, SCHOOL_KEY, n_used="count(grade_growth)")
    return final_grades_df.join(grade_counts_df, list(SCHOOL_KEY), "left").selectExpr(
        *SCHOOL_KEY,
        "coalesce(n_used, 0) AS n_growth_letters",
        *(f"{name}_average" for name in ("achievement", "gap_closure", "overall")),
        "final_grade",
        "targeted_support",
        "title_1",
    )


def modeling_full_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    run_date: date | None = None,
    growth_file: str = "",
) -> DataFrame:
    """Publish all seven modeling outputs, resuming an interrupted run, and return summary counts."""
    folder = OutputFolder(spark, output_dir, run_date, date_all=True)
    return _create_run(spark, source_dir, rules, growth_file).complete(folder)
