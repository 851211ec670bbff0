"""Preview job entry points. Each reads from the source directory and returns one DataFrame.

Jobs that accept `output_dir` publish their result there as CSV, then read it back and return it.
If `output_dir` is omitted, they publish to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.frames import project
from chalkline.plans.preview import achievement, grades, outputs, success
from chalkline.plans.preview.plan import PreviewRun
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.outputs import Output, OutputFolder
from chalkline.storage.scratch import settle


def _publish_outputs(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    rules: PreviewRules,
    *output_specs: Output
) -> DataFrame:
    run = PreviewRun(Sources(spark, source_dir), rules)
    return run.publish(OutputFolder(spark, output_dir), *output_specs)


def preview_subject_counts(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Sum test counts across grades, reassign early course takers and suppress small cells."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    return success.subject_counts(run.subject_cells, run.directory, rules)


def preview_success_rates(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute the yearly success rate and upper confidence bound per school and subgroup."""
    return PreviewRun(Sources(spark, source_dir), rules).success_rates


def preview_hs_target_grades(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Set high schools' improvement targets and grade this year's success rate against them."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    return achievement.compute_hs_target_grades(run.rate_pairs, rules)


def preview_k8_percentile_change(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Grade K8 schools on the change in statewide percentile between the old and new tests."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    return achievement.compute_k8_percentile_change(settle(run.rate_pairs), rules)


def preview_subgroup_averages(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Compute points, weights and the weighted average per school and subgroup."""
    return PreviewRun(Sources(spark, source_dir), rules).subgroup_averages


def preview_targeted_support(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Flag the schools with the lowest averages for each of ten subgroups."""
    return PreviewRun(Sources(spark, source_dir), rules).targeted_support


def preview_blended_scores(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Blend all-student and subgroup points into each school's final average."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    return project(
        grades.with_blended_scores(run.school_points, rules.all_students_pct),
        *grades.SCORE_COLUMNS
    )


def preview_participation_subgroups(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish test participation per school and main subgroup."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.PARTICIPATION_SUBGROUPS
    )


def preview_participation_schools(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish school-level participation flags and the underlying subgroup rates."""
    output_specs = (outputs.PARTICIPATION_SUBGROUPS, outputs.PARTICIPATION_SCHOOLS)
    return _publish_outputs(spark, source_dir, output_dir, rules, *output_specs)


def preview_bottom_five(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish the lowest-performing five percent of each pool, by multi-year success rate."""
    return _publish_outputs(spark, source_dir, output_dir, rules, outputs.BOTTOM_FIVE)


def preview_achievement_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish achievement grades for every school and subgroup."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.ACHIEVEMENT_GRADES
    )


def preview_hs_growth_composites(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish one end-of-course growth index and level per school."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.HS_GROWTH_COMPOSITES
    )


def preview_growth_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish one growth grade per school and the underlying high-school composites."""
    output_specs = (outputs.HS_GROWTH_COMPOSITES, outputs.GROWTH_GRADES)
    return _publish_outputs(spark, source_dir, output_dir, rules, *output_specs)


def preview_absenteeism_targets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish chronic absence reduction targets, computed from student enrolment spans."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.ABSENTEEISM_TARGETS
    )


def preview_absenteeism_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish absolute and reduction grades for chronic absence, along with the targets."""
    output_specs = (outputs.ABSENTEEISM_TARGETS, outputs.ABSENTEEISM_GRADES)
    return _publish_outputs(spark, source_dir, output_dir, rules, *output_specs)


def preview_grad_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish absolute and target-based grades for graduation rates."""
    return _publish_outputs(spark, source_dir, output_dir, rules, outputs.GRAD_GRADES)


def preview_ready_grad_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish grades for the percentage of college-ready graduates."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.READY_GRAD_GRADES
    )


def preview_elpa_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish grades for the percentage of English learners who met the growth standard."""
    return _publish_outputs(spark, source_dir, output_dir, rules, outputs.ELPA_GRADES)


def preview_heat_map(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish the points per school, subgroup and indicator, with a summary row per school."""
    return _publish_outputs(spark, source_dir, output_dir, rules, outputs.HEAT_MAP)


def preview_final_grades(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish every school's final A-F grade and support status, along with the heat map."""
    return _publish_outputs(
        spark, source_dir, output_dir, rules, outputs.HEAT_MAP, outputs.FINAL_GRADES
    )


def preview_full_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Publish all thirteen preview outputs, resuming if interrupted, and return summary counts."""
    return PreviewRun(Sources(spark, source_dir), rules).complete(
        OutputFolder(spark, output_dir)
    )
