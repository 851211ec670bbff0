"""Reports on the final grades."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import null_unless, total
from chalkline.functions.letters import GRADE_POINTS, grade_on_scale
from chalkline.functions.rates import percent
from chalkline.operators.frames import aggregate, project
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.plans.modeling.schools import title_1_status
from chalkline.plans.preview.plan import PreviewRun
from chalkline.plans.preview.reported import get_absence_reports
from chalkline.plans.run import run_concurrently
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, ModelingRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir
from chalkline.storage.tables import StoredTable
from chalkline.vocabulary import IS_ALL_STUDENTS, NAME_COLUMNS, SCHOOL_KEY

# `district` duplicates `system` because Spark omits the partition column from the data files.
_FILE_SCHEMA = """
    system bigint, school bigint, system_name string, school_name string, pool string,
    final_average double, final_grade string, targeted_support int, district bigint"""

# The final letter grade without the minus suffix.
_GRADE_LETTER_EXPR = "left(final_grade, 1)"


def district_grade_report(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """Count each district's schools by preview grade, and its students in D or F schools.

    School size is the enrolment used as the denominator of its reported chronic absence rate.
    """
    run = PreviewRun(Sources(spark, source_dir), rules)
    school_sizes = get_absence_reports(
        run.sources["reported_rates"], rules.year
    ).filter(IS_ALL_STUDENTS)
    return aggregate(
        run.final_grades.join(
            project(school_sizes, *SCHOOL_KEY, size="n_students"),
            list(SCHOOL_KEY),
            "left",
        ),
        ["system"],
        n_schools="count(*)",
        **{
            f"n_{grade.lower()}": f"count_if({_GRADE_LETTER_EXPR} = '{grade}')"
            for grade in GRADE_POINTS
        },
        n_ungraded="count_if(final_grade IS NULL)",
        n_targeted_support="count_if(targeted_support = 1)",
        n_students=total("size"),
        n_students_d_f=total(
            null_unless(f"{_GRADE_LETTER_EXPR} IN ('D', 'F')", "size")
        ),
        mean_final_average="avg(final_average)",
    )


def failing_school_reasons(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """List F schools for intervention, with failure reasons and the grade based on the average alone."""
    run = PreviewRun(Sources(spark, source_dir), rules).sharing(
        "participation_subgroups"
    )
    failing_schools = run.final_grades.filter("final_grade = 'F'")
    # collect_list is bounded because a school has at most six subgroups.
    low_participation = aggregate(
        run.participation_subgroups.filter("meet_95_participation = 0"),
        SCHOOL_KEY,
        subgroups="sort_array(collect_list(subgroup))",
    )
    bottom_five_flags = project(run.bottom_five, *SCHOOL_KEY, "bottom_five")
    title_1_flags = title_1_status(run.directory, run.sources["title_1_list"])
    for lookup_df in (low_participation, bottom_five_flags, title_1_flags):
        failing_schools = failing_schools.join(lookup_df, list(SCHOOL_KEY), "left")
    return project(
        failing_schools,
        *SCHOOL_KEY,
        in_bottom_five="bottom_five <=> 1",
        low_graduation="priority_grad <=> 1",
        low_participation_subgroups="coalesce(subgroups, array())",
        grade_on_average=grade_on_scale("final_average", rules.final_scale),
        title_1="title_1",
    )


def grade_transitions(
    spark: SparkSession,
    source_dir: str,
    modeling_rules: ModelingRules = MODELING_RULES,
    preview_rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Count schools by modeling grade and preview grade, ignoring minus suffixes."""
    sources = Sources(spark, source_dir)
    modeling_grades, preview_grades = run_concurrently(
        spark,
        lambda: ModelingRun(sources, modeling_rules).final_grades,
        lambda: PreviewRun(sources, preview_rules).final_grades,
    )
    grade_expr = f"coalesce({_GRADE_LETTER_EXPR}, 'ungraded')"
    before = project(
        modeling_grades,
        *SCHOOL_KEY,
        grade_from=grade_expr,
        supported_before="targeted_support = 1",
    )
    after = project(
        preview_grades,
        *SCHOOL_KEY,
        grade_to=grade_expr,
        supported_after="targeted_support = 1",
    )
    transitions = aggregate(
        before.join(after, list(SCHOOL_KEY), "full").fillna("absent"),
        ["grade_from", "grade_to"],
        n_schools="count(*)",
        n_targeted_both="count_if(supported_before AND supported_after)",
    )
    pct_expr = percent("n_schools", "sum(n_schools) OVER (PARTITION BY grade_from)")
    return project(transitions, "*", pct_of_from=pct_expr)


def get_district_files_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the CSV table of school grades in `output_dir`, partitioned by `district`."""
    path = f"{output_dir}/district_files"
    return StoredTable(
        spark, path, _FILE_SCHEMA, file_format="csv", partition_by="district"
    )


def publish_district_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Write one CSV file of school preview grades per district and return the rows read back."""
    run = PreviewRun(Sources(spark, source_dir), rules)
    names = project(
        run.directory,
        *SCHOOL_KEY,
        **{name: f"nullif({name}, '')" for name in NAME_COLUMNS},
    )
    schools = project(
        run.final_grades.join(names, list(SCHOOL_KEY), "left"), "*", district="system"
    )
    # A single file needs a single task per district, which streams one row per school through a
    # sort that can spill to disk.
    partitioned_df = schools.repartition("district").sortWithinPartitions(
        "district", "school"
    )
    table = get_district_files_table(spark, resolve_output_dir(spark, output_dir))
    return table.replace(partitioned_df).drop("district")
