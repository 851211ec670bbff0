"""Define the preview pipeline's steps and their dependencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.plans.preview import (
    achievement,
    grades,
    growth,
    outputs,
    participation,
    reported,
    success,
)
from chalkline.plans.run import Run, output_step, step
from chalkline.rules import PreviewRules
from chalkline.storage.scratch import settle
from chalkline.students import attendance
from chalkline.vocabulary import INDICATORS, IS_ALL_STUDENTS


class PreviewRun(Run):
    """Pipeline run that applies the preview rules."""

    PREFIX = "preview_"
    SOURCES = (
        "school_directory",
        "school_calendars",
        "school_base",
        "value_added",
        "reported_rates",
        "attendance_spans",
        "student_demographics",
    )
    OUTPUTS = outputs.ALL
    SETTLED = (
        "bottom_five",
        "participation_schools",
        *(f"{name}_grades" for name in INDICATORS),
    )
    # Extra partition columns for ranking when the input holds multiple copies of the statewide data.
    RANKED_WITHIN: Sequence[str] = ()

    rules: PreviewRules

    @property
    def directory(self) -> DataFrame:
        return self.sources["school_directory"]

    def reports_of(self, measure: str) -> DataFrame:
        """Return paired current-year and prior-year reports for a measure."""
        return reported.pair_current_and_prior_reports(
            self.sources["reported_rates"], measure, self.rules
        )

    def settle_for_ranking(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame before it is joined to its own ranks."""
        return settle(df)

    @step
    def subject_cells(self) -> DataFrame:
        return success.subject_cells(self.sources["school_base"], self.rules)

    @step
    def success_rates(self) -> DataFrame:
        return success.success_rates(self.subject_cells, self.directory, self.rules)

    @step
    def rate_pairs(self) -> DataFrame:
        return achievement.join_prior_rates(self.success_rates, self.rules)

    @output_step(outputs.ACHIEVEMENT_GRADES)
    def achievement_grades(self) -> DataFrame:
        rate_pairs = self.settle_for_ranking(self.rate_pairs)
        return achievement.achievement_grades(
            rate_pairs, self.rules, self.RANKED_WITHIN
        )

    @step
    def all_student_cells(self) -> DataFrame:
        return success.subject_cells(
            self.sources["school_base"].filter(IS_ALL_STUDENTS), self.rules
        )

    @output_step(outputs.BOTTOM_FIVE)
    def bottom_five(self) -> DataFrame:
        rates = success.compute_multi_year_rates(
            self.all_student_cells, self.directory, self.rules
        )
        rates = self.settle_for_ranking(rates)
        return success.bottom_five(
            rates, self.directory, self.rules, self.RANKED_WITHIN
        )

    @output_step(outputs.PARTICIPATION_SUBGROUPS)
    def participation_subgroups(self) -> DataFrame:
        cells = participation.compute_enrolment_counts(
            self.sources["school_base"], self.rules
        )
        return participation.compute_subgroup_participation(
            cells, self.directory, self.rules
        )

    @output_step(outputs.PARTICIPATION_SCHOOLS)
    def participation_schools(self) -> DataFrame:
        return participation.compute_school_participation(self.participation_subgroups)

    @output_step(outputs.HS_GROWTH_COMPOSITES)
    def hs_growth_composites(self) -> DataFrame:
        return growth.compute_hs_composites(self.sources["value_added"], self.rules)

    @output_step(outputs.GROWTH_GRADES)
    def growth_grades(self) -> DataFrame:
        return growth.compute_growth_grades(
            self.hs_growth_composites,
            self.sources["value_added"],
            self.directory,
            self.rules,
        )

    @output_step(outputs.ABSENTEEISM_TARGETS)
    def absenteeism_targets(self) -> DataFrame:
        students = attendance.read_students(self.sources, self.rules.attendance)
        return reported.absenteeism_targets(
            attendance.compute_school_absence_rates(students), self.rules
        )

    @output_step(outputs.ABSENTEEISM_GRADES)
    def absenteeism_grades(self) -> DataFrame:
        return reported.compute_absenteeism_grades(
            self.sources["reported_rates"],
            self.absenteeism_targets,
            self.directory,
            self.rules,
        )

    @output_step(outputs.GRAD_GRADES)
    def grad_grades(self) -> DataFrame:
        return reported.compute_grad_grades(self.reports_of("graduation"), self.rules)

    @output_step(outputs.READY_GRAD_GRADES)
    def ready_grad_grades(self) -> DataFrame:
        return reported.compute_ready_grad_grades(
            self.reports_of("ready_graduate"), self.rules
        )

    @output_step(outputs.ELPA_GRADES)
    def elpa_grades(self) -> DataFrame:
        return reported.compute_elpa_grades(self.reports_of("elpa_growth"), self.rules)

    @step
    def subgroup_averages(self) -> DataFrame:
        results = self.prepare(*(f"{name}_grades" for name in INDICATORS))
        indicators = dict(zip(INDICATORS, results, strict=True))
        averages = grades.subgroup_averages(indicators, self.directory, self.rules)
        return self.settle_for_ranking(averages)

    @output_step(outputs.HEAT_MAP)
    def heat_map(self) -> DataFrame:
        return grades.heat_map(self.subgroup_averages)

    @step
    def school_points(self) -> DataFrame:
        return grades.school_points(self.heat_map)

    @step
    def targeted_support(self) -> DataFrame:
        averages, bottom_five = self.prepare("subgroup_averages", "bottom_five")
        return grades.compute_support_flags(
            averages, bottom_five, self.rules, self.RANKED_WITHIN
        )

    @step
    def school_evidence(self) -> DataFrame:
        step_names = (
            "school_points",
            "participation_schools",
            "targeted_support",
            "bottom_five",
        )
        return grades.school_evidence(*self.prepare(*step_names))

    @output_step(outputs.FINAL_GRADES)
    def final_grades(self) -> DataFrame:
        return grades.grade_schools(
            self.school_evidence, self.rules.all_students_pct, self.rules
        )
